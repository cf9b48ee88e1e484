"""SentencePiece encoding and decoding with forward states shared by common prefixes.

Spaces become a mark in front of the word they precede, and pieces never
reach from one marked word into the next, so each distinct marked word is
encoded once per task.  The words are sorted and walked like a trie, depth
first: the forward state of a prefix (the last piece of its encoding) is kept
while the following words share it.

The models read here are byte-pair models, whose encoding is not the best
sum of piece scores but the outcome of merging in order of score.  A forward
pass still finds it: a piece may follow a prefix's encoding exactly if merging
leaves the prefix's last piece and the new piece apart, and exactly one piece
ending at each position does.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from confsmith.llm.batches import with_text_columns
from confsmith.llm.words import hash_runs, text_buffer

MARK = "▁"
CACHED_WORDS = 500_000


class PieceTrie:
    """Encodes marked words with the merges of a byte-pair SentencePiece model."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        self.ids = {library.id_to_piece(i): i for i in range(size)
                    if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))}
        self.score = {p: library.get_score(i) for p, i in self.ids.items()}
        #: Lengths of the longer pieces that end in three given characters.
        self.lengths: dict[str, list[int]] = {}
        for length, end in sorted({(len(p), p[-3:]) for p in self.ids if len(p) > 2}):
            self.lengths.setdefault(end, []).append(length)
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.apart = lru_cache(1 << 20)(self._apart)
        self.edges = lru_cache(None)(self._edges)

    def merge(self, text: str, until: int = 1) -> list[str]:
        """Join the neighbours that make the best-scored piece, the leftmost first, until none do."""
        parts = list(text)
        while len(parts) > until:
            made = [(self.score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not made:
                break
            at = -max(made)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edges(self, piece: str) -> tuple[list[str], list[str]] | None:
        """The parts that held the piece's first and last character while it was merged; None if merging never makes it."""
        if len(piece) < 2:
            return [piece], [piece]
        parts = self.merge(piece, until=2)
        if len(parts) != 2:
            return None
        return [*self.edges(parts[0])[0], piece], [*self.edges(parts[1])[1], piece]

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` never joins characters across their border."""
        if not (self.edges(left) and self.edges(right)):
            return False
        lefts, rights, none = self.edges(left)[1], self.edges(right)[0], -np.inf
        i = j = 0
        while True:
            across = self.score.get(lefts[i] + rights[j], none)
            grow_left = self.score[lefts[i + 1]] if i + 1 < len(lefts) else none
            grow_right = self.score[rights[j + 1]] if j + 1 < len(rights) else none
            if across > grow_left and across >= grow_right:
                return False
            if grow_left == grow_right == none:
                return True
            if grow_left >= grow_right:
                i += 1
            else:
                j += 1

    def encode(self, words: list[str]) -> Iterator[list[int]]:
        """Piece ids of sorted words."""
        before, last = "", [""]
        ids, lengths, apart = self.ids, self.lengths, self.apart
        for word in words:
            if word.startswith(MARK * 2):
                # Runs of marks have equal scores, so their merges depend on what follows.
                yield self._numbers(self.merge(word))
                continue
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                found = word[end - 1]
                for length in (2, *lengths.get(word[end - 3:end], ())) if end > 2 else (2,) * (end == 2):
                    if length <= end and (piece := word[end - length:end]) in ids:
                        if apart(last[end - length], piece) if length < end else self.edges(piece):
                            found = piece
                            break
                last.append(found)
            before = word
            parts, end = [], len(word)
            while end:
                parts.append(last[end])
                end -= len(last[end])
            yield self._numbers(parts[::-1])

    def _numbers(self, parts: list[str]) -> list[int]:
        if all(part in self.ids for part in parts):
            return [self.ids[part] for part in parts]
        return [i for part in parts
                for i in ([self.ids[part]] if part in self.ids else [self.byte_ids[b] for b in part.encode()])]


class TextEncoder:
    """Encodes columns of texts; remembers the distinct marked words it has met."""

    def __init__(self, model: bytes):
        self.trie = PieceTrie(model)
        self.forget()

    def forget(self) -> None:
        self.row: dict[int, int] = {}
        self.offset = np.zeros(1, np.int64)
        self.pieces = np.zeros(0, np.int32)

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        order = sorted(range(len(words)), key=words.__getitem__)
        encoded = list(self.trie.encode([words[k] for k in order]))
        self.row |= {hashes[k]: n for n, k in enumerate(order, len(self.row))}
        ends = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded))) + self.offset[-1]
        self.offset = np.r_[self.offset, ends]
        self.pieces = np.r_[self.pieces, np.array([i for ids in encoded for i in ids], np.int32)]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(where each text's ids begin, ids)."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), MARK, " ")
        marked = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        data, offset = text_buffer(marked)
        space = data == 0x20
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[offset[:-1][offset[:-1] < len(data)]] = True
        start = np.flatnonzero(begins)
        unique, where, back = np.unique(hash_runs(data, start), return_index=True, return_inverse=True)
        if len(self.row) > CACHED_WORDS:
            self.forget()
        keys, end = unique.tolist(), np.r_[start[1:], len(data)]
        new = [k for k, h in enumerate(keys) if h not in self.row]
        raw = data.tobytes()
        spans = zip(start[where[new]].tolist(), end[where[new]].tolist())
        self._learn([keys[k] for k in new], [raw[a:z].decode().replace(" ", MARK) for a, z in spans])
        row = np.fromiter((self.row[h] for h in keys), np.int64, len(keys))[back]
        # Gather the ids of word after word: a step of one inside a word, a jump between words.
        size = (self.offset[1:] - self.offset[:-1])[row]
        ends = np.r_[0, np.cumsum(size)]
        at = np.repeat(self.offset[:-1][row] - ends[:-1], size) + np.arange(ends[-1])
        return ends[np.searchsorted(start, offset)], self.pieces[at]


class PieceDecoder:
    """Spells columns of piece ids; the bytes of all pieces lie in one table."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        surface = [bytes([int(library.id_to_piece(i)[3:-1], 16)]) if library.is_byte(i)
                   else library.id_to_piece(i).replace(MARK, " ").encode() for i in range(library.get_piece_size())]
        self.size = np.array([len(s) for s in surface], np.int32)
        self.start = np.cumsum(self.size, dtype=np.int32) - self.size
        self.data = np.frombuffer(b"".join(surface), np.uint8)

    def __call__(self, offset: np.ndarray, pieces: np.ndarray) -> list[bytes]:
        """The bytes that each run of ids spells."""
        size = self.size[pieces]
        ends = np.r_[0, np.cumsum(size, dtype=np.int64)]
        at = np.repeat(self.start[pieces] - ends[:-1], size) + np.arange(ends[-1])
        raw, bounds = self.data[at].tobytes(), ends[offset].tolist()
        # The first character is the mark that encoding put there.
        return [raw[a + 1:z] for a, z in zip(bounds[:-1], bounds[1:])]


def encode_texts(docs: DataFrame, model_file: str, decode: bool = False) -> DataFrame:
    """``docs`` with ``n_pieces`` and ``pieces`` (an array of ids) in place of ``text``.

    ``model_file`` is a byte-pair SentencePiece model with the identity
    normalization; it is read where the job starts and sent along.  Null and
    empty texts have an empty array.  With ``decode``, the pieces are decoded
    again: ``decoded_sha256`` is the digest of the text they spell, and
    ``round_trip`` whether it is the given one (a null counts as empty).
    Repeated rows are encoded alike; columns with the added names are replaced.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        encoder, decoder = TextEncoder(model.value), PieceDecoder(model.value) if decode else None

        def encode(texts: pa.Array) -> list[pa.Array]:
            offset, pieces = encoder(texts)
            columns = [pa.array(np.diff(offset)), pa.ListArray.from_arrays(pa.array(offset, pa.int32()), pa.array(pieces))]
            if decoder:
                decoded = decoder(offset, pieces)
                same = [a == (b or b"") for a, b in zip(decoded, texts.cast(pa.binary()).to_pylist())]
                spelled = [t if ok else t.decode(errors="replace").encode() for t, ok in zip(decoded, same)]
                columns += [pa.array([hashlib.sha256(t).hexdigest() for t in spelled], pa.string()), pa.array(same, pa.bool_())]
            return columns
        return encode

    added = "n_pieces long, pieces array<int>" + ", decoded_sha256 string, round_trip boolean" * decode
    return with_text_columns(docs, added, start, drop=["text"])


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with the ``text`` that its ``pieces`` spell; null pieces give a null text."""
    with open(model_file, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    def start():
        decoder = PieceDecoder(model.value)

        def decode(pieces: pa.Array) -> list[pa.Array]:
            offset = np.r_[0, np.cumsum(np.asarray(pc.fill_null(pc.list_value_length(pieces), 0), np.int64))]
            texts = [t.decode(errors="replace") for t in decoder(offset, np.asarray(pieces.flatten(), np.int64))]
            return [pa.array([t if given else None for t, given in zip(texts, pieces.is_valid().to_pylist())], pa.string())]
        return decode

    return with_text_columns(encoded, "text string", start, "pieces", drop=["pieces", "n_pieces"])
