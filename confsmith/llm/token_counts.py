"""Token counts of a byte-pair vocabulary by merging many words at once.

Tokens never reach across white space, so a text's count is the sum over its
words, and each distinct word is merged once per task.  New words are held as
one flat symbol array with word numbers (a ragged array).  In every step each
word applies its own lowest-ranked pair, all words at the same time, until no
pair is left; the symbols that survive are the tokens.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from confsmith.llm.batches import with_text_columns
from confsmith.llm.words import split_words

CACHED_WORDS = 1_000_000
#: Words of printable ASCII and Latin-1 need no Unicode composition.
_PLAIN = re.compile("[!-~\u00a1-\u00ff]+")


def _byte_symbols() -> list[str]:
    """The character by which byte-level vocabularies write each byte.

    Printable characters stand for themselves, the others follow from U+0100.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


BYTE_SYMBOLS = _byte_symbols()


class MergeTable:
    """The merges of a vocabulary as sorted arrays."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        suffix = model.get("end_of_word_suffix") or ""
        self.ids = model["vocab"]
        #: Symbol of each byte inside a piece, then at its end.
        self.symbols = np.array([[self.ids[c] for c in BYTE_SYMBOLS], [self.ids[c + suffix] for c in BYTE_SYMBOLS]])
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        keys = np.array([self._key(self.ids[a], self.ids[b]) for a, b in pairs], np.int64)
        # A merged piece keeps the suffix of its right part alone.
        made = np.array([self.ids[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.rank, self.made = keys[order], order, made[order]

    @staticmethod
    def _key(left, right):
        return left << 32 | right

    def count(self, data: bytes, lengths: np.ndarray) -> np.ndarray:
        """How many symbols are left of each piece; the pieces' bytes lie end to end in ``data``."""
        ends = np.zeros(len(data), np.int64)
        ends[np.cumsum(lengths) - 1] = 1
        symbols = self.symbols[ends, np.frombuffer(data, np.uint8)]
        word = np.repeat(np.arange(len(lengths)), lengths)
        result = lengths.copy()
        none = len(self.keys)
        while len(symbols) > 1:
            pair = self._key(symbols[:-1], symbols[1:])
            at = np.minimum(np.searchsorted(self.keys, pair), none - 1)
            rank = np.where((self.keys[at] == pair) & (word[:-1] == word[1:]), self.rank[at], none)
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.minimum.reduceat(np.r_[rank, none], first)
            lowest = np.repeat(lowest, np.diff(np.r_[first, len(word)]))
            left = np.flatnonzero((rank == lowest[:-1]) & (rank < none))
            if not len(left):
                break
            # Of overlapping pairs (a run of one symbol) every second one merges, from the left.
            run = np.r_[True, np.diff(left) > 1]
            left = left[(np.arange(len(left)) - np.maximum.accumulate(np.where(run, np.arange(len(left)), 0))) % 2 == 0]
            symbols[left] = self.made[at[left]]
            result -= np.bincount(word[left], minlength=len(result))
            # Words without a merge are done; they leave the arrays with the merged right symbols.
            active = np.zeros(len(result), bool)
            active[word[left]] = True
            keep = active[word]
            keep[left + 1] = False
            symbols, word = symbols[keep], word[keep]
        return result


class WordCounter:
    """Token counts of words, each computed once."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.table = MergeTable(definition)
        settings = json.loads(definition)
        special = [t["content"] for t in settings["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(f"{pattern}|\n")
        self.byte_of = {c: b for b, c in enumerate(BYTE_SYMBOLS)}
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.tokens_of: dict[str, int] = {"\n": 0}

    def _library_pieces(self, word: str) -> list[str]:
        normal = self.tokenizer.normalizer.normalize_str(word)
        found = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        return [bytes(self.byte_of[c] for c in p).decode() for p, _ in found]

    def learn(self, hashes: list[int], words: list[str]) -> None:
        """Count the tokens of new words.

        Plain words are cut into pieces all at once; words with other
        characters or special tokens go through the library's own rules.
        """
        plain, other = [], []
        for k, word in enumerate(words):
            (plain if _PLAIN.fullmatch(word) and not self.special.search(word) else other).append(k)
        counts = np.zeros(len(words), np.int64)
        pieces = self.pieces.findall("\n".join(words[k] for k in plain).lower())
        numbers = iter(plain)
        owner, k = [], next(numbers, -1)
        for piece in pieces:
            if piece == "\n":
                k = next(numbers)
            owner.append(k)
        for k in other:
            counts[k] = len(self.special.findall(words[k]))
            found = [p for part in self.special.split(words[k]) for p in self._library_pieces(part)]
            pieces += found
            owner += [k] * len(found)
        if new := [p for p in dict.fromkeys(pieces) if p not in self.tokens_of]:
            data = [p.encode() for p in new]
            lengths = np.fromiter(map(len, data), np.int64, len(data))
            self.tokens_of.update(zip(new, self.table.count(b"".join(data), lengths).tolist()))
        np.add.at(counts, np.array(owner, np.int64), np.array([self.tokens_of[p] for p in pieces], np.int64))
        self.known.update(zip(hashes, counts.tolist()))

    def __call__(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts)
        unique, where, back = np.unique(words.hashes(), return_index=True, return_inverse=True)
        keys = unique.tolist()
        if len(self.known) > CACHED_WORDS:
            self.forget()
        new = [k for k, h in enumerate(keys) if h not in self.known]
        data = words.data.tobytes()
        spans = zip(words.start[where[new]].tolist(), words.end[where[new]].tolist())
        self.learn([keys[k] for k in new], [data[a:z].decode() for a, z in spans])
        counts = np.fromiter((self.known[h] for h in keys), np.int64, len(keys))
        total = np.r_[0, np.cumsum(counts[back])]
        return total[words.first[1:]] - total[words.first[:-1]]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` in place of ``text``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file with a byte-pair model; it is
    read where the job starts and sent along.  A null text counts as empty
    and has no token.  Repeated rows are counted alike; columns with the added
    names are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        counter = WordCounter(definition.value)

        def count(texts: pa.Array) -> list[pa.Array]:
            tokens = counter(texts)
            sizes = np.array([0 if t is None else len(t) for t in texts.cast(pa.binary()).to_pylist()], np.int64)
            return [pa.array(sizes), pa.array(tokens), pa.array(tokens > limit)]
        return count

    return with_text_columns(docs, "n_bytes long, n_tokens long, over_limit boolean", start, drop=["text"])
