"""Text scores of a backoff language model that runs as a weighted automaton.

N-gram counts over all training texts are summed by Spark.  Every n-gram seen
at least twice belongs to the model, and so does every word.  Those seen at
least once per million words become states and arcs of the automaton, which
goes to every task.  All rarer ones stay in a distributed table: a text lists
its rare n-grams, and one join adds what they weigh.

Probabilities are smoothed by absolute discounting with interpolation: a state
takes a discount off each arc it keeps and passes the freed weight on along
its failure arc to the next shorter history.  The score of a text is therefore
a sum over the n-grams in it.  Each adds what it changes against its own
ending, and what failing from it costs, so it does not matter which of them
the automaton holds.

N-grams are many and small, so they travel in packed runs (``packed_runs``):
the hash of an n-gram names its bucket, and a bucket is grouped or joined as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from confsmith.llm.batches import text_bytes
from confsmith.llm.packed_runs import RUNS, read_runs, run_table, spread_runs, unpack
from confsmith.llm.words import Words, mix, slices, split_words, unmix
from confsmith.session import drop_checkpoint

ORDER = 3
#: Pairs and longer n-grams seen less often are not part of the model.
LEAST_COUNT = 2
#: Share of all words from which an n-gram is held by the automaton.
LEAST_SHARE = 1e-6
#: The token that ends each text.
END = np.uint64(0x5EED0FEEDBACC0DE)
COUNT_BYTES = 8 << 20
#: Bytes of text whose n-grams share a bucket.
BUCKET_BYTES = 16 << 20
#: Bits of the table that tells which shorter n-grams repeat (16 MB).
FILTER_BITS = 27
#: Kinds of runs: n-grams whose weight is known, rare and frequent ones that longer ones still look up, texts, and what texts ask for.
DONE, RARE, FREQUENT, TEXTS, ASKED = range(5)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, each text closed by an end token, and where each text begins."""
    texts = len(words.first) - 1
    offset = words.first + np.arange(texts + 1)
    tokens = np.full(offset[-1], END, np.uint64)
    tokens[np.arange(len(words.start)) + words.text_of()] = words.hashes()
    return tokens, offset


def join_hashes(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """Hashes of n-grams from those of all but the last and all but the first word."""
    return mix(head * _STEP + tail)


def tails(grams: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Hashes of all but the first word, from those of n-grams and of all but their last word."""
    return unmix(grams) - heads * _STEP


def gram_hashes(tokens: np.ndarray, offset: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``order``: where n-grams inside one text end, and the hash of the n-gram at each token."""
    place = np.arange(len(tokens)) - np.repeat(offset[:-1], np.diff(offset))
    found = [(np.arange(len(tokens)), tokens)]
    for size in range(2, order + 1):
        shorter = found[-1][1]
        found.append((np.flatnonzero(place >= size - 1), np.r_[shorter[:1], join_hashes(shorter[:-1], shorter[1:])]))
    return found


def member(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value stands in ``sorted_values``; -1 if it does not."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[at] == values, at, -1)


def first_of_each(values: np.ndarray) -> np.ndarray:
    """Where each value of a sorted array begins."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][:len(values)])


def in_slots(table: np.ndarray, grams: np.ndarray) -> np.ndarray:
    slot = grams >> np.uint64(64 - FILTER_BITS)
    return table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1


def packed_slots(table: np.ndarray | None) -> bytes:
    return pa.compress(b"" if table is None else table.tobytes(), "zstd", asbytes=True)


def open_slots(packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 1 << FILTER_BITS - 3, "zstd", asbytes=True), np.uint8)


def slots_of(counted: DataFrame, least: int) -> np.ndarray:
    """A table of bits, set where the first bits of n-grams seen ``least`` times point; its size does not grow with them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grams, n, *_ = unpack(row)
                slot = (grams[n >= least] >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                if len(slot):
                    first = slot[0] >> 3
                    bits = np.zeros(slot[-1] - 8 * first + 1, bool)
                    bits[slot - 8 * first] = True
                    yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([np.packbits(bits, bitorder="little").tobytes()])], ["first", "bits"])

    table = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for first, bits in counted.mapInArrow(run, "first long, bits binary").toLocalIterator():
        table[first:first + len(bits)] |= np.frombuffer(bits, np.uint8)
    return table


def count_grams(docs: DataFrame, size: int, buckets: int, repeated: np.ndarray | None = None) -> DataFrame:
    """Runs of (gram, n, head) of the n-grams of one length that belong to the model, one for each bucket; words have no head.

    An n-gram can only repeat if its head and its tail do.  Of most that occur
    once, one part has a free slot in ``repeated``, so they are never shuffled.
    """
    table = docs.sparkSession.sparkContext.broadcast(packed_slots(repeated))
    least = LEAST_COUNT if size > 1 else 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = open_slots(table.value) if size > 1 else None
        for batch in slices(batches, most=COUNT_BYTES):
            found = gram_hashes(*text_tokens(split_words(batch.column("text"), lower=True)), size)
            last, grams = found[-1]
            if size > 1:
                parts = found[-2][1]
                likely = in_slots(slots, parts)
                last = last[likely[last] & likely[last - 1]]
            last = last[np.argsort(grams[last])]
            first = first_of_each(grams[last])
            n, at = np.diff(np.r_[first, len(last)]), last[first]
            yield spread_runs(grams[at], buckets, RARE, [grams[at], n, *([parts[at - 1]] if size > 1 else [])])

    def add(group: pa.Table) -> pa.Table:
        grams, n, *heads = read_runs(group, RARE, 3 if size > 1 else 2)
        first = first_of_each(grams)
        n = np.add.reduceat(n, first)
        kept = n >= least
        first = first[kept]
        return run_table([(group["bucket"][0].as_py(), 0, RARE, [grams[first], n[kept], *[h[first] for h in heads]])])

    counted = docs.select("text").mapInArrow(run, RUNS).groupBy("bucket").applyInArrow(add, RUNS).checkpoint()
    table.destroy()
    return counted


def word_sums(words: DataFrame) -> list[int]:
    """How many words there are, how many different ones, and how many of these occur once and twice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [unpack(row)[1] for row in batch.to_pylist()]
            sums = [[n.sum(), len(n), (n == 1).sum(), (n == 2).sum()] for n in counts]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(x, np.int64)) for x in zip(*sums)] or [pa.array([], pa.int64())] * 4, [*"abcd"])

    return [int(x or 0) for x in words.mapInArrow(run, "a long, b long, c long, d long").agg(*[F.sum(c) for c in "abcd"]).first()]


def frequent_grams(runs: DataFrame, least: float, names: list[str]) -> pd.DataFrame:
    """The n-grams of ``runs`` seen ``least`` times, by hash; at most one for each share of all words that ``least`` is."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                columns = unpack(row)
                yield pa.RecordBatch.from_arrays([pa.array(c[columns[1] >= least].view(np.int64)) for c in columns], names)

    rows = runs.mapInArrow(run, ", ".join(f"{c} long" for c in names)).toPandas().astype("int64")
    return rows.assign(gram=rows["gram"].to_numpy().view(np.uint64)).sort_values("gram", ignore_index=True)


def freed_by(n: np.ndarray, extended: np.ndarray, kinds: np.ndarray, discount: float) -> np.ndarray:
    """What histories seen ``n`` times leave to shorter ones, if ``kinds`` n-grams of the model extend them ``extended`` times; 1 if none does."""
    return np.where(kinds > 0, np.maximum(1 - (extended - discount * kinds) / np.maximum(n, 1), 1e-9), 1.0)


def freed_by_frequent(grams: np.ndarray, n: np.ndarray, longer: DataFrame, discount: float) -> np.ndarray:
    """``freed_by`` for frequent histories, which n-grams of all buckets extend."""
    held = longer.sparkSession.sparkContext.broadcast(grams)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, len(held.value)), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                _, count, head = unpack(row)
                at = member(held.value, head.view(np.uint64))
                sums[0] += np.bincount(at[at >= 0], count[at >= 0], len(held.value)).astype(np.int64)
                sums[1] += np.bincount(at[at >= 0], minlength=len(held.value))
        at = np.flatnonzero(sums[1])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[0][at]), pa.array(sums[1][at])], ["at", "n", "kinds"])

    rows = longer.mapInArrow(run, "at long, n long, kinds long").groupBy("at").agg(F.sum("n").alias("n"), F.sum("kinds").alias("kinds")).toPandas()
    sums = np.zeros((2, len(grams)), np.int64)
    sums[:, rows["at"].to_numpy(np.int64)] = rows["n"], rows["kinds"]
    held.destroy()
    return freed_by(n, *sums, discount)


def smooth(shorter: DataFrame, frequent: pd.DataFrame, longer: DataFrame, buckets: int, total: int, discount: float, least: float, final: bool) -> DataFrame:
    """Weights of the rare ``shorter`` n-grams, and probabilities of those one word ``longer``.

    A longer n-gram visits the bucket of its tail, then that of its head.  If
    one of these is ``frequent`` it is known everywhere, and the n-gram goes to
    its own bucket instead, so no bucket gathers all that a frequent word touches.
    Runs that are ``DONE`` hold (gram, weight, n), n being 0 unless it is a word;
    ``weight`` is what each occurrence adds to the log10 score of a text.
    """
    held = longer.sparkSession.sparkContext.broadcast([frequent[c].to_numpy() for c in ("gram", "n", "p", "freed")])

    def home(part: np.ndarray, grams: np.ndarray) -> np.ndarray:
        return np.where(member(held.value[0], part) >= 0, grams, part)

    def known(group: pa.Table) -> tuple[np.ndarray, ...]:
        """(gram, n, p, weight) of the shorter n-grams in a bucket; a word's follow from its count."""
        words = not group.num_rows or group["width"][0].as_py() == 2
        grams, n, *rest = read_runs(group, RARE, 2 if words else 4)
        if words:
            rare = n < least
            grams, n = grams[rare], n[rare]
            p = (n - discount) / total
            return grams, n, p, np.log10(p)
        return grams, n, rest[0].view(float), rest[1].view(float)

    def look_up(parts: np.ndarray, grams: np.ndarray, rare: np.ndarray, frequent: np.ndarray) -> np.ndarray:
        at, often = member(grams, parts), member(held.value[0], parts)
        return np.where(often >= 0, np.r_[frequent, 0][often], np.r_[rare, 0][at])

    def to_tails(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grams, n, heads = unpack(row)
                heads = heads.view(np.uint64)
                yield spread_runs(home(tails(grams, heads), grams), buckets, RARE, [grams, n, heads])

    def at_tails(group: pa.Table, lower: pa.Table) -> pa.Table:
        grams, n, heads = read_runs(group, RARE, 3)
        heads = heads.view(np.uint64)
        short, _, p, _ = known(lower)
        return pa.Table.from_batches([spread_runs(home(heads, grams), buckets, RARE, [
            grams, n, heads, look_up(tails(grams, heads), short, p, held.value[2])])])

    def at_heads(group: pa.Table, lower: pa.Table) -> pa.Table:
        grams, n, heads, p_tail = read_runs(group, RARE, 4)
        heads = heads.view(np.uint64)
        short, n_short, _, weight = known(lower)
        at = member(short, heads)
        inside = at >= 0
        freed = freed_by(n_short, np.bincount(at[inside], n[inside], len(short)), np.bincount(at[inside], minlength=len(short)), discount)
        below = look_up(heads, short, freed, held.value[3]) * p_tail.view(float)
        p = (n - discount) / look_up(heads, short, n_short, held.value[1]) + below
        more, rare = np.log10(p) - np.log10(below), n < least
        bucket = (group if group.num_rows else lower)["bucket"][0].as_py()
        is_word = lower.num_rows and lower["width"][0].as_py() == 2
        own = [grams[rare], more[rare], np.zeros(rare.sum(), np.int64)] if final else [grams[rare], n[rare], p[rare], more[rare]]
        return pa.concat_tables([
            run_table([(bucket, 0, DONE, [short, weight + np.log10(freed), n_short if is_word else np.zeros_like(n_short)]),
                       (bucket, 0, FREQUENT, [grams[~rare], n[~rare], heads[~rare], p[~rare]])]),
            pa.Table.from_batches([spread_runs(own[0], buckets, DONE if final else RARE, own)])])

    below = shorter.groupBy("bucket")
    visited = longer.mapInArrow(to_tails, RUNS).groupBy("bucket").cogroup(below).applyInArrow(at_tails, RUNS)
    smoothed = visited.groupBy("bucket").cogroup(below).applyInArrow(at_heads, RUNS).checkpoint()
    held.destroy()
    return smoothed


@dataclass
class Automaton:
    """States are histories by number, 0 being the empty one.

    ``arc[state, word]`` is (next state, log10 probability); a state without an
    arc for the word fails to ``shorter[state]`` at the cost ``backoff[state]``.
    ``length`` counts the words of each history; ``words`` are the sorted hashes of the words it holds.
    """

    words: np.ndarray
    word_counts: np.ndarray
    total: int
    vocabulary: int
    discount: float
    arc: dict[tuple[int, int], tuple[int, float]] = field(default_factory=dict)
    shorter: list[int] = field(default_factory=lambda: [0])
    backoff: list[float] = field(default_factory=lambda: [0.0])
    length: list[int] = field(default_factory=lambda: [0])

    def tables(self) -> dict[str, np.ndarray]:
        """Arcs and states as arrays, arcs by state and word, for ``read_texts``."""
        keys = np.array([state << 32 | word for state, word in self.arc], np.int64)
        order = np.argsort(keys)
        target = np.array([to for to, _ in self.arc.values()], np.int64)
        chance = np.array([p for _, p in self.arc.values()], float)
        return {"words": self.words, "word_counts": self.word_counts, "arc": keys[order], "target": target[order], "chance": chance[order],
                "backoff": np.array(self.backoff), "length": np.array(self.length)}


def read_texts(model: dict[str, np.ndarray], words: np.ndarray, offset: np.ndarray, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The automaton reads all words at once: the log10 probability of each, and for each length whether an arc was there.

    Its state before a word depends on the last ``order - 1`` words only.  So
    it is reached by following arcs from ever longer histories; where the
    longer one has no arc for the word, failing from it is paid for.  Rare
    words (-1) count only what failing to the root costs.
    """
    history, total, found = np.zeros(len(words), np.int64), np.zeros(len(words)), []
    for size in range(1, order + 1):
        at = np.where((history >= 0) & (words >= 0), member(model["arc"], history << 32 | words), -1)
        taken = at >= 0
        total = np.where(taken, np.r_[model["chance"], 0.0][at], total + np.where(history > 0, model["backoff"][history], 0.0))
        found.append(taken)
        reached = np.r_[model["target"], 0][at]
        reached = np.where(taken & (model["length"][reached] == size), reached, -1)
        history = np.r_[-1, reached[:-1]]
        history[offset[:-1]] = -1
    return total, found


def build_automaton(levels: list[pd.DataFrame], total: int, vocabulary: int, discount: float) -> Automaton:
    """States and arcs from the frequent n-grams of each length, sorted by hash."""
    hashes = [rows["gram"].to_numpy() for rows in levels]
    automaton = Automaton(hashes[0], levels[0]["n"].to_numpy(np.int64), total, vocabulary, discount)
    spelled = [[(word,) for word in range(len(hashes[0]))]]
    for rows, shorter in zip(levels[1:], hashes):
        head, tail = (member(shorter, rows[c].to_numpy()).tolist() for c in ("head", "tail"))
        spelled.append([spelled[-1][h] + spelled[-1][t][-1:] for h, t in zip(head, tail)])
    # Histories that were extended are states; they fail to their longest proper ending that is one.
    number = {(): 0}
    for grams, rows in zip(spelled, levels):
        for gram, freed in zip(grams, rows["freed"].tolist()):
            if freed < 1:
                number[gram] = len(number)
                automaton.backoff.append(float(np.log10(freed)))
                automaton.length.append(len(gram))

    def state(history: tuple) -> int:
        while history not in number:
            history = history[1:]
        return number[history]

    automaton.shorter += [state(history[1:]) for history in list(number)[1:]]
    for grams, rows in zip(spelled, levels):
        for gram, p in zip(grams, np.log10(rows["p"].to_numpy(float)).tolist()):
            automaton.arc[number[gram[:-1]], gram[-1]] = state(gram), p
    return automaton


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Until the end, shuffle files go when the query that wrote them ends; for steps that each end in a checkpoint."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def train(docs: DataFrame, order: int = ORDER, least_share: float = LEAST_SHARE, buckets: int = 0) -> tuple[Automaton, tuple[DataFrame, np.ndarray]]:
    """The automaton of the frequent n-grams; runs of (gram, weight, n) of the rarer ones, and a table of bits that all of them set."""
    buckets = buckets or text_bytes(docs) // BUCKET_BYTES + 1
    shorter = count_grams(docs, 1, buckets)
    total, vocabulary, once, twice = word_sums(shorter)
    discount = min(once / (once + 2 * twice), 0.95) if once else 0.5
    least = max(LEAST_COUNT, least_share * total)
    # At most 1 / least_share n-grams of a length can reach this share of all words.
    frequent = frequent_grams(shorter, least, ["gram", "n"])
    frequent["p"] = (frequent["n"] - discount) / max(total, 1)
    repeated, listed, levels, rare, made = slots_of(shorter, LEAST_COUNT), slots_of(shorter, 1), [], [], [shorter]
    for size in range(2, order + 1):
        longer = count_grams(docs, size, buckets, repeated)
        repeated = slots_of(longer, LEAST_COUNT)
        listed |= repeated
        levels.append(frequent.assign(freed=freed_by_frequent(frequent["gram"].to_numpy(), frequent["n"].to_numpy(), longer, discount)))
        smoothed = smooth(shorter, levels[-1], longer, buckets, max(total, 1), discount, least, size == order)
        made += [longer, smoothed]
        rare.append(smoothed.filter(F.col("kind") == DONE))
        shorter = smoothed.filter(F.col("kind") == RARE)
        frequent = frequent_grams(smoothed.filter(F.col("kind") == FREQUENT), least, ["gram", "n", "head", "p"])
        frequent = frequent.assign(head=frequent["head"].to_numpy().view(np.uint64), p=frequent["p"].to_numpy().view(float))
        frequent["tail"] = tails(frequent["gram"].to_numpy(), frequent["head"].to_numpy())
    weights = reduce(DataFrame.union, rare).checkpoint()
    for step in made:
        drop_checkpoint(step)
    return build_automaton([*levels, frequent.assign(freed=1.0)], total, vocabulary, discount), (weights, listed)


def score_texts(docs: DataFrame, training: DataFrame, order: int = ORDER, least_share: float = LEAST_SHARE) -> DataFrame:
    """``docs`` without ``text`` but with token counts and scores from a model of the ``training`` texts.

    ``n_tokens`` counts the words in lower case (A-Z) and one end token,
    ``n_known`` those met in training, ``train_tokens`` all training tokens.
    ``base_score`` is the log10 probability under add-one word frequencies and
    ``score`` under the automaton; both keep one symbol for all unknown words.
    A null or empty text is its end token.  Without training texts every token is
    unknown and both scores are 0.  Repeated rows are scored alike; columns of
    ``docs`` with the added names are replaced.
    """
    context = docs.sparkSession.sparkContext
    buckets = max(text_bytes(docs), text_bytes(training)) // BUCKET_BYTES + 1
    with shuffles_freed(docs.sparkSession):
        automaton, (rarer, slots) = train(training, order, least_share, buckets)
    # Most rare n-grams of a text were met once and are not in the model; the table spares them the join.
    listed, model = context.broadcast(packed_slots(slots)), context.broadcast(automaton.tables())
    total, base_total = automaton.total, automaton.total + automaton.vocabulary + 1
    # The model gives all unknown words the weight that discounting freed.
    unknown = float(np.log10(automaton.discount * automaton.vocabulary / total)) if total else 0.0
    added = T.StructType.fromDDL("n_tokens long, n_known long, train_tokens long, base_score double, score double")
    kept = [f for f in docs.schema.fields if f.name.lower() not in {"text", *added.names}]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = open_slots(listed.value)
        base = np.r_[np.log10((model.value["word_counts"] + 1) / base_total), -np.log10(base_total)]
        for number, batch in enumerate(slices(batches, "_text")):
            tokens, offset = text_tokens(split_words(batch.column("_text"), lower=True))
            words = member(model.value["words"], tokens)
            chance, held = read_texts(model.value, words, offset, order)
            # Rare words count as unknown here; the join adds what the known ones weigh more.
            sums = [np.add.reduceat(x, offset[:-1]) for x in ((words >= 0).astype(np.int64), base[words], chance + unknown * (words < 0))]
            columns = [np.diff(offset), sums[0], np.full(len(offset) - 1, total), *sums[1:]]
            texts = pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, columns)], [*batch.schema.names[:-1], *added.names])
            text_of = np.repeat(np.arange(len(offset) - 1), np.diff(offset))
            asked = [(hashes[at], text_of[at]) for (last, hashes), there in zip(gram_hashes(tokens, offset, order), held)
                     for at in [last[~there[last] & in_slots(slots, hashes[last])]]]
            grams, text = (np.concatenate(x) for x in zip(*asked))
            by_gram = np.argsort(grams)
            part = TaskContext.get().partitionId() << 32 | number
            yield run_table([(number % buckets, part, TEXTS, texts)]).to_batches()[0]
            yield spread_runs(grams[by_gram], buckets, ASKED, [grams[by_gram], text[by_gram]], part)

    def weigh(group: pa.Table, rare: pa.Table) -> pa.Table:
        grams, weight, n = read_runs(rare, DONE, 3)
        more = np.r_[weight.view(float) - unknown * (n > 0), 0.0]
        plain, is_word = np.r_[np.log10(n + 1), 0.0], np.r_[n > 0, False]
        rows = []
        for row in group.filter(pc.equal(group["kind"], ASKED)).to_pylist():
            asked, text = unpack(row)
            at = member(grams, asked)
            text, at = text[at >= 0], at[at >= 0]
            sums = [np.bincount(text, x[at]) for x in (is_word, plain, more)]
            some = np.unique(text)
            rows.append((row["bucket"], row["part"], ASKED, [some, *[x[some] for x in sums]]))
        return pa.concat_tables([group.filter(pc.equal(group["kind"], TEXTS)), run_table(rows)])

    def add(group: pa.Table) -> pa.Table:
        texts = unpack(group.filter(pc.equal(group["kind"], TEXTS)).to_pylist()[0])
        sums = np.zeros((3, texts.num_rows))
        for row in group.filter(pc.equal(group["kind"], ASKED)).sort_by("bucket").to_pylist():
            text, *more = unpack(row)
            sums[:, text.astype(np.int64)] += np.array(more).view(float)
        for name, more in zip(("n_known", "base_score", "score"), sums):
            at = len(kept) + added.names.index(name)
            values = texts.column(at).to_numpy() + more
            texts = texts.set_column(at, name, pa.array(values.astype(np.int64) if name == "n_known" else values))
        return texts

    source = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col("text").alias("_text"))
    weighed = source.mapInArrow(read, RUNS).groupBy("bucket").cogroup(rarer.groupBy("bucket")).applyInArrow(weigh, RUNS)
    return weighed.groupBy("part").applyInArrow(add, T.StructType([*kept, *added.fields]))
