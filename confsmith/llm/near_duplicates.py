"""Near-duplicate documents by a chosen-path similarity join over word shingles.

Documents with the same shingles are one set.  Each set has a signature of
minwise tokens.  In each of several independent trees the sets first branch by one token; a
node that is still large branches again by two more, chosen by the node itself, so
that similar sets meet in some leaf of nearly every tree.  Leaves are compared
exhaustively by signature, and whatever is possibly similar is confirmed on the full
sets.  Nodes that hardly shrink, because they hold very similar texts, are compared in
chunks, all chunks with all.

Leaves pass on groups, not pairs: which of their sets are connected is all that
later steps need, so a thousand versions of one text give a thousand rows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confsmith.llm.batches import text_bytes, with_text_columns
from confsmith.llm.links import local_groups, with_components
from confsmith.llm.words import mix, slices, split_words, window_hashes
from confsmith.session import checkpoint_root

TOKENS = 64
TREES = 8
LEAF = 1000
LEAF_ROWS = 20_000
VERIFY_BYTES = 8 << 20
_FACTORS = np.random.default_rng(4).integers(1, 1 << 63, TOKENS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(where each text's shingles begin, distinct shingle hashes text by text).

    A text of fewer words than ``size`` is one shingle of all its words.
    """
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    at, grams = words.windows(hashes, size)
    text = words.text_of()[at]
    for n in range(1, size):
        short = np.flatnonzero(words.counts == n)
        if len(short):
            text = np.r_[text, short]
            grams = np.r_[grams, mix(window_hashes(hashes, n)[words.first[short]] + np.uint64(n))]
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    new = np.r_[True, (np.diff(text) != 0) | (np.diff(grams) != 0)][:len(text)]
    return np.searchsorted(text[new], np.arange(len(texts) + 1)), grams[new]


def set_keys(offset: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """One hash for each set, whatever the order of its shingles; 0 for an empty one."""
    keys, full = np.zeros(len(offset) - 1, np.uint64), np.flatnonzero(np.diff(offset))
    if len(full):
        keys[full] = np.add.reduceat(mix(grams + np.uint64(1)), offset[full])
    return keys


def _signatures(size: int):
    def compute(texts: pa.Array) -> list[pa.Array]:
        offset, grams = shingle_sets(texts, size)
        n, full = np.diff(offset), np.flatnonzero(np.diff(offset))
        tokens = np.zeros((len(n), TOKENS), np.uint32)
        for k, factor in enumerate(_FACTORS if len(full) else ()):
            tokens[full, k] = np.minimum.reduceat((grams * factor) >> np.uint64(32), offset[full])
        return [pa.array(n), pa.array(set_keys(offset, grams).view(np.int64), mask=n == 0),
                pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * TOKENS, pa.int32()), pa.array(tokens.view(np.int32).ravel()))]
    return lambda: compute


def _chunk_pairs(nodes: DataFrame) -> DataFrame:
    """(leaf, key): every pair of chunks of a node is a leaf."""
    chunks = F.ceil(F.col("size") / LEAF).cast("int")
    own = F.pmod(F.xxhash64("key"), chunks).cast("int")
    pairs = nodes.select("node", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
    return pairs.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("leaf"), "key")


def _leaves(sets: DataFrame) -> DataFrame:
    """(leaf, key): nodes of at most twice ``LEAF`` sets in which similar sets meet.

    A large node branches as long as that at least halves it.  One that stays
    large holds sets that are mostly similar to each other.
    """
    nodes = sets.select("key", F.posexplode(F.slice("tokens", 1, TREES)).alias("tree", "token")).select(
        F.xxhash64("tree", "token").alias("node"), "key", F.lit(1 << 62).alias("before"))
    leaves = []
    while True:
        sizes = nodes.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
        nodes = nodes.join(sizes, "node").checkpoint()
        leaves.append(nodes.filter(F.col("size") <= LEAF).select(F.col("node").alias("leaf"), "key"))
        large = nodes.filter(F.col("size") > LEAF)
        leaves.append(_chunk_pairs(large.filter("2 * size > before")))
        nodes = large.filter("2 * size <= before")
        if nodes.isEmpty():
            return reduce(DataFrame.unionAll, leaves)
        branch = F.explode(F.array(*[F.pmod(F.xxhash64("node", F.lit(k)), F.lit(TOKENS)).cast("int") for k in range(2)]))
        nodes = (nodes.join(sets.select("key", "tokens"), "key").select("node", "key", "size", "tokens", branch.alias("by"))
                 .select(F.xxhash64("node", "by", F.col("tokens")[F.col("by")]).alias("node"), "key", F.col("size").alias("before"))
                 .distinct())


def _possible_groups(least: float):
    """Splits leaves into groups of sets that signatures do not rule out; a group is named by its members."""
    def compare(table: pa.Table) -> pa.Table:
        leaf, key = (table.column(c).to_numpy() for c in ("leaf", "key"))
        tokens = table.column("tokens").combine_chunks().flatten().to_numpy().reshape(-1, TOKENS)
        order = np.argsort(leaf, kind="stable")
        groups, members = [], []
        for at in np.split(order, np.flatnonzero(np.diff(leaf[order])) + 1):
            same = np.zeros((len(at), len(at)), np.int16)
            for k in range(TOKENS):
                same += tokens[at, k][:, None] == tokens[at, k]
            label = local_groups(same >= least * TOKENS)[0]
            for group in np.flatnonzero(np.bincount(label) > 1):
                own = key[at[label == group]]
                members.append(own)
                groups.append(np.full(len(own), mix(own.view(np.uint64)).sum(dtype=np.uint64)))
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        return pa.table({"group": join(groups, np.uint64).view(np.int64), "key": join(members, np.int64)})
    return compare


def _confirmed_links(size: int, percent: int):
    """Exact comparison of all sets of a group; each connected set links to the first of its kind."""
    def confirm(table: pa.Table) -> pa.Table:
        parts = [shingle_sets(b.column("text"), size) for b in slices(table.to_batches())]
        sets = [grams[a:z] for offset, grams in parts for a, z in zip(offset[:-1], offset[1:])]
        keys = np.concatenate([set_keys(*p) for p in parts]).view(np.int64)
        group, wanted = table.column("group").to_numpy(), table.column("key").to_numpy()
        order = np.argsort(group, kind="stable")
        links = []
        for at in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            at = at[keys[at] == wanted[at]]
            if len(at) < 2:
                continue
            n = np.array([len(sets[k]) for k in at])
            owner, (_, gram, times) = np.repeat(np.arange(len(at)), n), np.unique(
                np.concatenate([sets[k] for k in at]), return_inverse=True, return_counts=True)
            # Only shingles of several sets count; a few thousand of them at a time fill a dense matrix.
            shared = times > 1
            column = (np.cumsum(shared) - 1)[gram]
            owner, column = owner[shared[gram]], column[shared[gram]]
            by_column = np.argsort(column, kind="stable")
            owner, column = owner[by_column], column[by_column]
            common = np.zeros((len(at), len(at)), np.float32)
            for begin in range(0, int(shared.sum()), 4096):
                a, z = np.searchsorted(column, (begin, begin + 4096))
                part = np.zeros((len(at), min(4096, int(shared.sum()) - begin)), np.float32)
                part[owner[a:z], column[a:z] - begin] = 1
                common += part @ part.T
            common = common.astype(np.int64)
            label = local_groups(100 * common >= percent * (n[:, None] + n - common))[0]
            links.append(np.stack([keys[at], keys[at[label]]], 1)[label != np.arange(len(at))])
        links = np.concatenate(links) if links else np.zeros((0, 2), np.int64)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})
    return confirm


def link_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    Texts are linked if their sets of ``size``-word shingles (A-Z in lower case)
    have at least ``percent`` of their union in common.  ``component_id`` is the smallest
    ``doc_id`` reachable over links and ``kept`` marks the document it names.  Null
    and blank texts link with nothing; rows without a ``doc_id`` are not compared
    and kept.  Repeated rows have the same component.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    signed = with_text_columns(docs, "n_shingles long, key long, tokens array<int>", _signatures(size), drop=["text"]).checkpoint()
    sets = signed.filter("key is not null and doc_id is not null").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.first("tokens").alias("tokens"))
    # One row per different set, read several times.
    sets = sets.checkpoint()
    leaves = _leaves(sets)
    buckets = leaves.count() // LEAF_ROWS + 1
    # A margin of five standard errors keeps similar sets in spite of their signatures.
    share = percent / 100
    least = share - 5 * (share * (1 - share) / TOKENS) ** 0.5
    possible = (leaves.join(sets.select("key", "tokens"), "key").groupBy(F.pmod("leaf", F.lit(buckets)))
                .applyInArrow(_possible_groups(least), "group long, key long").distinct())
    texts = possible.join(sets.select("key", "doc_id"), "key").join(docs, "doc_id").select("group", "key", "text")
    parts = text_bytes(docs) // VERIFY_BYTES + 1
    links = texts.groupBy(F.pmod("group", F.lit(parts))).applyInArrow(_confirmed_links(size, percent), "a long, b long")
    return with_components(signed.drop("tokens"), "doc_id", "key", links).select("doc_id", "n_shingles", "component_id", "kept")


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near-duplicates: of each component one row stays, the first by id.

    Of rows that repeat the same ``doc_id`` one stays; rows without an id all do.
    """
    kept = link_near_duplicates(docs, size, percent).filter("kept and doc_id is not null").select("doc_id").distinct()
    named = docs.filter("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionAll(docs.filter("doc_id is null"))
