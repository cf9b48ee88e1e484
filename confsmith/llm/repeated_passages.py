"""Removal of passages that occurred earlier, by doubling the length of what repeats.

Windows of half the final length come first.  Of those inside a full window only
the one with the smallest hash stands for it, in every copy the same one, so a
fraction of them is counted.  Full windows are then looked at only where their
half-length window repeats, and the ones that repeat in full are removed except
where they occur first.

Texts are dealt into blocks of a few megabytes.  A window is counted once per
block, however often it occurs there, so a licence text in a third of all
documents is one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confsmith.llm.batches import block_of, text_bytes
from confsmith.llm.language_model import member
from confsmith.llm.words import Words, slices, split_words, window_hashes

WINDOW = 20
BLOCK_BYTES = 8 << 20


def anchored_windows(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each full window; place and hash of the half-length window that stands for it."""
    start, _ = words.windows(hashes, size)
    half = window_hashes(hashes, size // 2)
    if not len(start):
        return start, start, half[:0]
    at = start + np.lib.stride_tricks.sliding_window_view(half, size - size // 2 + 1).argmin(1)[start]
    return start, at, half[at]


def _repeated_halves(docs: DataFrame, size: int) -> DataFrame:
    """(block, gram): the half-length windows that occur twice or more, for each block they are in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            _, at, anchor = anchored_windows(words, words.hashes(), size)
            # Neighbouring windows share their half-length window; each place counts once.
            at, new = np.unique(at, return_index=True)
            block = batch.column("_block").to_numpy().astype(np.int64)[words.text_of()[at]]
            rows = np.stack([block, anchor[new].view(np.int64)])
            (block, gram), n = np.unique(rows, axis=1, return_counts=True) if rows.size else (rows, rows[0])
            yield pa.RecordBatch.from_arrays([pa.array(block, pa.int32()), pa.array(gram), pa.array(n, pa.int64())], ["block", "gram", "n"])

    counted = docs.select("_block", "text").mapInArrow(run, "block int, gram long, n long")
    repeated = counted.groupBy("gram").agg(F.collect_set("block").alias("blocks"), F.sum("n").alias("n")).filter("n > 1")
    return repeated.select(F.explode("blocks").alias("_block"), "gram")


def _in_order(block: pa.Table) -> pa.Table:
    """The texts of a block by number; repeated numbers by text, a missing number last."""
    return block.take(pc.sort_indices(block, [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_end"))


def _text_column(block: pa.Table) -> pa.Array:
    column = block.column("text").combine_chunks()
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _first_of_each(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.unique(grams, return_index=True, return_counts=True)


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and the words that stay, joined by spaces, as ``text``.

    A word goes if a window of ``size`` words around it also starts earlier: in a
    document with a smaller ``doc_id`` or further up in the same one.  Windows are
    judged on the texts as given.  Documents with the same ``doc_id`` are taken in
    the order of their texts, those without one last.  Null and short texts lose
    nothing; a null text becomes empty.
    """
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_words", "n_removed", "_block")])
    blocks = docs.withColumn("_block", block_of(F.col("doc_id"), text_bytes(docs), BLOCK_BYTES))

    def full_windows(key: tuple, block: pa.Table, halves: pa.Table) -> pa.Table:
        block = _in_order(block)
        words = split_words(_text_column(block))
        hashes = words.hashes()
        start, _, anchor = anchored_windows(words, hashes, size)
        start = start[member(np.sort(halves.column("gram").to_numpy().view(np.uint64)), anchor) >= 0]
        grams, at, n = _first_of_each(window_hashes(hashes, size)[start])
        first = pc.fill_null(block.column("doc_id"), np.iinfo(np.int64).max).to_numpy()[words.text_of()[start[at]]]
        return pa.table({"gram": grams.view(np.int64), "first": first.astype(np.int64), "n": n.astype(np.int64),
                         "_block": np.full(len(grams), key[0].as_py(), np.int32)})

    grouped = blocks.groupBy("_block")
    found = grouped.cogroup(_repeated_halves(blocks, size).groupBy("_block")).applyInArrow(
        full_windows, "gram long, first long, n long, _block int")
    repeated = found.groupBy("gram").agg(F.collect_set("_block").alias("blocks"), F.sum("n").alias("n"),
                                         F.min(F.struct("first", "_block"))["_block"].alias("home")).filter("n > 1")
    repeated = repeated.select(F.explode("blocks").alias("_block"), "gram", "home")

    schema = docs.drop("text").schema.add("n_words", "long").add("n_removed", "long").add("text", "string")

    def remove(key: tuple, block: pa.Table, grams: pa.Table) -> pa.Table:
        block = _in_order(block)
        words = split_words(_text_column(block))
        start, _ = words.windows(hashes := words.hashes(), size)
        order = np.argsort(known := grams.column("gram").to_numpy().view(np.uint64))
        at = member(known[order], window_hashes(hashes, size)[start])
        start, at = start[at >= 0], at[at >= 0]
        # Where the window occurs first of all, its first place in this block stays.
        home = (grams.column("home").to_numpy() == key[0].as_py())[order]
        stays = np.zeros(len(start), bool)
        stays[_first_of_each(at)[1]] = True
        start = start[~(stays & home[at])]
        depth = np.zeros(len(words.start) + 1, np.int64)
        np.add.at(depth, start, 1)
        np.add.at(depth, start + size, -1)
        kept = np.cumsum(depth)[:-1] == 0
        raw, bounds, first = words.data.tobytes(), words.offset.tolist(), words.first.tolist()
        texts, removed = [], np.zeros(len(words.counts), np.int64)
        for k in range(len(bounds) - 1):
            parts = raw[bounds[k]:bounds[k + 1]].split()
            stay = kept[first[k]:first[k + 1]]
            if not stay.all():
                removed[k] = len(parts) - stay.sum()
                parts = [parts[i] for i in np.flatnonzero(stay)]
            texts.append(b" ".join(parts).decode())
        columns = [block.column(c) for c in block.column_names if c not in ("text", "_block")]
        return pa.table([*columns, pa.array(words.counts), pa.array(removed), pa.array(texts, pa.string())], names=schema.names)

    return grouped.cogroup(repeated.groupBy("_block")).applyInArrow(remove, schema)
