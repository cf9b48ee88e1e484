"""Template archives: gzip-compressed tar bundles stored as binary rows.

Unpacking runs on executors with ``mapInPandas``: each archive is decoded
on its own inside the task that reads it, so scale comes from the number
of archive rows (one archive never passes through the driver).  An archive
that cannot be read to the end yields one error row instead of members;
callers split the output into members and a report of broken archives.
"""

from __future__ import annotations

import gzip
import io
import tarfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confsmith.operators.latest import latest_per_key

SCAN_SCHEMA = ("archive string, template_set string, member_index bigint, member string, "
               "size bigint, content binary, error string")

# Members are handed on in batches of about this many bytes.
BATCH_BYTES = 16 << 20

# Archive names that carry a template set: <kind>-conf-templates-<set>.tar.gz
TEMPLATE_ARCHIVE_PATTERN = r"^(hadoop|spark)-conf-templates-(.+)\.tar\.gz$"


class _Recent(io.RawIOBase):
    """A stream that remembers the end of what was read: tarfile stops at a bad header as at the end of an archive."""

    def __init__(self, source: io.BufferedIOBase):
        self.source, self.at, self.last = source, 0, b""

    def read(self, size: int = -1) -> bytes:
        data = self.source.read(size)
        self.at += len(data)
        self.last = (self.last + data)[-2 * tarfile.RECORDSIZE:]
        return data

    def since(self, position: int) -> bytes:
        return self.last[max(len(self.last) - (self.at - position), 0):]


def read_members(content: bytes) -> Iterator[tuple[str, bytes]]:
    """Regular-file members of a gzip tar archive, in archive order, one at a time.

    Raises ``ValueError`` after the last good member unless the whole archive
    is readable: a complete gzip stream, valid tar headers up to the
    end-of-archive marker, member data present in full, and only zero padding
    after the marker.
    """
    try:
        stream = _Recent(gzip.GzipFile(fileobj=io.BytesIO(content)))
        with tarfile.open(fileobj=stream, mode="r|", bufsize=tarfile.RECORDSIZE) as tf:
            for info in tf:
                tf.members = []
                if info.isreg():
                    yield info.name, tf.extractfile(info).read()
            rest = stream.since(tf.offset)
            if tf.offset > stream.at:
                raise ValueError("the last member is truncated")
            while rest:
                if rest.strip(b"\0"):
                    raise ValueError("bad tar header or data after the end of the archive")
                rest = stream.read(BATCH_BYTES)
    except (OSError, EOFError, zlib.error) as exc:
        raise ValueError(f"bad gzip stream: {exc}") from exc
    except tarfile.TarError as exc:
        raise ValueError(f"bad tar data: {exc}") from exc


def member_batches(content: bytes, most: int = BATCH_BYTES) -> Iterator[list[tuple[int, str, bytes]]]:
    """(index, name, data) of all members in lists of about ``most`` bytes; nothing if the archive is not whole.

    An archive that unpacks to more is first read to its end without keeping
    anything, then read again, so memory does not grow with it.
    """
    held, size = [], 0
    for index, (name, data) in enumerate(read_members(content)):
        size += len(data)
        held.append((index, name, data))
        if size > most:
            held.clear()
    if size <= most:
        yield held
        return
    size = 0
    for index, (name, data) in enumerate(read_members(content)):
        held.append((index, name, data))
        size += len(data)
        if size > most:
            yield held
            held, size = [], 0
    yield held


def _scan_batches(batches):
    cols = ["archive", "template_set", "member_index", "member", "size", "content", "error"]
    for pdf in batches:
        for archive, tset, content in zip(pdf["archive"], pdf["template_set"], pdf["content"]):
            try:
                for members in member_batches(bytes(content) if content is not None else b""):
                    rows = [[archive, tset, i, name, len(data), data, None] for i, name, data in members]
                    yield pd.DataFrame(rows, columns=cols)
            except ValueError as exc:
                yield pd.DataFrame([[archive, tset, None, None, None, None, str(exc)]], columns=cols)


def read_archives(spark, path: str, glob: str = "*.tar.gz") -> DataFrame:
    """Load every archive file under ``path`` (matching ``glob``) and unpack it.

    Output: archive (file path), template_set (NULL), member_index, member,
    size, content.  Each file is one ``binaryFile`` row, so it must fit a task
    compressed (2 GB at most); its members are unpacked in small batches.  Unreadable files
    fail the job with their path, since a file corpus has no report table.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path)
             .select(F.col("path").alias("archive"), F.lit(None).cast("string").alias("template_set"), "content"))
    scanned = scan_archives(files)
    checked = scanned.withColumn("_fail", F.when(F.col("error").isNotNull(), F.raise_error(
        F.concat(F.lit("unreadable archive "), F.col("archive"), F.lit(": "), F.col("error")))))
    return (checked.filter(F.col("_fail").isNull() & F.col("error").isNull())
                   .select("archive", "template_set", "member_index", "member", "size", "content"))


def scan_archives(archives: DataFrame) -> DataFrame:
    """One row per regular-file member, or one error row per unreadable archive."""
    return (archives.select("archive", "template_set", "content")
            .mapInPandas(_scan_batches, SCAN_SCHEMA))


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Members of readable archives only."""
    return (scan_archives(archives).filter(F.col("error").isNull())
            .select("archive", "template_set", "member_index", "member", "size", "content"))


def broken_archives(archives: DataFrame) -> DataFrame:
    """Archives that cannot be read completely, with the reason."""
    return (scan_archives(archives).filter(F.col("error").isNotNull())
            .select("archive", "template_set", "error"))


def template_files(archives: DataFrame) -> DataFrame:
    """Template file texts per set from the readable template archives.

    Only archives named ``hadoop-conf-templates-S.tar.gz`` or
    ``spark-conf-templates-S.tar.gz`` count; S (from the name) is the set.
    When a name repeats inside one archive the later member wins, as it
    would when the archive is extracted.
    """
    m = unpack_archives(archives)
    m = m.filter(F.col("archive").rlike(TEMPLATE_ARCHIVE_PATTERN)).withColumn(
        "template_set", F.regexp_extract("archive", TEMPLATE_ARCHIVE_PATTERN, 2))
    last = latest_per_key(m, ["template_set", "archive", "member"], ["member_index"])
    return (last.select("template_set", F.col("member").alias("file_path"),
                     F.col("content").cast("string").alias("text")))
