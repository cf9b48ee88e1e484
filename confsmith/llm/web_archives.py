"""Web archives (WARC 1.1): captures written as records and put together again.

A capture is a transaction of several records: the request, the response (or a
revisit of an equal, earlier response) and metadata.  They may lie anywhere in an
archive and name each other in ``WARC-Concurrent-To``.

Records are written by Spark's own text writer, whose line separator is the
end mark of a record, so archives go to any store that Spark can write and a lost
task leaves no partial file.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from confsmith.operators.joins import join_small
from confsmith.session import checkpoint_root

RECORD_END = "\r\n\r\n"
#: Equal payloads of fewer bytes are stored each time.
LEAST_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20
CAPTURES = ("response", "revisit", "resource")
RECORDS = ("record_id string, type string, date string, uri string, concurrent_to array<string>, payload_digest string, "
           "header string, payload binary")


def _record(kind: str, record_id: Column, uri: Column, content_type: str, block: Column, *more: Column) -> Column:
    """The bytes of a record without its end mark; header lines that are null are left out."""
    lines = F.concat_ws("\r\n", F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id),
                        F.date_format(F.current_timestamp(), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
                        F.concat(F.lit("WARC-Target-URI: "), uri), *more, F.lit(f"Content-Type: {content_type}"),
                        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    return F.concat(F.encode(F.concat(lines, F.lit(RECORD_END)), "UTF-8"), block)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", text: str = "html") -> None:
    """Write each page as a request, a response and a metadata record with its ``key`` to gzipped archives at ``path``.

    Of pages with equal texts of ``LEAST_REVISIT_BYTES`` bytes or more, that with
    the smallest key is stored; the others become revisits without a payload.
    Pages that share the smallest key are all stored.  A null text is empty, a
    null url leaves its header line out, and blanks and control characters in
    a url are percent-encoded.  Other columns are ignored.
    """
    payload = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    named = pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"), payload.alias("_payload"))
    named = named.withColumn("_digest", F.sha2("_payload", 256))
    repeated = (named.filter(F.octet_length("_payload") >= LEAST_REVISIT_BYTES).groupBy("_digest")
                .agg(F.min("_key").alias("_stored"), F.count("*").alias("_n")).filter("_n > 1").drop("_n"))
    rows = join_small(named, repeated, ["_digest"], "left").withColumn("_id", F.expr("uuid()"))

    def record_id(part: str) -> Column:
        return F.concat(F.lit("<urn:uuid:"), F.col("_id"), F.lit(f":{part}>"))

    digest = F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("_digest"))
    together = F.concat(F.lit("WARC-Concurrent-To: "), record_id("response"))
    # A url is one header line: white space and control characters are escaped.
    uri = F.regexp_replace(F.regexp_replace(F.regexp_replace("_url", "\r", "%0D"), "\n", "%0A"), r"[\x00-\x20\x7F]", "%20")
    http = "application/http; msgtype="
    found = F.concat(F.encode(F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                                       F.octet_length("_payload"), F.lit(RECORD_END)), "UTF-8"), F.col("_payload"))
    records = F.array(
        _record("request", record_id("request"), uri, f"{http}request", F.encode(F.concat(
            F.lit("GET "), F.coalesce(uri, F.lit("*")), F.lit(f" HTTP/1.1{RECORD_END}")), "UTF-8"), together),
        F.when(F.col("_key") != F.col("_stored"), _record(
            "revisit", record_id("response"), uri, f"{http}response", F.encode(F.lit(f"HTTP/1.1 200 OK{RECORD_END}"), "UTF-8"),
            digest, F.lit(f"WARC-Profile: {REVISIT_PROFILE}"))).otherwise(
                _record("response", record_id("response"), uri, f"{http}response", found, digest)),
        _record("metadata", record_id("metadata"), uri, "application/warc-fields", F.encode(F.concat_ws(
            "", F.concat(F.lit("key: "), F.col("_key").cast("string"), F.lit("\r\n"))), "UTF-8"), together))
    # A cast to string keeps the bytes as they are.
    rows.select(F.explode(records.cast("array<string>")).alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of an open archive, one at a time; raises ``ValueError`` if it ends too soon."""
    while first := archive.readline():
        if not first.strip():
            continue
        if not first.startswith(b"WARC/"):
            raise ValueError(f"not the begin of a record: {first[:40]!r}")
        fields: dict[str, list[str]] = {}
        while line := archive.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields.setdefault(name.lower(), []).append(value.strip())
        size = int(fields["content-length"][0])
        block = archive.read(size)
        if len(block) < size:
            raise ValueError("the archive ends within a record")
        header, payload = "", block
        if fields.get("content-type", [""])[0].startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
            header = head.decode("utf-8", "replace")
        one = {name: values[0] for name, values in fields.items()}
        yield (one.get("warc-record-id"), one.get("warc-type"), one.get("warc-date"), one.get("warc-target-uri"),
               fields.get("warc-concurrent-to", []), one.get("warc-payload-digest"), header, payload)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in RECORDS.split(", ")]
    types = [pa.string()] * 4 + [pa.list_(pa.string())] + [pa.string()] * 2 + [pa.binary()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    for files in batches:
        for path, content in zip(files.column("path"), files.column("content")):
            data = io.BytesIO(content.as_buffer())
            rows, held = [], 0
            try:
                for record in parse_records(gzip.open(data) if path.as_py().endswith(".gz") else data):
                    rows.append(record)
                    held += len(record[-1]) + 500
                    if held > BATCH_BYTES:
                        yield batch(rows)
                        rows, held = [], 0
            except (ValueError, EOFError, OSError) as error:
                raise ValueError(f"cannot read {path}: {error}") from error
            if rows:
                yield batch(rows)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``, gzipped (``.gz``) or plain; a broken archive fails the job with its name."""
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(_read, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: its ``record_id``, and nested ``response``, ``requests`` and ``metadata``.

    Requests and metadata belong to the response, revisit or resource that they
    name in ``concurrent_to`` or that names them; without one they are left out.
    A capture without other records has empty lists.  Needs the columns
    record_id, type and concurrent_to; all others are carried along.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in records.columns])
    is_capture = F.col("type").isin(*CAPTURES)
    captures = records.filter(is_capture).select("record_id", row.alias("response"), "concurrent_to")
    parts = records.filter(~is_capture).select("record_id", "type", row.alias("part"), "concurrent_to")
    naming = parts.select(F.explode(F.array_distinct("concurrent_to")).alias("record_id"), "type", "part")
    named = (captures.select(F.explode(F.array_distinct("concurrent_to")).alias("_named"), "record_id")
             .join(parts.select(F.col("record_id").alias("_named"), "type", "part"), "_named").select("record_id", "type", "part"))

    def of(kind: Column) -> Column:
        return F.array_sort(F.collect_set(F.when(kind, F.col("part"))))

    grouped = naming.unionByName(named).groupBy("record_id").agg(
        of(F.col("type") == "request").alias("requests"), of(F.col("type") != "request").alias("metadata"))
    none = F.array().cast(grouped.schema["requests"].dataType)
    return captures.join(grouped, "record_id", "left").select(
        "record_id", "response", F.coalesce("requests", none).alias("requests"), F.coalesce("metadata", none).alias("metadata"))


def archived_pages(spark: SparkSession, path: str, key_type: str = "long") -> DataFrame:
    """What the archives of ``write_archives`` hold: one row per page with its payload's size and digest.

    ``refers_to`` is the key of the page that holds the payload of a revisit.
    """
    checkpoint_root(spark)
    # Without the payloads the records are small; they are kept, so that the archives are read once.
    records = read_records(spark, path).select(
        "record_id", "type", "concurrent_to", "payload_digest", F.octet_length("payload").cast("long").alias("bytes"),
        F.when(F.col("type") == "response", F.sha2("payload", 256)).alias("digest"),
        F.when(F.col("type") == "metadata", F.col("payload").cast("string")).alias("fields")).checkpoint()
    key = F.regexp_extract(F.col("metadata")[0]["fields"], r"key: ([^\r]*)", 1)
    pages = assemble_captures(records).select(
        F.when(key != "", key).cast(key_type).alias("page_id"), F.col("response.type").alias("record_type"),
        F.coalesce("response.digest", F.substring_index("response.payload_digest", ":", -1)).alias("payload_digest"),
        F.col("response.bytes").alias("payload_bytes"))
    revisited = pages.filter("record_type = 'revisit'").select("payload_digest").distinct()
    stored = (pages.filter("record_type = 'response'").join(revisited, "payload_digest", "left_semi").groupBy("payload_digest")
              .agg(F.min("page_id").alias("_stored"), F.max("payload_bytes").alias("_bytes")))
    is_revisit = F.col("record_type") == "revisit"
    return join_small(pages, stored, ["payload_digest"], "left").select(
        "page_id", F.when(is_revisit, F.col("_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"), "payload_digest",
        "record_type", F.when(is_revisit, F.col("_stored")).alias("refers_to"))
