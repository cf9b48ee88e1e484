"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet and read again as the next stage's ``docs``.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confsmith.llm.near_duplicates import keep_one_of_each
from confsmith.llm.personal_data import mask_personal_data
from confsmith.llm.quality_rules import judge_quality
from confsmith.llm.queries import tokenizer_path
from confsmith.llm.sentence_pieces import encode_texts
from confsmith.llm.source_mix import mix_sources
from confsmith.session import scratch_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(docs).filter("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def mask_private_spans(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def order_by_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, sources interleaved to their weights."""
    return mix_sources(docs).orderBy("slot", "place").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as SentencePiece ids in place of texts; ordered by ``part`` and ``part_row`` they are in training order.

    Files are read in any order, so the order in which ``docs`` was written is kept as the number of each row's file and its row there.
    """
    # A task that writes several files numbers them at the end of their names.
    task, file = (F.regexp_extract("_metadata.file_name", r"^part-(\d+)-.*-c(\d+)", k).cast("long") for k in (1, 2))
    placed = docs.select("*", (1_000_000 * task + file).alias("part"), F.col("_metadata.row_index").alias("part_row"))
    return encode_texts(placed, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_private_spans),
    ("source mix", order_by_mix),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents.parquet`` in ``folder``; results go below ``spark.checkpoint.dir``."""
    docs, target = spark.read.parquet(f"{folder}/documents.parquet"), scratch_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
