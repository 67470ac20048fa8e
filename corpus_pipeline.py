"""Prepares a document table for training: five stages, each a Parquet table.

Run it with ``run(spark, data_dir)``, where ``data_dir`` holds ``documents.parquet`` and
``benchmark.parquet``. Every stage takes and returns documents with all their columns,
except the last, which returns packed token sequences. Documents are told apart by what
is judged or by a number for each row, so those without a doc_id, or with the same one, are
judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolog.llm.decontamination import benchmark_overlap
from chronolog.llm.line_dedup import remove_repeated_lines
from chronolog.llm.near_duplicates import near_duplicate_groups
from chronolog.llm.packing import pack
from chronolog.llm.quality_rules import quality_rules
from chronolog.llm.tables import Steps, read_documents, small


ROW = "row_of_stage"
PASSAGE_WORDS = 5  # a benchmark item may be a single common word, which tells nothing


def _numbered(steps: Steps, docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row. They are written, as a later read could
    number them otherwise."""
    return steps.write(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _by_row(numbered: DataFrame) -> DataFrame:
    """The rows' numbers or hashes in place of their doc_id."""
    return numbered.drop("doc_id").withColumnRenamed(ROW, "doc_id")


def _hashed(docs: DataFrame, *judged: str | Column) -> DataFrame:
    """``docs`` with a hash of the columns that a verdict depends on in place of a number;
    unlike numbers, it is the same in every read, so nothing is written."""
    return docs.withColumn(ROW, F.xxhash64(*judged))


def _without(steps: Steps, docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents but for the rows whose numbers or hashes are in ``dropped (doc_id)``."""
    rows = steps.write(dropped.select(F.col("doc_id").alias("dropped_row")).distinct(), "dropped")
    return docs.join(small(rows), F.col(ROW) == F.col("dropped_row"), "left_anti").drop(ROW)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    hashed = _hashed(docs, "text", F.coalesce("lang", F.lit("")), F.col("lang").isNull(), F.coalesce("source", F.lit("")), F.col("source").isNull())
    return _without(Steps(spark, "quality-stage"), hashed, quality_rules(_by_row(hashed)).where("not kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier row has; those that only repeat
    earlier ones go. ``n_chars`` follows the text."""
    numbered = _numbered(Steps(spark, "line-stage"), docs.withColumn("id_of_document", F.col("doc_id")))
    left = remove_repeated_lines(_by_row(numbered)).where("removed_lines = 0 or text rlike '[^ \\t\\r\\n]'")
    left = left.drop("doc_id").withColumnRenamed("id_of_document", "doc_id")
    if "n_chars" in docs.columns:
        size = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        left = left.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity 0.8."""
    steps = Steps(spark, "near-duplicate-stage")
    numbered = _numbered(steps, docs)
    return _without(steps, numbered, near_duplicate_groups(_by_row(numbered)).where("not kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage of ``PASSAGE_WORDS`` words or more with the benchmark."""
    hashed = _hashed(docs, "text")
    found = benchmark_overlap(_by_row(hashed), read_documents(spark, data_dir, "benchmark"))
    return _without(Steps(spark, "decontamination-stage"), hashed, found.where(F.exists("spans", lambda x: x["end"] - x["first"] >= PASSAGE_WORDS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens, cut into sequences of equal length."""
    return pack(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; returns the last one's table."""
    steps = Steps(spark, "corpus")
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = steps.write(stage(spark, docs, data_dir), name)
    return docs
