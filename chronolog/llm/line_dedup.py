"""Removes passages of whole lines that occurred before, with DataFrame functions only.

A gram is a line and as many after it as make ``GRAM_WORDS`` words. Among the grams
that begin in each span of lines the least hash is kept as a fingerprint, so every
repeated passage of ``SPAN_WORDS`` words has one. A later fingerprint is aligned with the
first equal one, the match is extended line by line both ways, and the later lines go.
The first occurrence of a line is never removed, and no passage of ``SPAN_WORDS`` words
that repeats an earlier one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronolog.llm.tables import Steps, read_documents

GRAM_WORDS, SPAN_WORDS = 30, 50


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line of ``docs (doc, text)``; lines with words get their place among these (``at``) and
    the number of words before them (``before``)."""
    rows = docs.select("doc", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    content = F.btrim("content", F.lit(" \t\r"))
    rows = rows.select("doc", "line", F.xxhash64(content).alias("hash"), F.regexp_count(content, F.lit(r"[^ \t-\r]+")).alias("words"))
    rows = rows.repartition("doc").dropDuplicates(["doc", "line"])
    past = Window.partitionBy("doc").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda x: F.coalesce(F.sum(x).over(past), F.lit(0)).cast("long")
    return rows.select("*", total(F.signum("words")).alias("at"), total("words").alias("before"))


def _fingerprints(lines: DataFrame) -> DataFrame:
    """``(doc, at, key, previous)``: kept grams, and where the document last had
    the same one."""
    doc = Window.partitionBy("doc").orderBy("before")
    gram = doc.rangeBetween(0, GRAM_WORDS - 1)
    reach = SPAN_WORDS - GRAM_WORDS
    same = Window.partitionBy("doc", "key").orderBy("at")
    return (
        lines.where("words > 0")
        .select("doc", "at", "before", F.when(F.sum("words").over(gram) >= GRAM_WORDS, F.xxhash64(F.collect_list("hash").over(gram))).alias("key"))
        .withColumn("least", F.min("key").over(doc.rangeBetween(0, reach)))
        .withColumn("chosen", F.max("least").over(doc.rangeBetween(-reach, 0)))
        .where("key = chosen")
        .select("doc", "at", "key", F.lag("at").over(same).alias("previous"))
    )


def _repeated(lines: DataFrame, kept: DataFrame) -> DataFrame:
    """``(doc, line)`` of all lines in later repeats."""
    new = kept.where("previous is null")
    first = new.groupBy("key").agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    across = new.join(first, "key").where("doc > first.doc").select("doc", F.col("first.doc").alias("source"), (F.col("at") - F.col("first.at")).alias("shift"))
    inside = kept.where("previous is not null").select("doc", F.col("doc").alias("source"), (F.col("at") - F.col("previous")).alias("shift"))
    aligned = across.union(inside).distinct()

    filled = lines.where("words > 0")
    earlier = filled.select(F.col("doc").alias("source"), F.col("at").alias("source_at"), "hash")
    equal = (
        aligned.join(filled, "doc")
        .withColumn("source_at", F.col("at") - F.col("shift"))
        .join(earlier, ["source", "source_at", "hash"])
        .select("doc", "source", "shift", "line", "at", "words")
    )
    match = ["doc", "source", "shift"]
    runs = equal.withColumn("run", F.col("at") - F.row_number().over(Window.partitionBy(match).orderBy("at")))
    words = F.sum("words").over(Window.partitionBy(*match, "run"))
    return runs.withColumn("run_words", words).where(F.col("run_words") >= GRAM_WORDS).select("doc", "line").distinct()


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs (doc_id, text, ...)`` without passages that an earlier document, or the
    same one further up, has line for line; earlier means a smaller doc_id.

    All columns are returned, ``text`` shortened, with ``removed_lines``, the number of
    lines taken out. Lines are compared without white space at their ends; words are
    cut at ASCII white space. Blank lines never match and stay.

    A null text, or a row without doc_id, is returned as it is. Rows that repeat a doc_id with
    another text are documents of their own, ordered by a hash of it; equal rows stand for
    one document and are shortened alike. An empty table gives no rows."""
    steps = Steps(docs.sparkSession, "line-dedup")
    key = F.when(F.col("doc_id").isNotNull(), F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash")))
    lines = steps.write(_lines(docs.select(key.alias("doc"), "text").where("doc is not null")), "lines")
    kept = steps.write(_fingerprints(lines), "fingerprints")
    gone = steps.write(_repeated(lines, kept), "repeated")
    marks = (
        lines.select("doc", "line")
        .join(gone.select("doc").distinct(), "doc", "left_semi")
        .join(gone.withColumn("gone", F.lit(True)), ["doc", "line"], "left")
        .groupBy("doc")
        .agg(F.array_sort(F.collect_list(F.struct("line", F.coalesce("gone", F.lit(False)).alias("gone")))).alias("marks"))
    )
    found = "x" * (1 + max(map(len, docs.columns)))  # no column of docs has this name
    marks = steps.write(marks.select(F.struct("doc", F.transform("marks", lambda x: x["gone"]).alias("gone")).alias(found)), "marks")
    steps.drop("lines", "fingerprints", "repeated")

    gone = F.col(f"{found}.gone")
    lined = F.arrays_zip(F.split("text", "\n").alias("line"), gone.alias("gone"))
    left = F.transform(F.filter(lined, lambda x: ~F.coalesce(x["gone"], F.lit(False))), lambda x: x["line"])
    text = F.when(gone.isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    removed = F.coalesce(F.size(F.filter(gone, lambda x: x)), F.lit(0))
    # Texts are shuffled at any size, so disk use grows in step with them. The marks are hashed: texts needn't be sorted.
    joined = docs.join(marks.hint("shuffle_hash"), key == F.col(f"{found}.doc"), "left")
    others = [F.col(f"`{c}`") if c != "text" else text.alias("text") for c in docs.columns if c != "removed_lines"]
    return joined.select(*others, F.when(gone.isNull(), 0).otherwise(removed).alias("removed_lines"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that repeat earlier ones."""
    return remove_repeated_lines(read_documents(spark, data_dir).select("doc_id", "text"))
