"""Quality rules whose cutoffs follow each language and source.

One scan measures every text. Quantile sketches of the measures, one per
language and source, merge into those of the language and of the whole corpus.
From each come the limits beyond which a document is an outlier among its own
kind; the limits are joined to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolog.llm.tables import Steps, read_documents
from chronolog.llm.text_arrays import BYTE_VALUES, SPACED, Words, covered, gram_hashes, gram_starts, per_text, repeats, runs, slices, span_hashes, within

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
MARKS = np.isin(np.arange(256), np.frombuffer(b"!?=~^_@/\\+{}[]", np.uint8))
CONTINUED = (np.arange(256) & 0xC0) == 0x80  # later bytes of a UTF-8 character

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines"]

# Measures and the least spread that each is taken to have, so that a measure
# which is zero nearly everywhere doesn't reject single odd characters.
MEASURES = {
    "symbol_share": ("try_divide(n_symbols, word_chars)", 0.01),
    "mark_share": ("try_divide(n_marks, word_chars)", 0.01),
    "capital_share": ("try_divide(n_capitals, word_chars)", 0.02),
    "dup_line_share": ("try_divide(n_dup_lines, n_lines)", 0.06),
    "word_length": ("try_divide(word_chars, n_words)", 0.4),
}
SPREADS = 8  # distance of a limit from the median, in spreads between the 10 % quantile and the median
HALF_OWN = 100  # documents at which a group's own limits count as much as those of its language, or the corpus
MERGED_BY = 100  # tasks' sketches that meet first, before those of a whole group do
SKETCH_K = 400


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = Words(batch["text"], SPACED)
        data, begins = words.data, words.offsets[:-1]
        count = lambda kind: np.add.reduceat(kind[data], begins, dtype=np.int64)

        starts, ends = runs(data != 10)
        filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
        starts, ends = starts[filled], ends[filled]
        line_first = np.searchsorted(starts, words.offsets)
        line_text = np.repeat(np.arange(batch.num_rows), np.diff(line_first))
        _, later = repeats(within(span_hashes(data, BYTE_VALUES, starts, ends), line_text))

        at = np.flatnonzero(gram_starts(words.first, WINDOW))
        twice, _ = repeats(within(gram_hashes(words.hashes, WINDOW)[at], words.texts_of()[at]))
        repeated = covered(at[twice], WINDOW, len(words.hashes))

        found = [
            words.counts,
            count(SPACED & ~CONTINUED),
            count(SYMBOLS),
            per_text(later, line_first),
            per_text(repeated, words.first),
            count(CAPITALS),
            count(MARKS),
            np.diff(line_first),
        ]
        yield pa.record_batch(
            [batch["doc_id"], batch["lang"], batch["source"], *(pa.array(x, pa.int64()) for x in found)],
            ["doc_id", "lang", "source", *COUNTS],
        )


def _limits(measured: DataFrame) -> DataFrame:
    """``(lang, source, n, far_*, mid_*)`` of each group of documents; rows
    with ``level`` 1 are of a whole language, and 2 of the whole corpus."""
    merge = [F.kll_merge_agg_double(m).alias(m) for m in MEASURES]
    some = measured.withColumn("some", F.spark_partition_id() % MERGED_BY).groupBy("lang", "source", "some")
    each = some.agg(*(F.kll_sketch_agg_double(m, F.lit(SKETCH_K)).alias(m) for m in MEASURES)).groupBy("lang", "source").agg(*merge)
    levels = (
        each.select(F.lit(0).alias("level"), "*")
        .union(each.groupBy("lang").agg(*merge).select(F.lit(1), "lang", F.lit(None), *MEASURES))
        .union(each.groupBy(F.lit(2).alias("level")).agg(*merge).select("level", F.lit(None), F.lit(None), *MEASURES))
    )
    limits = []
    for m, (_, least) in MEASURES.items():
        at = lambda q, m=m: F.kll_sketch_get_quantile_double(m, F.lit(q))
        limits.append((F.lit(SPREADS) * F.greatest(at(0.5) - at(0.1), F.lit(least))).alias(f"far_{m}"))
        limits.append(at(0.5).alias(f"mid_{m}"))
    return levels.select("level", "lang", "source", F.kll_sketch_get_n_double("word_length").alias("n"), *limits)


def _blended(own: str, n: str, wider: Column, fields: list[str]) -> Column:
    """The limits ``own`` of a group of ``n`` documents, drawn to the ``wider`` group's the
    more the smaller it is."""
    share = F.coalesce(F.col(n) / (F.col(n) + HALF_OWN), F.lit(0.0))
    return F.struct(*((share * F.coalesce(F.col(f"{own}.{f}"), F.lit(0.0)) + (1 - share) * wider[f]).alias(f) for f in fields))


def quality_rules(docs: DataFrame) -> DataFrame:
    """Measures and verdict for each row of ``docs (doc_id, text, lang, source)``.

    Words are cut at ASCII white space. Returns ``doc_id``, ``n_words``, ``word_chars``
    (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that
    repeat an earlier one), ``n_repeat_words`` (words in windows of eight that occur
    twice or more), ``base_failed`` (under 20 words, or over 30 % repeated), ``kept``
    and ``failed_rules``, the measures beyond their limits.

    A null or empty text has no words and fails. A null language or source is a group
    of its own. An empty table gives no rows; repeated rows are judged alike."""
    steps = Steps(docs.sparkSession, "quality-rules")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"))
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    counted = steps.write(docs.mapInArrow(_measure, schema), "counted")
    failed = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    measured = counted.select("*", F.expr(failed).alias("base_failed"), *(F.expr(e).alias(m) for m, (e, _) in MEASURES.items()))

    limits = steps.write(_limits(measured.where("not base_failed")), "limits")
    fields = [c for c in limits.columns if c.startswith(("far_", "mid_"))]
    own = limits.where("level = 0").select(F.col("lang").alias("lang0"), F.col("source").alias("source0"), F.struct(fields).alias("own"), F.col("n").alias("n0"))
    shared = limits.where("level = 1").select(F.col("lang").alias("lang1"), F.struct(fields).alias("of_lang"), F.col("n").alias("n1"))
    whole = limits.where("level = 2").select(F.lit(0).alias("zero"), F.struct(fields).alias("of_all"))
    joined = (
        measured.join(own, F.col("lang").eqNullSafe(F.col("lang0")) & F.col("source").eqNullSafe(F.col("source0")), "left")
        .join(shared, F.col("lang").eqNullSafe(F.col("lang1")), "left")
        .join(F.broadcast(whole), F.col("zero") == F.lit(0), "left")
        .withColumn("wider", _blended("of_lang", "n1", F.col("of_all"), fields))
        .withColumn("at", _blended("own", "n0", F.col("wider"), fields))
    )
    beyond = [
        F.when((F.abs(F.col(m) - F.col(f"at.mid_{m}")) if m == "word_length" else F.col(m) - F.col(f"at.mid_{m}")) > F.col(f"at.far_{m}"), F.lit(m))
        for m in MEASURES
    ]
    rules = F.array_compact(F.array(*beyond))
    return joined.select(
        "doc_id", *COUNTS[:5], "base_failed", (~F.col("base_failed") & (F.size(rules) == 0)).alias("kept"), rules.alias("failed_rules")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and the verdict of the quality rules for every document."""
    return quality_rules(read_documents(spark, data_dir))
