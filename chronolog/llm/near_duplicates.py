"""Near-duplicate documents: fast similarity sketches, banding, exact checks.

1. One scan gives each document the size and a key of its shingle set and the
   band keys of its sketch. Documents with equal sets form one class; only its
   smallest document goes on.
2. In each band bucket the smallest document is compared with every other one,
   so a bucket costs as many pairs as it has members. Pairs are confirmed on
   full shingle sets, and links joined to components.
3. Members of a bucket that are still apart may be linked to each other, not to
   the smallest. For these an exact search follows: two sets as similar as asked
   must share one of their rarest shingles (as many as may differ, plus one).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolog.llm.components import components
from chronolog.llm.similarity_sketch import band_keys, sketches
from chronolog.llm.tables import Steps, read_documents, small
from chronolog.llm.text_arrays import LOWERED_VALUES, SPACED, Words, gram_hashes, mix, slices

BINS, BANDS, ROWS = 256, 42, 6  # two sets of similarity 0.8 miss each other once in 300,000 times


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, one text after the other, and
    the index of each text's first (with the count last). A text of fewer words
    than ``size`` has them all as its one shingle; one without words has none."""
    words = Words(texts, SPACED, LOWERED_VALUES)
    grams = gram_hashes(words.hashes, size)
    sets = []
    for begin, end in zip(words.first[:-1], words.first[1:]):
        if end - begin >= size:
            sets.append(np.unique(grams[begin : end - size + 1]))
        else:
            sets.append(gram_hashes(words.hashes[begin:end], end - begin) if end > begin else grams[:0])
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def _lists(values: np.ndarray, first: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))


def _scan(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, first = shingle_sets(batch["text"], size)
            total = np.zeros((2, len(shingles) + 1), np.uint64)
            np.cumsum(shingles, out=total[0, 1:])
            np.cumsum(mix(shingles), out=total[1, 1:])
            key = total[:, first[1:]] - total[:, first[:-1]]
            bands = band_keys(sketches(shingles, first, BINS), BANDS, ROWS)
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    pa.array(np.diff(first), pa.int64()),
                    *(pa.array(k.view(np.int64)) for k in key),
                    _lists(bands.reshape(-1), np.arange(len(bands) + 1) * BANDS),
                ],
                ["doc_id", "n_shingles", "key1", "key2", "bands"],
            )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch["doc_id"], _lists(*shingle_sets(batch["text"], size))], ["id", "shingles"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    of = lambda side: sets.select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}"))
    both = pairs.join(of("b"), "b").join(of("a"), "a")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of buckets in which some pair neither was compared nor is joined
    by now: ``(id, root)``."""
    rooted = members.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    mixed = (
        rooted.where("id > least").groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    )
    return rooted.join(mixed.select("band"), "band", "left_semi").select("id", "root").distinct()


def _rare_pairs(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs from different components that share one of their rarest shingles.

    Sets with similarity of at least p % share p % of either one, so any
    ``n - ceil(p n / 100) + 1`` shingles of a set of ``n`` hold a shared one; in one
    common order, both sets' first so many do. From the first shared shingle on, enough
    must be left of both sets for the overlap that they need, or the join drops the pair."""
    rows = apart.join(sets, "id").select("id", "root", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    spread = rows.groupBy("shingle").agg(F.count("*").alias("spread"), F.min("root").alias("low"), F.max("root").alias("high"))
    ranked = rows.join(spread, "shingle").groupBy("id", "root", "n").agg(
        F.array_sort(F.collect_list(F.struct("spread", "shingle", (F.col("low") < F.col("high")).alias("mixed")))).alias("all")
    )
    first = (
        ranked.select("id", "root", "n", F.posexplode(F.expr(f"slice(all, 1, n - cast(ceil({percent} * n / 100) as int) + 1)")).alias("place", "x"))
        .where("x.mixed")
        .select("id", "root", F.col("x.shingle").alias("shingle"), "n", (F.col("n") - F.col("place")).alias("rest"))
    )
    other = first.toDF("other", "other_root", "shingle", "other_n", "other_rest")
    enough = F.expr(f"{100 + percent} * least(rest, other_rest) >= {percent} * (n + other_n)")
    pair = (F.col("id") < F.col("other")) & (F.col("root") != F.col("other_root")) & enough
    return (
        first.join(other, (first["shingle"] == other["shingle"]) & pair)
        .select(F.col("id").alias("a"), F.col("other").alias("b"))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs (doc_id, text)`` by near-equal text.

    Two documents are linked if their sets of ``size``-word shingles (ASCII letters
    lowered, words cut at ASCII white space) share ``percent`` % of their union. Returns
    per row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable over links) and ``kept`` (whether it is the row's own).

    A null, empty or blank text has no shingles and is linked with nothing. Rows
    that repeat a doc_id stand for one document. A null doc_id takes part only as
    a copy: it gets the component of documents with the same shingles, or null.
    An empty table gives no rows; other columns are ignored."""
    spark = docs.sparkSession
    steps = Steps(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, key1 long, key2 long, bands array<long>"
    scanned = steps.write(docs.mapInArrow(_scan(size), schema), "scanned")

    key = ["n_shingles", "key1", "key2"]
    classes = steps.write(scanned.where("n_shingles > 0").groupBy(key).agg(F.min("doc_id").alias("class_id")), "classes")
    banded = (
        scanned.join(classes, key)
        .where("doc_id = class_id")
        .select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    )
    shared = banded.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    shared = small(steps.write(shared.select("band", "least"), "shared"))
    members = steps.write(banded.join(shared, "band"), "members")

    ids = small(steps.write(members.select(F.col("id").alias("doc_id")).distinct(), "ids"))
    sets = docs.join(ids, "doc_id", "left_semi").mapInArrow(_sets(size), "id long, shingles array<long>")
    sets = steps.write(sets.dropDuplicates(["id"]), "sets")
    pairs = members.where("id > least").select(F.col("least").alias("a"), F.col("id").alias("b")).distinct()
    links = steps.write(_confirmed(pairs, sets, percent), "links")
    groups = components(links, steps, "groups")

    apart = steps.write(_apart(members, groups), "apart")
    more = steps.write(_confirmed(_rare_pairs(apart, sets, percent), sets, percent), "more")
    if not more.isEmpty():
        groups = components(links.union(more), steps, "all-groups")
    steps.drop("shared", "members", "ids", "sets", "links", "apart", "more")

    found = classes.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
    found = found.select(*key, F.coalesce("root", "class_id").alias("root"))
    component = F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc_id"))
    return (
        scanned.drop("bands")
        .join(found, key, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate group, on shingles of four words."""
    return near_duplicate_groups(read_documents(spark, data_dir), size=4)
