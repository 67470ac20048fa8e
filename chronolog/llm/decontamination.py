"""Benchmark decontamination by winnowed fingerprints.

From each run of ``SPAN - GRAM + 1`` consecutive word grams of a text the least hash
is kept. A benchmark window of ``SPAN`` words holds one such run, so a document with
the same words keeps the same gram: comparing kept fingerprints finds every shared
window. Hits are extended to whole windows, which must be equal in full.

Documents are never shuffled. The benchmark's fingerprints are shared out in
parts of bounded size, with one scan of the documents for each part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolog.llm.tables import Steps, read_documents
from chronolog.llm.text_arrays import ALNUM, LOWERED_VALUES, Words, covered, gram_hashes, gram_starts, slices

SPAN, GRAM = 10, 6
PART_BYTES = 32 << 20  # benchmark text for one scan of the documents


def winnowed(words: Words) -> np.ndarray:
    """Which grams are kept: the least of some run of grams within one text.
    Equal hashes are equal grams, so keeping every one of them changes no match."""
    grams = gram_hashes(words.hashes, GRAM)
    run = SPAN - GRAM + 1
    keep = np.zeros(len(grams), bool)
    begins = np.flatnonzero(gram_starts(words.first, SPAN))
    least = grams[begins]
    for i in range(1, run):
        least = np.minimum(least, grams[begins + i])
    for i in range(run):
        at = begins + i
        keep[at[grams[at] == least]] = True
    return keep


class Index:
    """Fingerprints and windows of some benchmark items. ``windows`` maps the
    length of a window to its distinct hashes, sorted, and the items of each."""

    def __init__(self, items: list[str], texts: pa.Array):
        words = Words(texts, ALNUM, LOWERED_VALUES)
        self.items = np.array(items, object)
        self.fingerprints = np.unique(gram_hashes(words.hashes, GRAM)[winnowed(words)])
        self.windows = {}
        sizes = np.minimum(words.counts, SPAN)
        for size in np.unique(sizes[sizes > 0]).tolist():
            at = np.flatnonzero(gram_starts(words.first, size) & (sizes == size)[words.texts_of()])
            pairs = np.unique(np.stack([gram_hashes(words.hashes, size)[at], words.texts_of()[at].astype(np.uint64)], 1), axis=0)
            hashes, first = np.unique(pairs[:, 0], return_index=True)
            self.windows[size] = hashes, np.append(first, len(pairs)), pairs[:, 1].astype(np.int64)

    def candidates(self, words: Words, size: int) -> np.ndarray:
        """Where a window of ``size`` words may lie: all around shared
        fingerprints, or anywhere for one too short to hold a fingerprint."""
        possible = gram_starts(words.first, size)
        if size < SPAN:
            return np.flatnonzero(possible)
        kept = np.flatnonzero(winnowed(words))
        hits = kept[_found(gram_hashes(words.hashes, GRAM)[kept], self.fingerprints) >= 0]
        near = np.unique((hits[:, None] - np.arange(SPAN - GRAM + 1)).ravel())
        near = near[near >= 0]
        return near[possible[near]]


def _found(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """The index of each value in the sorted array ``among``, or -1."""
    if not len(among):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return np.where(among[at] == values, at, -1)


def _scan(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in slices(batches):
            words = Words(batch["text"], ALNUM, LOWERED_VALUES)
            owner = words.texts_of()
            starts, sizes, texts, items = [], [], [], []
            for size, (hashes, first, of) in index.windows.items():
                at = index.candidates(words, size)
                window = _found(gram_hashes(words.hashes, size)[at], hashes)
                at, window = at[window >= 0], window[window >= 0]
                starts.append(at)
                sizes.append(np.full(len(at), size))
                seen = np.unique(np.stack([owner[at], window], 1), axis=0)
                many = first[seen[:, 1] + 1] - first[seen[:, 1]]
                texts.append(np.repeat(seen[:, 0], many))
                inside = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                items.append(of[np.repeat(first[seen[:, 1]], many) + inside])
            join = lambda parts: np.concatenate([np.empty(0, np.int64), *parts]).astype(np.int64)
            hit = covered(join(starts), join(sizes), len(words.hashes))

            # Runs of hit words, cut where a text ends.
            position = np.arange(len(hit)) - np.repeat(words.first[:-1], words.counts)
            opens = hit & ((position == 0) | ~np.roll(hit, 1))
            closes = hit & (np.roll(position, -1) == 0) | hit & ~np.roll(hit, -1)
            begin, end = np.flatnonzero(opens), np.flatnonzero(closes)
            spans = pa.StructArray.from_arrays([pa.array(position[begin], pa.int64()), pa.array(position[end] + 1, pa.int64())], ["first", "end"])
            pairs = np.unique(np.stack([join(texts), join(items)], 1), axis=0)
            counted = lambda of: pa.array(np.searchsorted(of, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.record_batch(
                [
                    batch["row"],
                    batch["doc_id"],
                    pa.array(words.counts, pa.int64()),
                    pa.ListArray.from_arrays(counted(owner[begin]), spans),
                    pa.ListArray.from_arrays(counted(pairs[:, 0]), pa.array(index.items[pairs[:, 1]], pa.string())),
                ],
                ["row", "doc_id", "n_words", "spans", "items"],
            )

    return run


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Which words of ``docs (doc_id, text)`` repeat ``benchmark (item_id, text)``.

    Words are runs of ASCII letters (lowered), digits and all characters beyond
    ASCII. A shared passage is any ten consecutive words of an item, or the whole of
    a shorter item. Returns per row ``doc_id``, ``n_words``, ``spans`` (runs of hit
    words, ``first`` and ``end``, from 0) and ``items`` (sorted item ids, as strings).

    Null and empty texts have no words and match nothing, on either side. Items without
    an id are ignored. An empty benchmark hits nothing; an empty document table gives no
    rows. Rows that repeat a doc_id, or have none, appear once each.

    A benchmark of over ``part_bytes`` is compared part by part; the documents are then
    written with a number for each row, by which the parts' findings are put together."""
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    parts = math.ceil(total / part_bytes) or 1
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    if parts > 1:
        docs = Steps(spark, "decontamination").write(docs, "numbered")
    schema = "row long, doc_id long, n_words long, spans array<struct<first: long, end: long>>, items array<string>"
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").toArrow()
        index = Index(rows["item_id"].to_pylist(), rows["text"].combine_chunks())
        hits = docs.mapInArrow(_scan(spark.sparkContext.broadcast(index)), schema)
        found = hits if found is None else found.union(hits)
    if parts > 1:
        same = [F.min(c).alias(c) for c in ("doc_id", "n_words")]
        found = found.groupBy("row").agg(*same, F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"))
    return found.select("doc_id", "n_words", F.array_sort("spans").alias("spans"), F.array_sort(F.array_distinct("items")).alias("items"))


def contaminated_words(spans: str = "spans") -> Column:
    """The number of words in the union of sorted ``spans``."""
    add = lambda done, x: F.struct(
        (done["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["first"], done["end"]))).alias("n"),
        F.greatest(done["end"], x["end"]).alias("end"),
    )
    zero = F.lit(0).cast("long")
    return F.aggregate(spans, F.struct(zero.alias("n"), zero.alias("end")), add, lambda done: done["n"])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words it shares with the benchmark, and with how many
    items; ``items_sha256`` is a digest of the item ids."""
    found = benchmark_overlap(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark"))
    hit = contaminated_words()
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        "spans",
    )
