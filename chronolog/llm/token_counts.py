"""Token counts without token ids: each distinct pre-token is encoded once.

A first scan lists the distinct pre-tokens of the corpus, and a table of their piece
counts is made. The most frequent ones go to every task, which adds up their
pieces on the spot; the rest are joined to the documents' frequencies by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolog.llm.tables import Steps, read_documents
from chronolog.llm.text_arrays import SPACED, Words, per_text, repeats, slices, within
from chronolog.llm.word_pieces import WordPieces, shared_tokenizer

COMMON = 1_000_000  # pre-tokens sent to every task, 16 bytes each
HELD = 400_000  # distinct pre-tokens that a task gathers before it passes them on
TOKEN_LIMIT = 2048


def _merged(parts: list[tuple]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    hashes, counts = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    words = pa.chunked_array([p[2] for p in parts]).take(pa.array(first)).combine_chunks()
    return distinct, np.bincount(inverse, counts, len(distinct)).astype(np.int64), words


def _pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    passed = lambda x: pa.record_batch([x[2].cast(pa.string()), pa.array(x[1])], ["word", "n"])
    for batch in slices(batches):
        words = Words(batch["text"], SPACED)
        distinct, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
        if len(distinct):
            held = [_merged([*held, (distinct, counts, words.strings(first))])]
            if len(held[0][0]) >= HELD:
                yield passed(held.pop())
    if held:
        yield passed(held[0])


def _pieces(tokenizer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordPieces(tokenizer.value)
        for batch in slices(batches, "word"):
            _, counts = encoder.encode(batch["word"].to_pylist())
            hashes = Words(batch["word"], SPACED).hashes.view(np.int64)
            yield pa.record_batch([pa.array(hashes), pa.array(counts), batch["n"]], ["hash", "pieces", "n"])

    return run


def _sums(common):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pieces = common.value
        for batch in slices(batches):
            words = Words(batch["text"], SPACED)
            at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
            found = known[at] == words.hashes
            total = per_text(np.where(found, pieces[at], 0), words.first)
            owner, hashes = words.texts_of()[~found], words.hashes[~found]
            _, first, counts = np.unique(within(hashes, owner), return_index=True, return_counts=True)
            order = np.argsort(first)
            first, counts = first[order], counts[order]
            rare = pa.StructArray.from_arrays([pa.array(hashes[first].view(np.int64)), pa.array(counts, pa.int32())], ["hash", "n"])
            ends = pa.array(np.searchsorted(owner[first], np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.record_batch(
                [batch["doc_id"], pa.array(np.diff(words.offsets) - 1, pa.int64()), pa.array(total, pa.int64()), pa.ListArray.from_arrays(ends, rare)],
                ["doc_id", "n_bytes", "common", "rare"],
            )

    return run


def _frequent(pieces: DataFrame, most: int) -> DataFrame:
    """The pre-tokens above some frequency, at most ``most`` of them. A count for each
    class of frequencies (some hundreds) gives the limit, so nothing is sorted."""
    level = F.floor(8 * F.log2("n"))
    sizes = pieces.groupBy(level.alias("level")).agg(F.count("*").alias("size")).orderBy(F.desc("level")).collect()
    levels = [x["level"] for x, total in zip(sizes, accumulate(x["size"] for x in sizes)) if total <= most]
    return pieces.where(level >= min(levels)) if levels else pieces.limit(0)


def token_counts(docs: DataFrame, tokenizer: str | None = None, common: int = COMMON) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row of
    ``docs (doc_id, text)``. ``tokenizer`` is the path of a tokenizers file.

    A null or empty text has no bytes and no tokens. Repeated rows count one by
    one. An empty table gives no rows."""
    spark = docs.sparkSession
    steps = Steps(spark, "token-counts")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shared = shared_tokenizer(spark, tokenizer)
    words = docs.select("text").mapInArrow(_pretokens, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    pieces = steps.write(words.mapInArrow(_pieces(shared), "hash long, pieces long, n long"), "pieces")

    top = _frequent(pieces, common).select("hash", "pieces").toArrow()
    known, count = top["hash"].to_numpy().view(np.uint64), top["pieces"].to_numpy()
    order = np.argsort(known)
    known = np.append(known[order], np.uint64((1 << 64) - 1))  # never empty
    sent = spark.sparkContext.broadcast((known, np.append(count[order], 0).astype(np.int64)))

    schema = "doc_id long, n_bytes long, common long, rare array<struct<hash: long, n: int>>"
    summed = steps.write(docs.mapInArrow(_sums(sent), schema).withColumn("row", F.monotonically_increasing_id()), "summed")
    rare = (
        summed.select("row", F.explode("rare").alias("x"))
        .select("row", F.col("x.hash").alias("hash"), F.col("x.n").alias("times"))
        .join(pieces.select("hash", "pieces"), "hash")
        .groupBy("row")
        .agg(F.sum(F.col("times") * F.col("pieces")).alias("more"))
    )
    return summed.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_bytes", (F.col("common") + F.coalesce("more", F.lit(0))).alias("n_tokens")
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it is too long for one
    sequence of ``TOKEN_LIMIT`` tokens."""
    return token_counts(read_documents(spark, data_dir)).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
