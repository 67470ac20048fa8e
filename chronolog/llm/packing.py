"""Concatenate and cut: all documents as one token stream, in equal sequences.

The first pass encodes each partition and notes every document's place in it. Prefix
sums of the partitions' totals then give places in the whole stream, and the second
pass cuts at multiples of the sequence length. No row is shuffled, and only the last
sequence is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronolog.llm.tables import Steps, read_documents, small
from chronolog.llm.text_arrays import slices
from chronolog.llm.word_pieces import WordPieces, shared_tokenizer, words_of

SEQUENCE = 2048
END_ID = 1  # closes each document
_encoders: dict[int, WordPieces] = {}  # one per Python worker, for all its tasks


def _binaries(ids: np.ndarray, first: np.ndarray) -> pa.Array:
    """The ids of each row as little-endian bytes."""
    offsets = (first * ids.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(ids))]).cast(pa.binary())


def _encode(tokenizer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(tokenizer.value)
        pieces = _encoders.get(key) or _encoders.setdefault(key, WordPieces(tokenizer.value))
        part, done = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids, counts = pieces.texts(words_of(batch["text"]))
            closed = np.insert(ids, np.cumsum(counts), END_ID)
            first = np.concatenate([[0], np.cumsum(counts + 1)])
            width = np.uint16 if closed.max() < 1 << 16 else np.uint32
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    pa.array(np.full(batch.num_rows, part), pa.int64()),
                    pa.array(first[:-1] + done, pa.int64()),
                    pa.array(counts + 1, pa.int64()),
                    _binaries(closed.astype(width), first),
                ],
                ["doc_id", "part", "place", "doc_tokens", "ids"],
            )
            done += int(first[-1])

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            place, counts = (batch[c].to_numpy() for c in ("place", "doc_tokens"))
            pieces = (place + counts - 1) // length - place // length + 1
            row = np.repeat(np.arange(batch.num_rows), pieces)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = place[row] // length + nth
            begin = np.maximum(place[row], sequence * length)
            end = np.minimum((place + counts)[row], (sequence + 1) * length)
            whole = b"".join(
                ids if len(ids) == 4 * n else np.frombuffer(ids, np.uint16).astype(np.uint32).tobytes()
                for ids, n in zip(batch["ids"].to_pylist(), counts.tolist())
            )
            yield pa.record_batch(
                [
                    batch["doc_id"].take(pa.array(row)),
                    *(pa.array(x, pa.int64()) for x in (begin - place[row], end - begin, counts[row], sequence, begin - sequence * length)),
                    _binaries(np.frombuffer(whole, np.uint32), np.concatenate([[0], np.cumsum(end - begin)])),
                ],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    return run


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE) -> DataFrame:
    """Cut the tokens of ``docs (doc_id, text)`` into sequences of ``length`` ids.

    Returns one row per piece, the part of a document in one sequence: ``doc_id``,
    ``start`` (the document's ids before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence) and ``ids`` (little-endian unsigned
    32-bit). Documents follow each other in the order in which Spark reads them, each
    closed by ``END_ID``. ``tokenizer`` is the path of a tokenizers file.

    A null or empty text is only its closing id. Rows that repeat a doc_id, or have
    none, are packed one by one. An empty table gives no rows."""
    spark = docs.sparkSession
    steps = Steps(spark, "packing")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, part long, place long, doc_tokens long, ids binary"
    encoded = steps.write(docs.mapInArrow(_encode(shared_tokenizer(spark, tokenizer)), schema), "encoded")
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    begins = steps.write(totals.select("part", F.coalesce(before, F.lit(0)).alias("begin")), "begins")
    placed = encoded.join(small(begins), "part").select("doc_id", (F.col("place") + F.col("begin")).alias("place"), "doc_tokens", "ids")
    return placed.mapInArrow(_cut(length), "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a
    checksum of its ids in place of the ids."""
    return pack(read_documents(spark, data_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
