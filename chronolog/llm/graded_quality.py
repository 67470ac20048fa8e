"""Expected quality grade of each document by ordinal regression.

One weight per hashed text feature, shared by all grades, gives a score; ordered
thresholds turn it into the probability of reaching each grade (a cumulative-link,
or proportional-odds, model). It is fitted on a bounded sample of rated documents and
then applied to all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolog.llm.tables import read_documents
from chronolog.llm.text_arrays import ALNUM, BYTE_VALUES, LOWERED_VALUES, SPACED, Words, mix, slices, within

RATED_SAMPLE = 12_000  # rated documents to fit on, the same ones each time
SLOTS = 1 << 18
SEEN = 15  # rated documents that must have a feature for it to get a weight
EPOCHS, BATCH, RATE, DECAY = 12, 128, 0.1, 5e-4

# Shapes: small and non-ASCII letters alike, capitals alike, digits alike, marks as they are.
SHAPE_VALUES = BYTE_VALUES.copy()
SHAPE_VALUES[[*range(97, 123), *range(128, 256)]] = BYTE_VALUES[97]
SHAPE_VALUES[65:91] = BYTE_VALUES[65]
SHAPE_VALUES[48:58] = BYTE_VALUES[48]


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each text's distinct lowered words and word shapes, its rough length
    and share of distinct words, one text after the other, and the index of each
    text's first (with the count last)."""
    found, owner = [], []
    for kind, values in ((ALNUM, LOWERED_VALUES), (SPACED, SHAPE_VALUES)):
        words = Words(texts, kind, values)
        texts_of = words.texts_of()
        _, first = np.unique(within(words.hashes, texts_of), return_index=True)
        found.append((words.hashes[first] % np.uint64(SLOTS)).astype(np.int32))
        owner.append(texts_of[first])
        distinct = np.bincount(texts_of[first], minlength=len(texts)) / np.maximum(words.counts, 1)
        for i, measure in enumerate((np.log2(words.counts + 1), 20 * distinct)):
            found.append((mix(measure.astype(np.uint64) + np.uint64(1000 * i + len(owner))) % np.uint64(SLOTS)).astype(np.int32))
            owner.append(np.arange(len(texts)))
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order], np.searchsorted(owner[order], np.arange(len(texts) + 1))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]


def _reach(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class GradeModel:
    """``thresholds[k]`` is the score at which grade ``k + 1`` is as likely as not."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, slots: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability of reaching each grade from 1 up, one row per text."""
        return _reach(_sums(self.weights[slots], first)[:, None] - self.thresholds)


def fit(slots: np.ndarray, first: np.ndarray, grades: np.ndarray, n_grades: int) -> GradeModel:
    """Maximum likelihood by stochastic gradients with per-weight step sizes.
    Thresholds stay in order, as each is the one before plus a positive step."""
    enough = np.bincount(slots, minlength=SLOTS) >= SEEN
    weights, square = np.zeros(SLOTS), np.full(SLOTS, 1e-8)
    share = np.array([(grades > k).mean() for k in range(n_grades - 1)]).clip(1e-3, 1 - 1e-3)
    start = np.log((1 - share) / share)
    steps = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    steps_square = np.full(len(steps), 1e-8)
    order = np.random.default_rng(0)
    bounds = lambda: np.concatenate([[-np.inf], np.cumsum(np.concatenate([steps[:1], np.exp(steps[1:])])), [np.inf]])
    for _ in range(EPOCHS):
        for rows in np.array_split(order.permutation(len(grades)), max(1, len(grades) // BATCH)):
            count = first[rows + 1] - first[rows]
            at = np.repeat(first[rows] - np.cumsum(count) + count, count) + np.arange(count.sum())
            used, row = slots[at], np.repeat(np.arange(len(rows)), count)
            score = np.bincount(row, weights[used], len(rows))
            edge, grade = bounds(), grades[rows]
            low, high = _reach(edge[grade] - score), _reach(edge[grade + 1] - score)
            slope = 1 - low - high  # of the loss by the score
            gradient = np.bincount(used, slope[row], SLOTS) / len(rows) * enough + DECAY * weights
            square += gradient**2
            weights -= RATE * gradient / np.sqrt(square)

            chance = np.maximum(high - low, 1e-9)
            by_edge = np.bincount(grade, low * (1 - low) / chance, n_grades + 1) - np.bincount(grade + 1, high * (1 - high) / chance, n_grades + 1)
            by_step = np.cumsum(by_edge[1:-1][::-1])[::-1] / len(rows) * np.concatenate([[1], np.exp(steps[1:])])
            steps_square += by_step**2
            steps -= RATE * by_step / np.sqrt(steps_square)
    return GradeModel(weights.astype(np.float32), bounds()[1:-1])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        slots, first = features(batch["text"])
        yield pa.record_batch([batch["grade"], pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(slots))], ["grade", "slots"])


def _grade(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tails = model.value.tails(*features(batch["text"]))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(tails) + 1) * tails.shape[1], pa.int32()), pa.array(tails.ravel()))
            yield pa.record_batch([batch["doc_id"], pa.array(tails.sum(axis=1)), lists], ["doc_id", "expected_grade", "reaches"])

    return run


def fit_grades(docs: DataFrame, ratings: DataFrame, n_grades: int, sample: int = RATED_SAMPLE) -> GradeModel:
    """A model of ``ratings (doc_id, grade)``, with grades from 0 to ``n_grades - 1``, from at
    most ``sample`` rated documents. A grade that none of these has is taken for very rare;
    other grades are left out. Without ratings, every grade is as likely. Of rows that
    repeat a doc_id one is used."""
    ratings = ratings.where(f"doc_id is not null and grade between 0 and {n_grades - 1}").select("doc_id", F.col("grade").cast("int").alias("grade"))
    rated = ratings.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample)
    found = docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id").groupBy("doc_id").agg(F.min(F.struct("grade", "text")).alias("one"))
    rows = found.select("one.*").mapInArrow(_features, "grade int, slots array<int>").toArrow()
    if not rows.num_rows:
        below = np.arange(1, n_grades) / n_grades
        return GradeModel(np.zeros(SLOTS, np.float32), np.log(below / (1 - below)))
    lists = rows["slots"].combine_chunks()
    grades = rows["grade"].to_numpy()
    first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    return fit(lists.flatten().to_numpy(), first, grades, n_grades)


def expected_grades(docs: DataFrame, model: GradeModel) -> DataFrame:
    """``doc_id``, ``expected_grade`` and ``reaches`` (the probability of each grade from 1
    up, or better) for each row of ``docs (doc_id, text)``.

    A null or empty text is graded by the thresholds alone. Repeated rows are graded
    alike; an empty table gives no rows."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_grade(shared), "doc_id long, expected_grade double, reaches array<double>")


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's grade: 0 toxic, 1 poor, 2 good. ``kept`` are those more likely
    good than not."""
    docs, labels = read_documents(spark, data_dir), read_documents(spark, data_dir, "labels")
    ratings = labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade"))
    graded = expected_grades(docs, fit_grades(docs, ratings, n_grades=3))
    good = F.element_at("reaches", -1)
    return graded.select("doc_id", "expected_grade", F.element_at("reaches", 1).alias("p_not_toxic"), good.alias("p_good"), (good >= 0.5).alias("kept"))
