"""Text quality on an ordered scale, by cumulative-link regression.

One weight per hashed text feature gives a text a single score; ordered thresholds on that score separate the
grades. The model returns the expected grade and the probability of reaching each grade, by which texts are
selected. How the model is fitted, and the probability below which a text counts as toxic, are chosen on rated texts
that are left out of the fit.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginline.llm.text import alphabet, finish, slices, text_bytes, words

BUCKETS = 1 << 20
SLICE_BYTES = 1 << 19
TRAINING_ROWS = 20_000
LEAST_TEXTS = 5
VALIDATION_FOLDS = 4
REJECTED_SHARE = 0.02

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True
_SIGNS = ~_LETTERS
_SIGNS[:33] = _SIGNS[48:58] = False
WORDS, SIGNS = alphabet(_LETTERS), alphabet(_SIGNS)


class Fitting(NamedTuple):
    least_deviation: float = 7.0
    steps: int = 150
    penalty: float = 1e-4


FITTINGS = (Fitting(), Fitting(7.0, 500, 1e-5), Fitting(5.5, 500, 1e-5))


class GradeModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray  # one fewer than grades, ascending
    cut: float = 0.5  # texts less likely than this to be above grade 0 count as grade 0


def text_features(raw: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct hashed features: its words, and its runs of signs with how common they are."""
    word, word_text, _ = words(raw, offsets, WORDS)
    sign, sign_text, _ = words(raw, offsets, SIGNS)
    at = np.arange(len(offsets))
    word_bounds, sign_bounds = np.searchsorted(word_text, at), np.searchsorted(sign_text, at)
    out = []
    for row in range(len(offsets) - 1):
        own = word[word_bounds[row] : word_bounds[row + 1]]
        signs, counts = np.unique(sign[sign_bounds[row] : sign_bounds[row + 1]], return_counts=True)
        level = np.log2(32 * counts / (len(own) + 1) + 1).astype(np.uint64)
        out.append(np.unique(np.concatenate([own, finish(signs + level)]) & np.uint64(BUCKETS - 1)).astype(np.int32))
    return out


def fit_grades(features: list[np.ndarray], grades: np.ndarray, fitting: Fitting = FITTINGS[0]) -> GradeModel:
    """Maximum likelihood by Adam steps over all rows.

    Only features whose texts reach some grade more or less often than all do, by ``least_deviation`` standard errors, get
    a weight; rare words would otherwise explain the training texts by heart. Without a text above
    grade 0 there is nothing to tell apart, and the model has no thresholds.
    """
    top = int(grades.max(initial=0))
    if not top:
        return GradeModel(np.zeros(BUCKETS), np.zeros(0))
    flat = np.concatenate(features)
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    seen = np.bincount(flat, minlength=BUCKETS)
    deviation = np.zeros(BUCKETS)
    for step in range(1, top + 1):
        reached = grades >= step
        surplus = np.bincount(flat, (reached - reached.mean())[row], minlength=BUCKETS)
        deviation = np.maximum(deviation, np.abs(surplus) / np.sqrt(np.maximum(seen, 1)) / max(reached.std(), 1e-9))
    known = np.flatnonzero((seen >= LEAST_TEXTS) & (deviation >= fitting.least_deviation))
    place = np.full(BUCKETS, -1)
    place[known] = np.arange(len(known))
    use = place[flat] >= 0
    column, row = place[flat[use]], row[use]
    rows = len(features)
    value = np.zeros(len(known) + top)  # weights, first threshold, logs of the steps between thresholds
    at_most = np.cumsum(np.bincount(grades, minlength=top + 1))[:-1] / rows
    logits = np.log(np.clip(at_most, 1e-4, 1 - 1e-4) / (1 - np.clip(at_most, 1e-4, 1 - 1e-4)))
    value[len(known)] = logits[0]
    value[len(known) + 1 :] = np.log(np.maximum(np.diff(logits), 1e-2))
    slope, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, fitting.steps + 1):
        weights, cuts = value[: len(known)], _thresholds(value[len(known) :])
        score = np.bincount(row, weights[column], minlength=rows)
        below = 1 / (1 + np.exp(np.clip(score[:, None] - cuts, -30, 30)))
        edges = np.concatenate([np.zeros((rows, 1)), below, np.ones((rows, 1))], axis=1)
        change = edges * (1 - edges)
        each = np.arange(rows)
        chance = np.maximum(edges[each, grades + 1] - edges[each, grades], 1e-12)
        upper, lower = change[each, grades + 1] / chance, change[each, grades] / chance
        by_cut = np.zeros((rows, top + 2))
        by_cut[each, grades + 1] -= upper
        by_cut[each, grades] += lower
        cut_slope = by_cut[:, 1:-1].mean(axis=0)
        gradient = np.empty_like(value)
        gradient[: len(known)] = np.bincount(column, (upper - lower)[row], minlength=len(known)) / rows + fitting.penalty * weights
        gradient[len(known)] = cut_slope.sum()
        for k in range(1, top):
            gradient[len(known) + k] = cut_slope[k:].sum() * np.exp(value[len(known) + k])
        slope = 0.9 * slope + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        value -= 0.05 * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(BUCKETS, dtype=np.float32)
    weights[known] = value[: len(known)]
    return GradeModel(weights, _thresholds(value[len(known) :]))


def _thresholds(value: np.ndarray) -> np.ndarray:
    return value[0] + np.concatenate([[0.0], np.cumsum(np.exp(value[1:]))])


def above_lowest(model: GradeModel, features: list[np.ndarray]) -> np.ndarray:
    """Each text's probability of being above grade 0."""
    scores = np.array([model.weights[f].sum() for f in features], dtype=float)
    return 1 / (1 + np.exp(np.clip(model.thresholds[0] - scores, -30, 30)))


def best_cut(chance: np.ndarray, lowest: np.ndarray, rejected_share: float = REJECTED_SHARE) -> tuple[float, float]:
    """The cut that finds the most texts of grade 0 while at most ``rejected_share`` of the others fall below it, and the share found.

    Of cuts that find as many it is the one that rejects the fewest others.
    """
    others = np.sort(chance[~lowest])
    limit = others[int(rejected_share * len(others))]
    found = chance[lowest & (chance < limit)]
    if not len(found):
        return float(limit), 0.0
    return float(found.max() + chance[chance > found.max()].min()) / 2, len(found) / lowest.sum()


def fit_validated(features: list[np.ndarray], grades: np.ndarray) -> GradeModel:
    """Fit on all rows, in the way and with the cut that find most texts of grade 0 in a fold left out of trial fits.

    Texts with the same features are in the same fold. Without texts of grade 0 and others in both parts, nothing is chosen.
    """
    apart = np.array([zlib.crc32(f.tobytes()) % VALIDATION_FOLDS == 0 for f in features], bool)
    lowest = grades == 0
    if any(len(np.unique(lowest[part])) < 2 for part in (apart, ~apart)):
        return fit_grades(features, grades)
    fit_on, check_on = ([f for f, a in zip(features, apart) if a == side] for side in (False, True))
    best, most = (FITTINGS[0], 0.5), -1.0
    for fitting in FITTINGS:
        chance = above_lowest(fit_grades(fit_on, grades[~apart], fitting), check_on)
        cut, found = best_cut(chance, lowest[apart])
        if found > most:
            best, most = (fitting, cut), found
    return fit_grades(features, grades, best[0])._replace(cut=best[1])


def train(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", training_rows: int = TRAINING_ROWS) -> GradeModel:
    """Fit on a sample of about ``training_rows`` rated documents, chosen by a hash of their id.

    ``ratings`` has the id and an integer ``grade`` from 0; rows without either are left out. Without any rated
    document above grade 0 the model knows no grades.
    """
    rated = ratings.where(F.col(id_col).isNotNull() & F.col("grade").isNotNull()).select(id_col, "grade")
    share = min(1.0, training_rows / max(rated.count(), 1))
    sample = rated.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = text_bytes(batch.column(0))
            found = [f for a, b in slices(offsets, SLICE_BYTES)
                     for f in text_features(raw[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])]
            packed = pa.array([f.tobytes() for f in found], pa.binary())
            yield pa.RecordBatch.from_arrays([packed, batch.column(1)], ["features", "grade"])

    # The sample's size is bounded by its parameter, so it may go to every executor and back to the driver.
    rows = (
        docs.select(id_col, "text").join(F.broadcast(sample), id_col)
        .select("text", F.col("grade").cast("int").alias("grade"))
        .mapInArrow(featurise, "features binary, grade int")
        .toArrow()
    )
    rows = rows.sort_by([("features", "ascending"), ("grade", "ascending")])  # the same model for any row order
    features = [np.frombuffer(f, np.int32) for f in rows["features"].to_pylist()]
    return fit_validated(features, rows["grade"].to_numpy())


def grade(docs: DataFrame, model: GradeModel, text_col: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``reaches``: the probability of at least grade 1, 2 and so on.

    A null or empty text has no features and gets the grade of a text about which nothing is known. A model that knows no
    grades gives an empty list and grade 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def reach(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, thresholds, _ = shared.value
        for texts in columns:
            raw, offsets = text_bytes(texts)
            scores = [weights[f].sum() for a, b in slices(offsets, SLICE_BYTES)
                      for f in text_features(raw[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])]
            above = 1 / (1 + np.exp(np.clip(thresholds - np.array(scores, dtype=float)[:, None], -30, 30)))
            yield pa.array(list(above), pa.list_(pa.float64()))

    expected = F.aggregate("reaches", F.lit(0.0), lambda a, p: a + p)
    return docs.withColumn("reaches", reach(F.col(text_col))).withColumn("expected_grade", expected)


def grade_from_labels() -> Column:
    """Toxic texts are grade 0, other poor ones 1, good ones 2."""
    return F.when(F.col("toxic") == 1, F.lit(0)).otherwise(F.lit(1) + F.col("quality"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade and whether it is kept: likely enough above the toxic grade, by the model's cut.

    Without ratings to learn from, all are kept.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train(docs, labels.withColumn("grade", grade_from_labels()))
    graded = grade(docs, model)
    return graded.select(
        "doc_id",
        "expected_grade",
        F.get("reaches", F.lit(0)).alias("p_not_toxic"),
        F.get("reaches", F.lit(1)).alias("p_good"),
        F.coalesce(F.get("reaches", F.lit(0)) >= model.cut, F.lit(True)).alias("keep"),
    )
