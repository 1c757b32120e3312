"""Toxicity scores from a linear classifier over character n-grams.

A text's features are the n-grams it holds, hashed to buckets, all of which take
part. Each is scaled by its naive Bayes log-count ratio, how much more often toxic
texts hold it than others, before a logistic regression learns the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthlens.session import materialize

SIZES = (3, 4, 5)
BUCKETS = 1 << 18
#: Characters of a long text that are looked at together.
SLICE = 1 << 20
#: Labelled texts that a model is fitted on at most.
MAX_DOCUMENTS = 6000
REGULARISATION = 0.00003
#: Squared standard errors from zero at which a log-count ratio counts half.
HALF_CERTAIN = 50
#: Weighed ratios below this tell nothing and would only make the fit unstable.
LEAST_RATIO = 0.05


def ngram_buckets(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram size, the bucket of the n-gram at every position of ``codes``."""
    mixed = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    rolled = mixed
    for n in range(2, max(SIZES) + 1):
        rolled = rolled[:-1] * np.uint64(0xD6E8FEB86659FD93) + mixed[n - 1 :]
        if n in SIZES:
            yield (rolled >> np.uint64(40)).astype(np.int64) & (BUCKETS - 1)


def code_points(text: str | None) -> np.ndarray:
    """Lower-case code points between two blanks, so that words at the ends look like others."""
    return np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)


def held_buckets(texts: Iterator[str | None]) -> Iterator[np.ndarray]:
    """For each text, the buckets of all its n-grams, once each and in order."""
    held = np.zeros(BUCKETS, bool)
    for text in texts:
        codes = code_points(text)
        for at in range(0, len(codes), SLICE):
            for buckets in ngram_buckets(codes[at : at + SLICE + max(SIZES) - 1]):
                held[buckets] = True
        found = np.flatnonzero(held)
        held[found] = False
        yield found


@dataclass
class ToxicityModel:
    """A weight for every bucket."""

    weights: np.ndarray
    intercept: float

    def score(self, texts: Iterator[str | None]) -> np.ndarray:
        sums = np.array([self.weights[buckets].sum() for buckets in held_buckets(texts)]) + self.intercept
        return 1 / (1 + np.exp(-np.clip(sums, -500, 500)))


def train(labelled: DataFrame, max_documents: int = MAX_DOCUMENTS, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit a model on labelled texts: label 1 is toxic, 0 is not, null is left out.

    At most ``max_documents`` rows are used, picked by a hash of the text. With
    one class alone, or no rows, every score is that class's share (0.0 for none).
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(label).cast("int").alias("label"), F.col(text).alias("text"))
    sample = rows.orderBy(F.xxhash64("text"), "label").limit(max_documents).repartition(8)

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, buckets in enumerate(held_buckets(body.as_py() for body in batch.column(1))):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, 1), pa.array([buckets], pa.list_(pa.int32()))], names=["label", "held"])

    return fit(materialize(labelled.sparkSession, sample.mapInArrow(hold, "label int, held array<int>")))


def fit(held: DataFrame) -> ToxicityModel:
    """Fit a model on rows of ``label`` and ``held``, the buckets of a text's n-grams."""
    n = {r["label"]: r["count"] for r in held.groupBy("label").count().collect()}
    if len(n) < 2:
        return ToxicityModel(np.zeros(BUCKETS), 500.0 if 1 in n else -500.0)
    counts = np.zeros((2, BUCKETS))
    for r in held.select("label", F.explode("held").alias("bucket")).groupBy("label", "bucket").count().toArrow().to_pylist():
        counts[r["label"], r["bucket"]] = r["count"]
    # texts that hold an n-gram, smoothed by one, against all texts of the class
    ratios = np.log((counts[1] + 1) / (n[1] + 2)) - np.log((counts[0] + 1) / (n[0] + 2))
    # a ratio that chance explains counts little, however many such n-grams a text holds
    certainty = ratios**2 / (1 / (counts[1] + 1) + 1 / (counts[0] + 1))
    ratios *= certainty / (certainty + HALF_CERTAIN)
    ratios[np.abs(ratios) < LEAST_RATIO] = 0
    scaled = F.udf(lambda buckets: Vectors.sparse(BUCKETS, buckets, ratios[buckets]), VectorUDT())
    fitted = LogisticRegression(regParam=REGULARISATION, standardization=False, maxIter=60).fit(held.select("label", scaled("held").alias("features")))
    return ToxicityModel(fitted.coefficients.toArray() * ratios, fitted.intercept)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add ``out``, 0 to 1, for every whole text. Null and empty texts get the score of no n-grams.

    A column of that name is replaced; all other columns stay, and only the text is sent to Python.
    """

    @F.arrow_udf(T.DoubleType())
    def rate(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(body.as_py() for body in texts), pa.float64())

    return docs.drop(out).withColumn(out, rate(text))
