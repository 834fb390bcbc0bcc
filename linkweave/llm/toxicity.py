"""Score toxicity with a linear classifier over character n-grams.

A feature says whether an n-gram occurs in a text. Training scales each feature
by its naive Bayes log-count ratio, the logarithm of how much likelier toxic
texts are to hold it, and fits a logistic regression over the scaled features.
The scale then goes into the weights, so that scoring only adds up weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.llm.arrow import each, text_function
from linkweave.llm.words import mix

GRAMS = (3, 4, 5, 6)
#: N-grams are hashed into so many features.
FEATURES = 1 << 20
#: Labelled texts that train the classifier at most, chosen by a hash of their id.
TRAINING_DOCS = 12_000
#: Features that the regression weighs: those that tell the two classes apart best.
CHOSEN = 2_048
SLICE_CHARS = 1 << 20


def text_features(text: str | None) -> np.ndarray:
    """Distinct features of a text: n-grams of its lower-cased characters, white space as one space."""
    found = []
    for i in range(0, len(text or ""), SLICE_CHARS):
        piece = " ".join(["", *text[max(0, i - GRAMS[-1]) : i + SLICE_CHARS].lower().split(), ""])
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        value = np.zeros(len(codes), np.uint64)
        for size in range(1, GRAMS[-1] + 1):
            value = value[: len(codes) - size + 1] * np.uint64(0x100000001B3) + codes[size - 1 :]
            if not len(value):
                break
            if size in GRAMS:
                found.append((mix(value + np.uint64(size)) % np.uint64(FEATURES)).astype(np.int32))
    if not found:
        return np.zeros(0, np.int32)
    features = np.concatenate(found)
    # The last place that writes a feature's number keeps it: one place for each feature.
    place = _places()
    order = np.arange(len(features), dtype=np.int32)
    place[features] = order
    return features[place[features] == order]


_place: np.ndarray | None = None


def _places() -> np.ndarray:
    global _place
    if _place is None:
        _place = np.zeros(FEATURES, np.int32)
    return _place


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each chosen feature, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self):
        table = np.zeros(FEATURES, np.float32)
        table[self.features] = self.weights
        return lambda text: float(1 / (1 + np.exp(-np.clip(self.bias + table[text_features(text)].sum(), -500, 500))))


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression with an L2 penalty by accelerated gradient steps; both classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())).astype(np.float32)
    ridge = np.full(x.shape[1], penalty / len(x), np.float32)
    ridge[-1] = 0
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # the largest curvature sets the step
        v = x.T @ (weight * (x @ v))
        v /= (size := float(np.linalg.norm(v)) or 1.0)
    rate = 1 / (size / 4 + float(ridge.max()))
    w = last = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        at = w + (w - last) * (k / (k + 3))
        gap = weight * (1 / (1 + np.exp(-np.clip(x @ at, -60, 60))) - y)
        last, w = w, (at - rate * (x.T @ gap + ridge * at)).astype(np.float32)
    return w[:-1], float(w[-1])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    training_docs: int = TRAINING_DOCS,
) -> ToxicityModel:
    """Train on texts with a 0/1 label; rows without a label or a text are ignored.

    Labels beyond ``training_docs`` don't count. Without examples of both
    classes the model scores every text 0.5.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.max(label_col).cast("int").alias("y"))
    chosen = known.orderBy(F.xxhash64(id_col), id_col).limit(training_docs)
    features = text_function(lambda: each(text_features), "array<int>")
    rows = (
        docs.select(id_col, text_col).where(F.col(text_col).isNotNull())
        .join(F.broadcast(chosen), id_col)
        .select("y", features(F.col(text_col)).alias("features"))
        .persist()
    )
    try:
        sizes = {r["y"]: r["n"] for r in rows.groupBy("y").agg(F.count("*").alias("n")).collect()}
        toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
        if not toxic or not clean:
            return ToxicityModel(np.zeros(0, np.int32), np.zeros(0, np.float32), 0.0)
        seen = rows.select("y", F.explode("features").alias("feature")).groupBy("feature").agg(
            F.sum("y").alias("in_toxic"), F.sum(1 - F.col("y")).alias("in_clean")
        )
        p = (F.col("in_toxic") + 1) / (toxic + 2)
        q = (F.col("in_clean") + 1) / (clean + 2)
        gap = F.abs(p - q) / F.sqrt((p * (1 - p)) / toxic + (q * (1 - q)) / clean)
        best = seen.select("feature", F.log(p / q).alias("ratio"), gap.alias("gap")).orderBy(F.desc("gap"), "feature")
        best = best.limit(CHOSEN).toPandas()
        own = best["feature"].to_numpy(np.int32)
        wanted = F.array(*[F.lit(int(f)) for f in own])
        held = rows.select("y", F.array_intersect("features", wanted).alias("held")).toPandas()
    finally:
        rows.unpersist()
    ratio = best["ratio"].to_numpy(np.float32)
    column = {f: k for k, f in enumerate(own.tolist())}
    x = np.zeros((len(held), len(own)), np.float32)
    for i, features_held in enumerate(held["held"]):
        at = [column[f] for f in features_held]
        x[i, at] = ratio[at]
    weights, bias = _fit(x, held["y"].to_numpy(np.float32))
    return ToxicityModel(own, weights * ratio, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1); it replaces a column of that name. A null or empty text gets the score of no features."""
    score = text_function(lambda: each(model.scorer()), "double")
    return docs.withColumn("score", score(F.col(text_col)))
