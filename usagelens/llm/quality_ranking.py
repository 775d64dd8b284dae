"""Quality scores learned from preferences between documents.

Of every labelled pair of a good and a bad document, the good one is preferred.
A Bradley-Terry model gives each document a score, a weighted sum of its
features, such that the chance of being preferred is the logistic function of
the difference of two scores.  The weights minimise the logistic loss over such
pairs, in which every labelled document takes part.  The threshold is the quantile of the training scores that leaves the
labelled share of bad documents below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.storage import written
from usagelens.operators.statistics import exact_quantiles

#: About so many labelled documents are paired among each other, by one task.
GROUP = 10_000
#: Preferred partners drawn for each document of the rarer label.
PARTNERS = 20

_SIGNS = "!?#*$%&|<>{}=_/\\"


def text_features(text: str | None) -> list[float]:
    """Shares and logarithms that describe how a text is written; a null text counts as empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = (text or "").split()
    n, chars = max(1, len(words)), max(1, int(counts[33:].sum()))
    lines = [line for line in (text or "").split("\n") if line]
    letters = max(1, int(counts[65:91].sum() + counts[97:123].sum()))
    return [
        np.log1p(len(words)),
        np.log(chars / n),
        1 - len(set(words)) / n,
        1 - len(set(zip(words, words[1:], words[2:]))) / max(1, len(words) - 2) if len(words) > 2 else 0.0,
        1 - len(set(lines)) / max(1, len(lines)),
        counts[65:91].sum() / letters,
        counts[48:58].sum() / chars,
        (counts[44] + counts[46]) / n,
        *(min(1.0, counts[ord(sign)] / n) for sign in _SIGNS),
    ]


class Model(NamedTuple):
    """Weights of standardised features and their squares, and the score that a document needs to count as good."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        standard = np.clip((features - self.centre) / self.scale, -8, 8)
        return np.hstack([standard, standard * standard / 8])

    def score(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1, and 0.5 at the threshold."""
        return 1 / (1 + np.exp(-np.clip(self.sums(features) - self.threshold, -30, 30)))

    def sums(self, features: np.ndarray) -> np.ndarray:
        return self.inputs(features) @ self.weights


def _grouped(labelled: DataFrame, good: int, bad: int) -> DataFrame:
    """Labelled documents in random groups; those of a rare label are in several, so that no group lacks it."""
    groups = -(-(good + bad) // GROUP)
    copies = min(groups, -(-PARTNERS * groups // min(good, bad)))
    place = F.xxhash64("doc_id")
    starts = F.when(F.col("good") == F.lit(good <= bad), F.array(*(F.lit(k * (groups // copies)) for k in range(copies))))
    start = F.explode(F.coalesce(starts, F.array(F.lit(0)))) if copies > 1 else F.lit(0)
    dealt = labelled.select("features", "good", place.alias("place"), start.alias("start"))
    return dealt.withColumn("group", F.pmod(F.pmod("place", F.lit(groups)) + F.col("start"), F.lit(groups))).drop("start")


def _slopes(grouped: DataFrame, model: Model, seed: int) -> tuple[float, np.ndarray, np.ndarray]:
    """The number of preferences, and the first and second derivatives of their summed loss by the weights."""

    def derive(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place")
        good = group["good"].to_numpy(bool)
        better, worse = np.flatnonzero(good), np.flatnonzero(~good)
        size = len(model.weights)
        if not len(better) or not len(worse):
            return pd.DataFrame({"sums": [np.zeros(1 + size + size * size)]})
        random = np.random.default_rng(seed)
        pairs = PARTNERS * min(len(better), len(worse)) + max(len(better), len(worse))
        better = np.resize(random.permutation(better), pairs)
        worse = random.permutation(np.resize(worse, pairs))
        inputs = model.inputs(np.stack(group["features"]).astype(float))
        differences = inputs[better] - inputs[worse]
        lost = 1 / (1 + np.exp(np.clip(differences @ model.weights, -30, 30)))
        bend = (differences * (lost * (1 - lost))[:, None]).T @ differences
        return pd.DataFrame({"sums": [np.concatenate([[pairs], -differences.T @ lost, bend.ravel()])]})

    sums = grouped.groupBy("group").applyInPandas(derive, "sums array<double>")
    sums = sums.select(F.posexplode("sums").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value"))
    total = np.array([r.value for r in sums.orderBy("place").collect()])
    size = len(model.weights)
    return total[0], total[1:1 + size], total[1 + size:].reshape(size, size)


def fit(labelled: DataFrame, penalty: float = 1e-3, seed: int = 7) -> Model:
    """The model for all labelled documents (doc_id, features and whether they are good).

    Without both labels there are no preferences, and every score is 0.5.  Only
    sums over all documents reach the driver.
    """
    width = len(text_features(""))
    counts = {r.good: r["count"] for r in labelled.groupBy("good").count().collect()}
    good, bad = counts.get(True, 0), counts.get(False, 0)
    if not good or not bad:
        return Model(np.zeros(width), np.ones(width), np.zeros(2 * width), 0.0)
    values = labelled.select(F.posexplode("features").alias("place", "value")).groupBy("place")
    moments = values.agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation")).orderBy("place").collect()
    scale = np.maximum([r.deviation for r in moments], 1e-3)
    model = Model(np.array([r.mean for r in moments]), scale, np.zeros(2 * width), 0.0)
    grouped = _grouped(labelled, good, bad).repartition("group").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(30):  # Newton's method
            pairs, slope, bend = _slopes(grouped, model, seed)
            step = np.linalg.solve(bend / pairs + penalty * np.eye(2 * width), slope / pairs + penalty * model.weights)
            model = model._replace(weights=model.weights - step)
            if np.abs(step).max() < 1e-6:
                break
    finally:
        grouped.unpersist()

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"sum": model.sums(np.stack(batch["features"]).astype(float))})

    # Halfway between the last score that counts as bad and the next one.
    share = (bad - 0.5) / (good + bad - 1)
    _, (threshold,) = exact_quantiles(labelled.select("features").mapInPandas(add, "sum double"), "sum", [share])
    return model._replace(threshold=float(threshold))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score of each document.

    ``labels`` has doc_id and quality (1 good, 0 bad; null rows are left out).
    Texts are read once; the model is fitted on all labelled ones.  A document with a null doc_id has a score, but no label.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "features": [text_features(t) for t in batch["text"]]})

    # Ids travel as text: pandas would turn whole numbers beside nulls into floats.
    described = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(describe, "doc_id string, features array<float>")
    described = written(described, "features")
    labels = labels.where("quality is not null").select(F.col("doc_id").cast("string"), "quality")
    labelled = described.join(labels, "doc_id").select("doc_id", "features", (F.col("quality") == 1).alias("good"))
    model = fit(written(labelled, "labelled"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"], "score": model.score(np.stack(batch["features"]).astype(float)),
                })

    return described.mapInPandas(score, "doc_id string, score double").withColumn("doc_id", F.col("doc_id").cast("bigint"))
