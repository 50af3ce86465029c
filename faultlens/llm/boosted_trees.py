"""Gradient-boosted trees with isotonic calibration, fitted by Spark ML and scored in tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, id_column: str, most: int, total: int) -> DataFrame:
    """About ``most`` of ``total`` rows, chosen by a hash of their id; all of them if there are fewer."""
    parts = 1 << 20
    return rows if total <= most else rows.where(F.pmod(F.xxhash64(F.col(id_column), F.lit(7)), F.lit(parts)) < parts * most // total)


@dataclass
class TreeScorer:
    """A fitted ensemble as plain arrays: ``trees`` holds (weight, feature, threshold, left, right, value)."""

    trees: list[tuple]
    bounds: np.ndarray
    values: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(features)), np.arange(len(features))
        for weight, feature, threshold, left, right, value in self.trees:
            at = np.zeros(len(features), np.int64)
            while (inner := left[at] > 0).any():
                goes_left = features[rows, feature[at]] <= threshold[at]
                at = np.where(inner, np.where(goes_left, left[at], right[at]), at)
            total += weight * value[at]
        return total

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Calibrated probabilities; the margin orders rows within a calibration step."""
        margin = self.margins(features)
        return 0.99 * np.interp(margin, self.bounds, self.values) + 0.01 / (1 + np.exp(-margin))


def _plain(tree, weight: float) -> tuple:
    feature, threshold, left, right, value = [], [], [], [], []

    def add(node) -> int:
        at = len(feature)
        for column in (feature, left, right):
            column.append(0)
        threshold.append(0.0)
        value.append(node.prediction())
        if node.subtreeDepth():
            feature[at], threshold[at] = node.split().featureIndex(), node.split().threshold()
            left[at], right[at] = add(node.leftChild()), add(node.rightChild())
        return at

    add(tree._call_java("rootNode"))
    return (weight, np.array(feature), np.array(threshold), np.array(left), np.array(right), np.array(value))


def fit_scorer(rows: DataFrame, trees: int = 20, depth: int = 4) -> TreeScorer:
    """Fit on rows with ``features`` (array of double), ``label`` (0 or 1) and ``calibrate`` (boolean).

    Rows to calibrate on don't grow trees.  Without rows of both labels, every score is the
    share of label 1, or 0 for no rows at all.
    """
    rows = rows.select(array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label"), "calibrate").coalesce(8).cache()
    counts = {(r["calibrate"], r["label"]): r["count"] for r in rows.groupBy("calibrate", "label").count().collect()}
    share = sum(n for (_, label), n in counts.items() if label) / max(1, sum(counts.values()))
    constant = TreeScorer([], np.zeros(1), np.array([share]))
    if not (counts.get((False, 0.0)) and counts.get((False, 1.0))):
        rows.unpersist()
        return constant
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=3, seed=1).fit(rows.where("NOT calibrate"))
    plain = [_plain(t, w) for t, w in zip(model.trees, model.treeWeights)]
    held_out = rows.where("calibrate") if counts.get((True, 0.0)) and counts.get((True, 1.0)) else rows
    scorer = TreeScorer(plain, np.zeros(1), np.array([share]))
    got = held_out.select("features", "label").toPandas()  # bounded by the caller's examples
    margins = scorer.margins(np.stack([v.toArray() for v in got["features"]]))
    pairs = rows.sparkSession.createDataFrame(list(zip(margins.tolist(), got["label"].tolist())), "margin double, label double")
    steps = IsotonicRegression(featuresCol="margin").fit(pairs.coalesce(1))
    rows.unpersist()
    return TreeScorer(plain, np.array(steps.boundaries.toArray()), np.array(steps.predictions.toArray()))
