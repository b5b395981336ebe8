"""Predict how toxic a text is with cumulative-link ordinal regression.

Severity has ordered grades: 0 is clean, and toxic texts are graded by how dense
their toxic vocabulary is. One weight vector over sparse text features serves all
grades; ordered thresholds cut its score into grades, P(grade <= k) = sigmoid(t_k - w.x),
and the prediction is the expected grade.

The model is fitted on a bounded sample of labelled rows (``SAMPLE_ROWS``) and scores
every row. Null and empty texts have no features and get the base rate's score; rows
with a null label aren't used; if a document is labelled twice its highest label
counts; without labels of both kinds every text is rated 0. Columns other than the id
and the text are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.batches import keyed_texts, map_slices

SAMPLE_ROWS = 20_000
FEATURES = 4_000
MIN_DOCUMENTS = 3
STEM = 5
GRADES = 3
TOXIC = 0.5
PENALTY = 0.002

WORD = re.compile(r"[^\W\d_]+")


class Model(NamedTuple):
    features: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, score: np.ndarray) -> np.ndarray:
        """P(grade = k) of each score, one column per grade."""
        below = 1 / (1 + np.exp(np.clip(score[:, None] - self.thresholds[None, :], -500, 500)))
        edges = np.column_stack([np.zeros(len(score)), below, np.ones(len(score))])
        return np.diff(edges, axis=1)


def text_features(text: str | None) -> set[str]:
    """The distinct words of a text and the stems of its longer words."""
    words = set(WORD.findall(text.lower())) if text else set()
    return words | {w[:STEM] + "-" for w in words if len(w) > STEM}


def feature_counts(texts: DataFrame) -> DataFrame:
    """In how many toxic and clean texts each feature occurs, counted before the shuffle."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            counts[toxic].update(text_features(text))
        names = list(counts[0].keys() | counts[1].keys())
        return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in counts)], ["feature", "clean", "toxic"])

    counted = map_slices(texts, run, "feature string, clean long, toxic long")
    return counted.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def telling_features(texts: DataFrame, clean: int, toxic: int) -> dict[str, float]:
    """The ``FEATURES`` features whose log-odds differ most surely between toxic and clean texts."""
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))
    sureness = odds / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    chosen = (
        feature_counts(texts).where(F.col("toxic") + F.col("clean") >= MIN_DOCUMENTS)
        .select("feature", sureness.alias("z")).where("abs(z) > 3").orderBy(F.abs("z").desc(), "feature").limit(FEATURES)
    )
    return {r.feature: r.z for r in chosen.collect()}


def fit_ordinal(rows: list[list[int]], grades: np.ndarray, width: int, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by gradient ascent with momentum on the penalised likelihood."""
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.array([i for r in rows for i in r], np.int64)
    levels = int(grades.max())
    share = np.array([(grades <= k).mean() for k in range(levels)])
    parameters = np.concatenate([np.zeros(width), np.log(share / (1 - share))])
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights, cuts = parameters[:width], np.sort(parameters[width:])
        score = np.bincount(owner, weights[column], len(rows))
        below = np.column_stack([np.zeros(len(rows)), 1 / (1 + np.exp(np.clip(score[:, None] - cuts, -50, 50))), np.ones(len(rows))])
        slope = below * (1 - below)
        at = np.arange(len(rows))
        chance = np.maximum(below[at, grades + 1] - below[at, grades], 1e-9)
        by_score = -(slope[at, grades + 1] - slope[at, grades]) / chance
        by_cut = [((grades == k) * slope[:, k + 1] / chance - (grades == k + 1) * slope[:, k + 1] / chance).sum() for k in range(levels)]
        gradient = np.concatenate([np.bincount(column, by_score[owner], width), by_cut]) / len(rows)
        gradient[:width] -= PENALTY / math.sqrt(len(rows)) * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        parameters = parameters + 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return parameters[:width], np.sort(parameters[width:])


def fit(df: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> Model:
    """Fit on at most ``SAMPLE_ROWS`` labelled rows, those with the smallest hashes of their ids."""
    labelled = (
        labels.select(F.col(f"`{id_column}`").cast("long").alias("id"), (F.col(f"`{label_column}`") > 0).cast("int").alias("toxic"))
        .dropna().groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)
    )
    texts = keyed_texts(df, id_column, text_column).join(F.broadcast(labelled), "id")
    sizes = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return Model({}, np.zeros(0), np.full(1, 50.0))
    signs = telling_features(texts, sizes[0], sizes[1])
    features = {name: i for i, name in enumerate(sorted(signs))}

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [sorted(features[f] for f in text_features(t) if f in features) for t in batch["text"].to_pylist()]
        return pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.list_(pa.int32()))], ["toxic", "found"])

    rows = map_slices(texts, run, "toxic int, found array<int>").collect()
    harsh = {i for name, i in features.items() if signs[name] > 0}
    found, toxic = [r.found for r in rows], np.array([r.toxic for r in rows])
    density = np.array([sum(i in harsh for i in f) for f in found])
    cuts = np.quantile(density[toxic == 1], np.arange(1, GRADES - 1) / (GRADES - 1))
    grades = np.where(toxic == 1, 1 + np.searchsorted(cuts, density, side="left"), 0)
    grades = np.searchsorted(np.unique(grades), grades)
    return Model(features, *fit_ordinal(found, grades, len(features)))


def rate(df: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: id, expected ``severity``, most likely ``grade``, and ``toxic`` (grade 0 is less likely than not)."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [[model.features[f] for f in text_features(t) if f in model.features] for t in batch["text"].to_pylist()]
        chance = model.probabilities(np.array([model.weights[f].sum() for f in found]))
        columns = [chance @ np.arange(chance.shape[1]), chance.argmax(1), 1 - chance[:, 0] >= TOXIC]
        return pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, columns)], [id_column, "severity", "grade", "toxic"])

    return map_slices(keyed_texts(df, id_column, text_column), run, f"`{id_column}` long, severity double, grade long, toxic boolean")
