"""Text quality from a regularised quadratic discriminant over document statistics.

Each text becomes a short vector of statistics (length, letter case, symbols,
repetition). Two Gaussians, one per label, are fitted to the labelled vectors;
each covariance is shrunk towards its diagonal, so that rare labels and constant
statistics stay invertible. The score of a text is the difference of the two log
densities, which needs one triangular product per class with the inverse Cholesky
factors computed once, turned into a probability.

The corpus is read once, whole texts included. Only per-class sums of the vectors
and of their products (a few hundred numbers per task) reach the driver, so all
labelled rows take part however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covergrid.session import cut_lineage

STATISTICS = ("words", "upper", "digits", "marks", "symbols", "symbol_words", "repeats", "distinct",
              "runs", "line_words")
_UPPER = np.arange(65, 91)
_DIGITS = np.arange(48, 58)
_MARKS = np.frombuffer(b".,;:'\"-()?", np.uint8)
_SYMBOLS = np.frombuffer(b"!#$%&*+/<=>@[\\]^_`{|}~", np.uint8)


def _share(part: float, whole: float) -> float:
    """Log odds of part in whole, held finite by half a count on either side."""
    return float(np.log((part + 0.5) / (whole - part + 0.5)))


def text_statistics(text: str | None) -> list[float]:
    """Transformed statistics of one whole text; a missing text counts as empty."""
    text = text or ""
    words = text.split()
    n = len(words)
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size = int(raw.sum())
    marked = sum(1 for w in words if not w[-1].isalnum() and w[-1] not in ".,;:'\"-()?")
    triples = len(set(zip(words, words[1:], words[2:])))
    runs = sum(a == b for a, b in zip(words, words[1:]))
    return [
        float(np.log1p(n)),
        _share(raw[_UPPER].sum(), size),
        _share(raw[_DIGITS].sum(), size),
        _share(raw[_MARKS].sum(), size),
        _share(raw[_SYMBOLS].sum(), size),
        _share(marked, n),
        _share(max(n - 2, 0) - triples, max(n - 2, 0)),
        _share(len(set(words)), n),
        _share(runs, max(n - 1, 0)),
        float(np.log1p(n / (text.count("\n") + 1))),
    ]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def statistics_column(text: pd.Series) -> pd.Series:
    return text.map(text_statistics)


@dataclass(frozen=True)
class QualityModel:
    """Means, inverse Cholesky factors and log weights of the two classes (0 and 1)."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Probability that each vector belongs to class 1."""
        density = []
        for mean, factor, offset in zip(self.means, self.factors, self.offsets):
            white = (vectors - mean) @ factor.T
            density.append(offset - 0.5 * np.einsum("ij,ij->i", white, white))
        return 1.0 / (1.0 + np.exp(np.clip(density[0] - density[1], -50, 50)))


def _class_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    width = len(STATISTICS)
    sums = {k: [0, np.zeros(width), np.zeros((width, width))] for k in (0, 1)}
    for batch in batches:
        for label, rows in batch.groupby("label"):
            x = np.stack(rows["statistics"].to_numpy())
            total = sums[int(label)]
            total[0] += len(x)
            total[1] += x.sum(axis=0)
            total[2] += x.T @ x
    yield pd.DataFrame({"label": list(sums), "n": [s[0] for s in sums.values()],
                        "total": [s[1] for s in sums.values()], "products": [s[2].ravel() for s in sums.values()]})


def fit_quality(labelled: DataFrame, shrinkage: float = 0.1) -> QualityModel | None:
    """Fit the two classes to ``statistics, label`` rows; None unless both labels occur.

    ``shrinkage`` is the weight of the diagonal in each class covariance.
    """
    width = len(STATISTICS)
    parts = labelled.where("label in (0, 1)").mapInPandas(
        _class_sums, "label int, n long, total array<double>, products array<double>")
    slots = lambda name, size: F.array(*[F.sum(F.get(name, F.lit(k))) for k in range(size)]).alias(name)
    rows = {r["label"]: r for r in parts.groupBy("label").agg(
        F.sum("n").alias("n"), slots("total", width), slots("products", width * width)).collect() if r["n"]}
    if len(rows) < 2:
        return None
    means, factors, offsets = [], [], []
    everything = sum(r["n"] for r in rows.values())
    for label in (0, 1):
        n, total = rows[label]["n"], np.array(rows[label]["total"])
        mean = total / n
        spread = np.array(rows[label]["products"]).reshape(width, width) / n - np.outer(mean, mean)
        spread = (1 - shrinkage) * spread + shrinkage * np.diag(np.diag(spread)) + 1e-3 * np.eye(width)
        root = np.linalg.cholesky(spread)
        means.append(mean)
        factors.append(np.linalg.inv(root))
        offsets.append(np.log(n / everything) - np.log(np.diag(root)).sum())
    return QualityModel(np.array(means), np.array(factors), np.array(offsets))


def score_column(model: QualityModel | None, statistics: Column) -> Column:
    """Probability of class 1; one half for every text when there is no model."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(vectors: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(vectors.to_numpy())) if len(vectors) else [], dtype="float64")

    return score(statistics)


def score_quality(docs: DataFrame, labels: DataFrame, training: Column, shrinkage: float = 0.1,
                  keep: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id, training, score`` and the columns ``keep`` for every row of ``docs`` (``doc_id, text``).

    ``labels`` has ``doc_id, quality``; only rows of ``docs`` where ``training`` (a condition on
    ``doc_id``) holds teach the model. Missing and empty texts are scored like any other, rows
    without an id are scored but teach nothing, repeated rows each get the same score, and other
    columns are ignored. Without labels of both kinds every score is 0.5.
    """
    measured = cut_lineage(docs.select("doc_id", F.coalesce(training, F.lit(False)).alias("training"),
                                       statistics_column("text").alias("statistics"),
                                       *[column.alias(name) for name, column in (keep or {}).items()]))
    known = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("label is not null")
    model = fit_quality(measured.where("training").join(known, "doc_id").select("statistics", "label"), shrinkage)
    return measured.select("doc_id", "training", score_column(model, F.col("statistics")).alias("score"), *(keep or {}))
