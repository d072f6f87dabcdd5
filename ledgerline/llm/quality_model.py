"""Score text quality with a regularised quadratic discriminant.

Each document becomes a vector of transformed statistics. Labelled documents give each class
a mean and a covariance, shrunk towards a round one so that few labels suffice. A document's
score is the posterior of the good class: the difference of two Gaussian log densities, each a
Mahalanobis distance under a Cholesky factor that is computed once.

Training needs only sums over the labelled rows, which Spark adds up; the driver sees a few
hundred numbers at any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import cut_lineage
from ledgerline.runtime import ship_package
from ledgerline.sources.tables import read_table

FEATURES = ("words", "word_length", "symbols", "capitals", "digits", "marks", "lines", "distinct_words",
            "repeated_windows", "repeated_lines", "long_words", "commas")


def features(text: str) -> list[float]:
    """Statistics of one text: shares as square roots, sizes as logarithms, all finite.

    The square root keeps a share of a few percent apart from none, which a plain share
    would not, and makes its spread more even.
    """
    words, raw = text.split(), text.encode("utf-8", "surrogatepass")
    n, size = max(1, len(words)), max(1, len(raw))

    def share(characters: bytes, of: int) -> float:
        return min(4.0, (len(raw) - len(raw.translate(None, characters))) / of) ** 0.5

    lines = [line for line in text.split("\n") if line]
    windows = max(1, len(words) - 2)
    return [
        np.log1p(len(words)),
        np.log1p(len(text) / n),
        share(b"#*$%&|<>", n),
        share(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", size),
        share(b"0123456789", size),
        share(b"!?", n),
        (len(lines) / n) ** 0.5,
        len(set(words)) / n,
        (1 - len(set(zip(words, words[1:], words[2:]))) / windows) ** 0.5 if len(words) > 2 else 0.0,
        (1 - len(set(lines)) / len(lines)) ** 0.5 if lines else 0.0,
        (sum(len(w) > 25 for w in words) / n) ** 0.5,
        share(b",;:", n),
    ]


def described(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and feature vector of every row; null counts as empty text."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("body"))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({key: batch[key], "features": [features(body) for body in batch["body"]]})

    return rows.mapInPandas(measure, f"`{key}` {rows.schema[key].dataType.simpleString()}, features array<double>")


class QuadraticDiscriminant:
    """Two Gaussian classes, from their counts, sums and sums of products."""

    def __init__(self, moments: dict[int, tuple[float, np.ndarray, np.ndarray]], shrinkage: float):
        self.prior = {c: n for c, (n, _, _) in moments.items()}
        total = sum(self.prior.values())
        self.classes = {}
        if len(moments) < 2:  # one class or none: nothing to tell apart
            return
        mean = sum(s for _, s, _ in moments.values()) / total
        spread = np.sqrt(np.maximum(sum(np.diag(p) for _, _, p in moments.values()) / total - mean**2, 1e-8))
        self.mean, self.spread = mean, spread
        for c, (n, s, products) in moments.items():
            centre = s / n
            covariance = (products / n - np.outer(centre, centre)) / np.outer(spread, spread)
            size = len(centre)
            # A class of few rows leans more on the round covariance.
            weight = min(1.0, shrinkage + size / (n + size))
            round_one = np.eye(size) * max(np.trace(covariance) / size, 1e-3)
            factor = np.linalg.cholesky((1 - weight) * covariance + weight * round_one)
            self.classes[c] = ((centre - mean) / spread, np.linalg.inv(factor), np.log(np.diag(factor)).sum(), np.log(n / total))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Posterior of class 1; the share of good labels where there is only one class, else a half."""
        if not self.classes:
            total = sum(self.prior.values())
            return np.full(len(rows), self.prior.get(1, 0) / total if total else 0.5)
        scaled = (rows - self.mean) / self.spread
        density = {}
        for c, (centre, inverse, log_det, log_prior) in self.classes.items():
            density[c] = log_prior - log_det - 0.5 * (((scaled - centre) @ inverse.T) ** 2).sum(axis=1)
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(rows: DataFrame, labelled: Column, shrinkage: float = 0.1) -> QuadraticDiscriminant:
    """Fit on all rows with a 0/1 label; null labels are left out."""
    size = len(FEATURES)
    terms = [F.lit(1.0)] + [F.get("features", F.lit(i)) for i in range(size)] + [
        F.get("features", F.lit(i)) * F.get("features", F.lit(j)) for i in range(size) for j in range(i, size)]
    sums = rows.withColumn("label", labelled.cast("int")).where("label in (0, 1)").groupBy("label").agg(
        F.array(*[F.sum(t) for t in terms]).alias("sums")).collect()  # two rows at most
    moments = {}
    for row in sums:
        products = np.zeros((size, size))
        products[np.triu_indices(size)] = row["sums"][1 + size:]
        products = products + np.triu(products, 1).T
        moments[row["label"]] = (row["sums"][0], np.array(row["sums"][1:1 + size]), products)
    return QuadraticDiscriminant(moments, shrinkage)


def score(rows: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """Replace `features` by `score`, from 0 to 1."""
    others = [c for c in rows.columns if c != "features"]

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = np.stack(batch["features"].to_numpy()) if len(batch) else np.zeros((0, len(FEATURES)))
            yield batch[others].assign(score=model.scores(known))

    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others)
    return rows.mapInPandas(judge, f"{schema}, score double")


def held_out(key: Column) -> Column:
    """A fixed fifth of the documents that training never sees."""
    return F.crc32(key.cast("string")) % 5 == 0


def run_quality_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled four fifths."""
    rows = cut_lineage(described(read_table(spark, tables_dir, "documents")))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = fit(rows.join(labels, "doc_id").where(~held_out(F.col("doc_id"))), F.col("quality"))
    return score(rows, model).select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                                     (F.col("score") >= 0.3).cast("int").alias("predicted"))
