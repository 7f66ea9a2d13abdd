"""Document quality by regularised quadratic discriminant analysis.

Each text is reduced to a few statistics (length, repetition, share of symbols,
capitals and so on), transformed so that they spread evenly.  Both classes of
labelled documents get a normal distribution over them, whose covariance is
shrunk towards the pooled covariance and towards a sphere, so that few labels
or constant statistics do no harm.  The score is the probability of the good
class given the two densities.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATISTICS = (
    "bytes", "words", "word length", "words per line", "distinct words", "distinct lines", "repeated line bytes",
    "capitals", "digits", "sentence marks", "other symbols", "symbol runs",
)
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_MARKS = b".,;:!?"
# two or more ASCII symbols together, or one that stands alone
_SYMBOL_RUN = re.compile(rb"[!-/:-@\[-`{-~]{2,}|(?<!\S)[!-/:-@\[-`{-~](?!\S)")
_SYMBOLS = bytes(c for c in range(33, 127) if not (chr(c).isalnum() or chr(c) in ".,;:!?'-"))


def statistics(text: bytes | None) -> np.ndarray:
    """The transformed statistics of one UTF-8 text, in the order of STATISTICS."""
    text = text or b""
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    size, n, n_lines = max(1, len(text)), max(1, len(words)), max(1, len(lines))
    without = lambda chars: len(text) - len(text.translate(None, chars))
    repeated = len(b"".join(lines)) - len(b"".join(set(lines)))
    shares = [
        without(_UPPER) / size,
        without(_DIGITS) / size,
        without(_MARKS) / size,
        without(_SYMBOLS) / size,
        len(_SYMBOL_RUN.findall(text)) / n,
    ]
    return np.array(
        [
            np.log1p(len(text)),
            np.log1p(len(words)),
            np.log1p(size / n),
            np.log1p(n / n_lines),
            # the share of distinct words falls with length; Herdan's ratio does so much less
            np.log1p(len(set(words))) / np.log1p(n),
            len(set(lines)) / n_lines,
            np.sqrt(repeated / size),
            *np.sqrt(np.clip(shares, 0, 1)),
        ]
    )


def with_statistics(docs: DataFrame, text_col: str = "text", as_col: str = "statistics") -> DataFrame:
    """Adds the transformed statistics of each whole text as an array; null counts as empty."""

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    return docs.withColumn(as_col, of(F.col(text_col).cast("binary")))


@dataclass(frozen=True)
class Normal:
    """A class: its share of the labels, its mean, and the inverse Cholesky factor of its covariance."""

    share: float
    mean: np.ndarray
    whiten: np.ndarray

    def log_density(self, x: np.ndarray) -> np.ndarray:
        distance = (((x - self.mean) @ self.whiten.T) ** 2).sum(axis=1)
        return np.log(self.share) + np.log(np.diag(self.whiten)).sum() - distance / 2


@dataclass(frozen=True)
class Discriminant:
    good: Normal | None
    bad: Normal | None
    temper: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class, 0.5 everywhere if a class had no labels."""
        if self.good is None or self.bad is None:
            return np.full(len(x), 0.5)
        gap = (self.good.log_density(x) - self.bad.log_density(x)) / self.temper
        return 1 / (1 + np.exp(-np.clip(gap, -500, 500)))


def fit(labelled: DataFrame, pooled: float = 0.5, sphere: float = 0.02, temper: float = 1.0) -> Discriminant:
    """Fit on rows (statistics, label 0 or 1); rows with another label are left out.

    The sums that the means and covariances need are added up by Spark; the
    driver gets one number for each of them.
    """
    d = len(STATISTICS)

    def sums(batches):
        for b in batches:
            for label, rows in b.groupby("label"):
                x = np.c_[np.ones(len(rows)), np.stack(rows["statistics"].to_list())]
                yield pd.DataFrame({"label": int(label), "at": np.arange((d + 1) ** 2), "value": (x.T @ x).ravel()})

    total = {0: np.zeros((d + 1) ** 2), 1: np.zeros((d + 1) ** 2)}
    rows = labelled.where("label in (0, 1)").select("statistics", "label").mapInPandas(sums, "label int, at int, value double")
    for r in rows.groupBy("label", "at").agg(F.sum("value").alias("value")).collect():
        total[r["label"]][r["at"]] = r["value"]
    count, mean, scatter = {}, {}, {}
    for label, flat in total.items():
        m = flat.reshape(d + 1, d + 1)
        count[label] = m[0, 0]
        if not m[0, 0]:
            return Discriminant(None, None, temper)
        mean[label] = m[0, 1:] / m[0, 0]
        scatter[label] = m[1:, 1:] - m[0, 0] * np.outer(mean[label], mean[label])
    n = count[0] + count[1]
    common = (scatter[0] + scatter[1]) / n

    def normal(label: int) -> Normal:
        own = (1 - pooled) * scatter[label] / count[label] + pooled * common
        # the sphere is taken in units of each statistic's own spread
        own += sphere * np.diag(np.diag(common) + 1e-6)
        return Normal(count[label] / n, mean[label], np.linalg.inv(np.linalg.cholesky(own)))

    return Discriminant(normal(1), normal(0), temper)


def with_score(rows: DataFrame, model: Discriminant, as_col: str = "score") -> DataFrame:
    """Adds the probability that a document is good to rows that have `statistics`."""

    @F.pandas_udf("double")
    def of(x: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(x.to_list())) if len(x) else [], dtype="float64")

    return rows.withColumn(as_col, of("statistics"))
