"""Language identification by words, with shorter and shorter character runs for unseen words.

A word that the model knows is scored by its log frequency in each language.
An unseen word is scored by the longest character runs of it that the model
knows: runs of four characters first, then three, two and one.  A text's
language is the one with the highest sum over all its words.

The model is learned from a bounded sample of labelled documents and holds a
bounded number of words and character runs for each language, so it fits every
worker whatever the size of the corpus.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

UNKNOWN = "und"
RUNS = (4, 3, 2, 1)
SHARDS = 256
_WORD = regex.compile(r"\p{L}+")


@dataclass(frozen=True)
class LanguageModel:
    """Log frequency of words and character runs: `scores` has a row for each and a column for each language."""

    languages: list[str]
    words: dict[str, int]
    runs: dict[str, int]
    scores: np.ndarray

    def longest_runs(self, word: str) -> list[int]:
        """The rows of the longest known character runs of a word, its ends marked by spaces."""
        marked = f" {word} "
        for n in RUNS:
            known = [i for s in range(len(marked) - n + 1) if (i := self.runs.get(marked[s : s + n])) is not None]
            if known:
                return known
        return []

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; `und` and 0 for a text without letters or a model without languages."""
        counts = Counter(_WORD.findall((text or "").lower()))
        if not counts or not self.languages:
            return UNKNOWN, 0.0
        rows, weights = [], []
        for word, n in counts.items():
            at = self.words.get(word)
            if at is not None:
                rows.append(at)
                weights.append(n)
            elif known := self.longest_runs(word):
                rows += known
                weights += [n / len(known)] * len(known)
        total = np.array(weights, dtype="float64") @ self.scores[np.array(rows, dtype="int64")]
        odds = np.exp(total - total.max())
        best = int(total.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def training_sample(docs: DataFrame, id_col: str, lang_col: str, per_language: int) -> DataFrame:
    """At most `per_language` documents of each language, chosen by a hash of the id."""
    ids = docs.where(F.col(lang_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
    rows = ids.withColumn("hash", F.xxhash64("id"))
    # first within each shard of a language, so that no task ranks a whole language
    for part in (["lang", F.pmod(F.hash("id"), F.lit(SHARDS))], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*part).orderBy("hash", "id"))
        rows = rows.withColumn("rank", rank).where(F.col("rank") <= per_language).drop("rank")
    return rows.select("id").distinct()


def learn(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 1000,
    max_entries: int = 50_000,
) -> LanguageModel:
    """Learn from a sample of at most `per_language` labelled documents of each language.

    Each language keeps its `max_entries` most frequent words, and as many
    character runs of each length.  Rows without language teach nothing, and
    repeated rows count each time.
    """
    chosen = training_sample(docs, id_col, lang_col, per_language)
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sample = sample.where("lang is not null and text is not null").join(F.broadcast(chosen), "id", "left_semi")
    words = stored(
        sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("entry"))
        .where("entry != ''")
        .groupBy("lang", "entry")
        .agg(F.count("*").alias("n")),
        "language",
    )
    marked = words.withColumn("entry", F.concat(F.lit(" "), "entry", F.lit(" ")))
    kinds = [words]
    for n in RUNS:
        starts = F.sequence(F.lit(1), F.length("entry") - n + 1)
        runs = F.explode(F.transform(starts, lambda s: F.substring("entry", s, F.lit(n))))
        kinds.append(marked.where(F.length("entry") >= n).select("lang", "n", runs.alias("entry")))
    names = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    most = Window.partitionBy("lang").orderBy(F.desc("n"), "entry")
    kinds = [
        counts.groupBy("lang", "entry").agg(F.sum("n").alias("n")).withColumn("kept", F.row_number().over(most) <= max_entries)
        for counts in kinds
    ]
    tables = [
        counts.groupBy("entry")
        .agg(F.max("kept").alias("kept"), *[F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n_{i}") for i, lang in enumerate(names)])
        .where("kept")
        .drop("kept")
        .orderBy("entry")
        .toPandas()
        for counts in kinds
    ]
    scores, known, before = [], [{}, {}], 0
    for kind, table in enumerate(tables):
        counts = table.drop(columns="entry").to_numpy("float64").reshape(len(table), len(names))
        scores.append(np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * (len(table) + 1))))
        known[kind > 0] |= dict(zip(table["entry"], range(before, before + len(table))))
        before += len(table)
    return LanguageModel(names, *known, np.concatenate(scores).astype("float32"))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Adds `lang_pred` and `score` (0 to 1) to the documents, from the whole text alone; they replace columns of these names."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.withColumn("_found", of(F.col(text_col))).select(
        *[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")], "_found.*"
    )
