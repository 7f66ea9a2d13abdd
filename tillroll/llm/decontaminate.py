"""Finding benchmark passages in training documents by winnowing.

Two texts that share a passage of `span` words share every run of `span` words
in it.  From the word k-grams inside each such run the smallest hash is kept as
the run's fingerprint, so a shared run always has the same fingerprint on both
sides.  Documents' fingerprints are joined with the benchmark's, and each hit
is extended to the full run of words, which must be equal word for word.

Benchmark items shorter than `span` words are looked for as a whole, by the
same method with a shorter span.

The benchmark's fingerprints are broadcast in blocks of at most
`rows_per_broadcast` rows, one pass over the documents for each block, so the
documents are never shuffled and no broadcast outgrows its bound.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def words(text: Column) -> Column:
    """Runs of digits, letters A-Z in either case and all characters beyond ASCII, as written."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")


def fingerprint(hashes: list[str], span: int) -> Column:
    """The smallest k-gram hash among `span` words, given the columns with the words' hashes.

    Written as plain bit operations so that Spark compiles it together with the
    explode before and the join after it.
    """
    k = (span + 1) // 2
    grams = [
        reduce(Column.bitwiseXOR, [F.shiftleft(h, i) if i else F.col(h) for i, h in enumerate(hashes[first : first + k])])
        for first in range(span - k + 1)
    ]
    return F.least(*grams) if len(grams) > 1 else grams[0]


def _windows(texts: DataFrame, spans: list[int]) -> DataFrame:
    """Explodes rows with `words` into one row for each start of a run and each span.

    Adds n_words, span, start, fingerprint.  The fingerprint is null where fewer
    than `span` words follow; a text without words has one row without start.
    """
    rows = texts.select(
        "*",
        F.size("words").alias("n_words"),
        # equal words have equal hashes whatever the case; the words themselves are compared later
        F.transform("words", lambda w: F.xxhash64(F.lower(w))).alias("hashes"),
        F.explode(F.array(*[F.lit(s) for s in spans])).alias("span"),
    )
    next_hashes = [f"hash_{i}" for i in range(max(spans))]
    rows = rows.select("*", F.posexplode_outer("hashes").alias("start", "hash")).select(
        *texts.columns, "n_words", "span", "start",
        *[F.get("hashes", F.col("start") + i).alias(h) for i, h in enumerate(next_hashes)],
    )
    of_span = reduce(
        lambda chain, s: chain.when(
            (F.col("span") == s) & (F.col("start") + s <= F.col("n_words")), fingerprint(next_hashes, s)
        ),
        spans,
        F,
    )
    return rows.withColumn("fingerprint", of_span).drop(*next_hashes)


def _run() -> Column:
    return lower_ascii(F.array_join(F.slice("words", F.col("start") + 1, F.col("span")), " "))


def benchmark_runs(items: DataFrame, spans: list[int]) -> DataFrame:
    """span, fingerprint, run, item: every run of words that counts as a leak, for each item that has it."""
    return (
        _windows(items, spans)
        .where((F.col("span") == F.least("n_words", F.lit(max(spans)))) & F.col("fingerprint").isNotNull())
        .select("span", "fingerprint", _run().alias("run"), "item")
        .distinct()
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    benchmark_text_col: str = "text",
    span: int = 10,
    rows_per_broadcast: int = 1_000_000,
) -> DataFrame:
    """One row per document: id, n_words, n_hit, items, spans.

    `spans` lists each leaked run as (start, length) in words, `n_hit` counts
    the words inside any of them and `items` lists the benchmark items, sorted
    as text.  Null and empty texts have no words and no hits.  Repeated rows are
    each judged alike; an item without id marks words but is not listed.  With
    an empty benchmark nothing is hit.  Other columns are ignored.
    """
    items = benchmark.select(F.col(item_col).alias("item"), words(F.col(benchmark_text_col)).alias("words"))
    # at most `span` lengths; the full span comes first and always, as it carries the row of a document itself
    lengths = items.select(F.least(F.size("words"), F.lit(span)).alias("n")).where("n > 0").distinct().collect()
    spans = [span, *sorted({r["n"] for r in lengths} - {span})]
    runs = stored(benchmark_runs(items, spans), "decontaminate")
    fingerprints = runs.select("span", "fingerprint").distinct()
    blocks = max(1, -(-fingerprints.count() // rows_per_broadcast))

    texts = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
    windows = _windows(texts, spans)
    own_row = (F.col("span") == span) & (F.coalesce("start", F.lit(0)) == 0)
    found = []
    for block in range(blocks):
        known = fingerprints.where(F.pmod("fingerprint", F.lit(blocks)) == block).withColumn("known", F.lit(True))
        is_doc = own_row if block == 0 else F.lit(False)
        found.append(
            windows.join(F.broadcast(known), ["span", "fingerprint"], "left")
            .where(F.col("known") | is_doc)
            .select(
                "id",
                F.xxhash64("words").alias("text_key"),
                F.col("n_words").cast("long").alias("n_words"),
                is_doc.alias("is_doc"),
                "start",
                "span",
                F.when(F.col("known"), _run()).alias("run"),
            )
        )
    rows = stored(reduce(DataFrame.unionAll, found), "decontaminate")

    hits = (
        rows.where(F.col("run").isNotNull())
        .join(runs.select("run", "span", "item"), ["run", "span"])
        .groupBy("id", "text_key")
        .agg(
            F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"),
            F.array_sort(F.collect_set(F.struct("start", F.col("span").alias("length")))).alias("spans"),
        )
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, s: F.struct(
            F.greatest(seen["end"], s["start"] + s["length"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(seen["end"], s["start"]))).alias("n"),
        ),
        lambda seen: seen["n"],
    )
    hits = hits.select(F.col("id").alias("hit_id"), F.col("text_key").alias("hit_key"), "items", "spans", covered.alias("n_hit"))
    return (
        rows.where("is_doc")
        .join(hits, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left")
        .select(
            F.col("id").alias(id_col),
            "n_words",
            F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.coalesce("spans", F.array().cast("array<struct<start:int,length:int>>")).alias("spans"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    benchmark_text_col: str = "text",
    span: int = 10,
) -> DataFrame:
    """The documents, all their columns, without those that hold a benchmark passage (see `find_leaks`).

    Rows that repeat an id share its fate, and rows without id stay.
    """
    leaks = find_leaks(docs, benchmark, id_col, text_col, item_col, benchmark_text_col, span).where("n_hit > 0")
    return docs.join(leaks.select(id_col), id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
