"""Mixing sources to target weights along a training curriculum.

Every source gets a target number of words from its weight.  Its demand is
spread over training time by a schedule: a source can open strongly and fade,
or come in late.  Documents of a source queue in a random but fixed order; a
document is read when the source's cumulative demand reaches its place in the
queue.  Inverting the integrated schedule at that place gives the document's
training position, and sorting by position gives the training order.  A source
whose target exceeds its size is read again from the front of its queue.

A source can hold a large share of all documents, so queues are cut into
`buckets` parts by the order's hash: places inside a part come from a window,
and the parts' offsets from a small table of their sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

BUCKETS = 1024


def n_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def _cycled(values: Sequence[float], rank: Column) -> Column:
    return F.get(F.array(*[F.lit(float(v)) for v in values]), (rank - 1) % len(values))


def source_targets(
    sizes: DataFrame, weights: Sequence[float], opening: Sequence[float], budget: float, max_repeats: float
) -> DataFrame:
    """source, source_size, target, opening from rows (source, source_size), one for each source.

    Sources in code point order, null last, take the weights in turn.  They share
    `budget` times all words by weight.  No target exceeds `max_repeats` times its
    source; what is above goes to the others by weight.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    ranked = sizes.withColumn("rank", rank).select(
        "source",
        "source_size",
        "rank",
        _cycled(weights, F.col("rank")).alias("weight"),
        _cycled(opening, F.col("rank")).alias("opening"),
        (F.col("source_size") * float(max_repeats)).alias("most"),
    )
    # sources reach their cap in order of most / weight.  If the first k stop at their caps, the others take `level`
    # words for each unit of weight; the true level is the highest of these
    everything = Window.partitionBy()
    by_cap = Window.orderBy(F.col("most") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(by_cap), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * float(budget) - before("most")) / (
        F.sum("weight").over(everything) - before("weight")
    )
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target"), "opening")
    )


def position(done: Column, opening: Column) -> Column:
    """The time in [0, 1] at which a source has served the share `done` of its demand.

    Its rate runs linearly from `opening` to 2 - `opening` times its mean, so
    the demand served by time t is opening * t + (1 - opening) * t^2.
    """
    return 2 * done / (opening + F.sqrt(opening * opening + 4 * (1 - opening) * done))


def _queue(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> list[Column]:
    order = F.xxhash64(F.lit("queue"), F.col(id_col))
    return [
        F.col(source_col).alias("source"),
        n_words(F.col(text_col)).alias("size"),
        order.alias("order"),
        # signed hashes in ascending order fall into buckets in ascending order
        (F.shiftright(order, 54) + 512).cast("int").alias("bucket"),
    ]


def _plan(queue: DataFrame, weights, opening, budget, max_repeats) -> DataFrame:
    """source, bucket, offset (words queued before the bucket), source_size, target, opening."""
    parts = queue.groupBy("source", "bucket").agg(F.sum("size").alias("part_size"))
    sources = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    targets = source_targets(sources, weights, opening, budget, max_repeats).withColumnRenamed("source", "of")
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return (
        parts.withColumn("offset", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("of")))
        .select(F.col("source").alias("of"), F.col("bucket").alias("part"), "offset", "source_size", "target", "opening")
    )


def _mixed(rows: DataFrame, plan: DataFrame, id_col: str) -> DataFrame:
    """Adds source_size, target, taken and positions to rows with the columns of `_queue`."""
    earlier = Window.partitionBy("source", "bucket").orderBy("order", id_col, "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("ahead", F.coalesce(F.sum("size").over(earlier), F.lit(0))).join(
        plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("part")), "left"
    )
    # a document's place is its middle, so a source ends within half a document of its target
    place = F.col("offset") + F.col("ahead") + F.col("size") / 2
    times = F.when(
        F.col("size") > 0, F.greatest(F.lit(0), F.ceil((F.col("target") - place) / F.nullif("source_size", F.lit(0)))).cast("int")
    ).otherwise(0)
    return placed.select(
        *rows.columns,
        "source_size",
        "target",
        (F.col("size") * times).alias("taken"),
        F.when(times == 0, F.array().cast("array<double>"))
        .otherwise(
            F.transform(
                F.sequence(F.lit(1), F.greatest(times, F.lit(1))),
                lambda again: position((place + (again - 1) * F.col("source_size")) / F.col("target"), F.col("opening")),
            )
        )
        .alias("positions"),
    )


WEIGHTS = (5, 2, 1)
OPENING = (1.4, 1.0, 0.6)


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    opening: Sequence[float] = OPENING,
    budget: float = 1.5,
    max_repeats: float = 2.0,
) -> DataFrame:
    """One row per document: id, size, source_size, target, taken, positions.

    `positions` has the training time of each reading of the document, and
    `taken` the words of all readings.  Documents without words are never read.
    Null is a source of its own.  The result depends on the rows alone, not on
    their order or partitions.  Rows that repeat an id queue one after the other.
    """
    queue = stored(docs.select(F.col(id_col).alias("id"), *_queue(docs, id_col, text_col, source_col)), "mixing")
    mixed = _mixed(queue, stored(_plan(queue, weights, opening, budget, max_repeats), "mixing"), "id")
    return mixed.select(F.col("id").alias(id_col), "size", "source_size", "target", "taken", "positions")


def training_order(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    opening: Sequence[float] = OPENING,
    budget: float = 1.5,
    max_repeats: float = 2.0,
) -> DataFrame:
    """The documents in the order of training: one row for each reading, all their columns and `position`.

    Files don't keep the order of rows, so whoever reads them back must sort by
    `position`, from 0 to 1, and by id where positions are equal.  The rows are
    written in ranges of it.  A document that is read twice has two rows.  A
    column of `docs` called position is replaced.  Null texts and texts without
    words are never read; an empty table gives an empty one.
    """
    columns = [c for c in docs.columns if c != "position"]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
        F.col(id_col).alias("id"),
        *_queue(docs, id_col, text_col, source_col),
    )
    plan = stored(_plan(rows.drop("row"), weights, opening, budget, max_repeats), "mixing")
    read = _mixed(rows, plan, "id").select("row.*", F.explode("positions").alias("position"))
    return read.repartitionByRange("position", id_col).sortWithinPartitions("position", id_col)
