"""Near-duplicate documents by SimHash.

Every document gets a 64-bit fingerprint: the majority of each bit over the
hashes of its word shingles.  Documents whose fingerprints differ in few bits
are linked, and linked documents form one group.

Search.  Equal fingerprints are merged first.  The 64 bits are cut into
`blocks` blocks; fingerprints within the radius agree on at least
`blocks - radius` of them, so each choice of that many blocks gives one key,
and linked fingerprints share at least one key.  Rows that share a key meet in
one task, which compares them bit-sliced: candidates are stored as 64 vertical
bit planes, one machine word holds one bit of 64 candidates, and carry-save
counters add up 64 distances with a few bitwise operations per plane.  Words
whose candidates have all passed the radius are abandoned.

A key that very many fingerprints share is dealt out as pairs of slices, so
that every pair still meets but no task gets the whole key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.tables import stored

SEED = 42
PAIRS_AT_ONCE = 1 << 17


def simhash(text: bytes | None, shingle: int = 3) -> int:
    """The fingerprint of one UTF-8 text, as a signed 64-bit number.

    Words are separated by ASCII white space and A-Z are lower-cased.  A text
    of fewer words than a shingle is one shingle; a text without words has 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in runs], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """id, fingerprint (bigint) of every document."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), of(F.col(text_col).cast("binary")).alias("fingerprint"))


def _bit_planes(values: np.ndarray) -> np.ndarray:
    """planes[b, w]: bit b of the values 64w to 64w+63."""
    padded = np.zeros(-(-len(values) // 64) * 64, dtype="<u8")
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def close_pairs(keys: np.ndarray, values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j), i < j, of values with equal keys that differ in at most `radius` bits.

    `keys` must be sorted.  Pairs come in portions of bounded size.
    """
    n, one = len(values), np.uint64(1)
    planes = _bit_planes(values)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    end = np.repeat(np.r_[starts[1:], n], np.diff(np.r_[starts, n]))
    first = (np.arange(n) + 1) // 64
    n_words = np.where(end > np.arange(n) + 1, (end - 1) // 64 - first + 1, 0)
    upto = np.cumsum(n_words)
    slices = max(1, int(radius).bit_length())
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(upto, (upto[lo - 1] if lo else 0) + PAIRS_AT_ONCE, side="right")))
        count = n_words[lo:hi]
        row = np.repeat(np.arange(lo, hi), count)
        word = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        lo = hi
        # candidates of this word that lie between the row and the end of its key
        low = np.clip(row + 1 - 64 * word, 0, 63).astype(np.uint64)
        above = np.clip(64 * (word + 1) - end[row], 0, 63).astype(np.uint64)
        alive = (~np.uint64(0) << low) & (~np.uint64(0) >> above)
        # counters start so that they run over exactly at radius + 1 differing bits
        start = (1 << slices) - 1 - radius
        counter = [np.full(len(row), ~np.uint64(0) if start >> s & 1 else np.uint64(0)) for s in range(slices)]
        for b in range(64):
            carry = planes[b, word] ^ (np.uint64(0) - (values[row] >> np.uint64(b) & one))
            for s in range(slices):
                counter[s], carry = counter[s] ^ carry, counter[s] & carry
            alive &= ~carry
            if b % 6 == 5:
                left = np.flatnonzero(alive)
                if len(left) < 0.7 * len(alive):
                    row, word, alive = row[left], word[left], alive[left]
                    counter = [c[left] for c in counter]
        left = np.flatnonzero(alive)
        for some in np.array_split(left, len(left) // 50_000 + 1):
            at, bit = np.nonzero(np.unpackbits(alive[some].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            yield row[some][at], 64 * word[some][at] + bit


def _join_groups(group: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the groups of linked positions; group[p] is the smallest position p is linked to."""
    while True:
        a, b = group[i], group[j]
        open_ = a != b
        if not open_.any():
            return group
        i, j, a, b = i[open_], j[open_], a[open_], b[open_]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (up := group[group]).tobytes() != group.tobytes():
            group = up


def _links(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links among rows with equal keys, read in order of the key; each group as a star."""

    def found(keys: np.ndarray, values: np.ndarray) -> pd.DataFrame:
        group = np.arange(len(values))
        for i, j in close_pairs(keys, values, radius):
            group = _join_groups(group, i, j)
        linked = np.flatnonzero(group != np.arange(len(values)))
        return pd.DataFrame({"a": values[linked].view("int64"), "b": values[group[linked]].view("int64")})

    keys, values = np.array([], dtype="int64"), np.array([], dtype="uint64")
    for batch in batches:
        keys = np.r_[keys, batch["key"].to_numpy()]
        values = np.r_[values, batch["fingerprint"].to_numpy().view("uint64")]
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield found(keys[:cut], values[:cut])
            keys, values = keys[cut:], values[cut:]
    if len(keys):
        yield found(keys, values)


def _masks(blocks: int, radius: int) -> list[int]:
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return [signed(sum(chosen)) for chosen in combinations(parts, blocks - radius)]


def link_fingerprints(values: DataFrame, radius: int = 3, blocks: int = 6, rows_at_once: int = 50_000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `radius` bits of each other.

    Not every close pair is listed, but every close pair is connected.
    """
    keyed = values.select(
        "fingerprint",
        F.explode(
            F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(_masks(blocks, radius))])
        ).alias("key"),
    )
    large = (
        keyed.agg(F.expr("approx_top_k(key, 1000, 10000)").alias("top"))
        .select(F.explode("top").alias("t"))
        .select(F.col("t.item").alias("key"), F.ceil(F.col("t.count") / rows_at_once).cast("int").alias("slices"))
        .where("slices > 1")
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int")
    met = keyed.join(F.broadcast(large), "key", "left").select(
        "fingerprint",
        "key",
        F.explode(
            F.when(F.col("slices").isNull(), F.array(F.lit(None).cast("bigint"))).otherwise(
                F.transform(
                    F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1),
                    lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)),
                )
            )
        ).alias("dealt"),
    )
    met = met.select(F.coalesce("dealt", "key").alias("key"), "fingerprint")
    return (
        met.repartition("key")
        .sortWithinPartitions("key")
        .mapInPandas(lambda batches: _links(batches, radius), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3
) -> DataFrame:
    """One row per document: id, fingerprint (16 hex digits), component_id.

    `component_id` is the smallest id that can be reached over links of at most
    `radius` differing bits.  Null and empty texts have fingerprint zero and
    link like any other.  Repeated rows are returned as often as they occur.
    Other columns are ignored; an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "simhash")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash")
    roots = stored(components(link_fingerprints(classes, radius)), "simhash").withColumnRenamed("node", "fingerprint")
    reached = classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = reached.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = reached.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3
) -> DataFrame:
    """The documents, all their columns, with one document of each near-duplicate group.

    The document with the smallest id stays.  Rows that repeat an id share its
    fate, and rows without id stay.
    """
    surplus = near_duplicates(docs, id_col, text_col, shingle, radius).where(F.col(id_col) > F.col("component_id"))
    return docs.join(surplus.select(id_col), id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
