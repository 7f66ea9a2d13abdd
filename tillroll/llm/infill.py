"""Fill-in-the-middle training: cuts texts in three and moves the middle to the end.

A text is cut between units: a unit is a run of letters A-Z, or any other single
character.  The units are counted eight bytes at a time.  The UTF-8 bytes are
viewed as 64-bit words, arithmetic on whole words marks the last byte of every
unit, and the marks of a word are counted at once.  The sums of these counts
lead to the word that holds a cut, and only that word is looked at closely.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKERS = ("<P>", "<S>", "<M>")


def _each(byte: int) -> np.uint64:
    return np.uint64(byte * 0x0101_0101_0101_0101)


HIGH = _each(0x80)


def _from_next(marks: np.ndarray) -> np.ndarray:
    """Moves each byte's mark to the byte before it."""
    moved = marks >> np.uint64(8)
    moved[:-1] |= marks[1:] << np.uint64(56)
    return moved


class Units:
    """Where the units of a text end."""

    def __init__(self, text: bytes):
        words = np.frombuffer(text + bytes(-len(text) % 8), "<u8")
        # with 7 bits a byte, adding 128 - c sets the high bit of each byte from c on
        small = (words | _each(0x20)) & ~HIGH
        letter = (small + _each(0x80 - ord("a"))) & ~(small + _each(0x7F - ord("z"))) & ~words & HIGH
        inside = words & ~(words << np.uint64(1)) & HIGH  # bytes of a character after its first
        self.ends = HIGH & ~(letter & _from_next(letter)) & ~_from_next(inside)
        if len(text) % 8:
            self.ends[-1] &= np.uint64((1 << len(text) % 8 * 8) - 1)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.ends), dtype="int64")])

    def __len__(self) -> int:
        return int(self.before[-1])

    def bytes_of(self, units: int) -> int:
        """How many bytes the first units take."""
        if not units:
            return 0
        word = int(np.searchsorted(self.before, units)) - 1
        marks = int(self.ends[word])
        for _ in range(units - int(self.before[word]) - 1):
            marks &= marks - 1
        return 8 * word + (marks & -marks).bit_length() // 8


def _cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """The number of units, and the bytes before two cuts chosen by two random numbers."""
    rows = []
    for text, a, b in zip(texts, one, other):
        units = Units(text)
        n = len(units)
        first, second = sorted((int(a) % (n + 1), int(b) % (n + 1)))
        rows.append((n, units.bytes_of(first), units.bytes_of(second)))
    return pd.DataFrame(rows, columns=["n", "first", "second"])


def move_middles(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 1,
    changed: int = 90,
    suffix_first: int = 20,
    markers: tuple[str, str, str] = MARKERS,
) -> DataFrame:
    """Per document: its id, n (units), form, prefix_chars, middle_chars and output, the text to train on.

    `changed` percent of the texts are cut.  Of these, `suffix_first` percent get
    the form spm (suffix, prefix, middle), the others psm (prefix, suffix,
    middle); each part follows its marker.  The rest are plain and stay as they
    are, with null for the lengths.  So do empty texts and texts that hold a marker.

    The random numbers come from the seed and the id alone: repeated rows get the
    same result, and so does a task that runs again.  A null text counts as empty,
    a null id as an empty one.  Other columns are left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    for i in range(4):
        rows = rows.withColumn(f"h{i + 1}", F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long"))
    cuts = F.pandas_udf(_cuts, "n long, first long, second long").asNondeterministic()  # so that it runs once a text
    rows = rows.withColumn("cut", cuts(F.col("text").cast("binary"), "h1", "h2"))
    held = F.lit(False)
    for marker in markers:
        held = held | F.contains("text", F.lit(marker))
    plain = (F.col("text") == "") | held | (F.col("h3") % 100 >= changed)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm")

    def part(start: Column | int, end: Column) -> Column:
        return F.substring(F.col("text").cast("binary"), F.lit(start) + 1, end - F.lit(start)).cast("string")

    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    rows = rows.select(
        "id",
        F.col("cut.n").alias("n"),
        form.alias("form"),
        "text",
        part(0, first).alias("prefix"),
        part(first, second).alias("middle"),
        part(second, F.octet_length("text")).alias("suffix"),
    )
    p, s, m = (F.concat(F.lit(marker), part) for marker, part in zip(markers, ("prefix", "suffix", "middle")))
    moved = F.col("form") != "plain"
    return rows.select(
        F.col("id").alias(id_col),
        "n",
        "form",
        F.when(moved, F.length("prefix")).cast("long").alias("prefix_chars"),
        F.when(moved, F.length("middle")).cast("long").alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(p, s, m))
        .when(F.col("form") == "spm", F.concat(s, p, m))
        .otherwise(F.col("text"))
        .alias("output"),
    )


def original_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that an output of `move_middles` was made from."""
    p, s, m = markers

    def after(marker: str, until: str | None) -> Column:
        rest = F.substring_index(output, marker, -1)
        return F.substring_index(rest, until, 1) if until else rest

    psm = F.concat(after(p, s), after(m, None), after(s, m))
    spm = F.concat(after(p, m), after(m, None), after(s, p))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
