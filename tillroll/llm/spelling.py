"""Groups spelling variants: words one edit apart, each leading to a far more frequent one.

The words are compared in sorted lists.  A word is held against the words after
it by a matrix of edit distances that has a row for each letter of the other
word, three numbers wide.  The next word keeps the rows of the letters it shares
with the one before, and once a row exceeds one edit, all words that share the
letters up to there are passed over.

The lists are parts of the vocabulary.  An edit lies in one part of a word, so
the words that it tells apart agree on all other parts.  Each list holds the
words that agree outside one window, so no task needs the whole vocabulary.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

LETTERS = "A-Za-zÀ-ÿ"
SMALL = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
KEPT_WORDS = 200_000


def count_words(docs: DataFrame, text_col: str = "text", shortest: int = 6, fewest: int = 5) -> DataFrame:
    """word, n: the runs of letters in all texts, A-Z in lower case, that are long and frequent enough.

    Null texts have no words.  Repeated rows count each time.
    """
    run = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def small(counts: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": [w.translate(SMALL) for w in counts], "n": list(counts.values())})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(map(itemgetter(0), run.finditer(text)))
                if len(counts) > KEPT_WORDS:
                    yield small(counts)
                    counts.clear()
        if counts:
            yield small(counts)

    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    found = texts.mapInPandas(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


# ------------------------------------------------------------ sorted lists
def shared_start(a: str, b: str) -> int:
    """How many letters two words have in common at their start."""
    at = 0
    for x, y in zip(a, b):
        if x != y:
            break
        at += 1
    return at


def next_row(row: tuple[int, int, int], word: str, letter: str, at: int) -> tuple[int, int, int]:
    """The edits that turn the first at + 1 letters of another word, ending in `letter`, into `word` up to at, at + 1, at + 2."""
    low, mid, high = row
    before, here, after = word[at : at + 1], word[at + 1 : at + 2], word[at + 2 : at + 3]
    first = min(mid + 1, low + (before != letter))
    second = min(mid + (here != letter), high + 1, first + 1)
    return first, second, min(high + (after != letter), second + 1)


def near_in_list(words: list[str]) -> Iterator[tuple[int, int]]:
    """Places (i, j), i < j, of the words of a sorted list that are exactly one edit apart; no word may repeat."""
    shared = [0, *map(shared_start, words, words[1:])]
    for i, word in enumerate(words):
        padded = f" {word}"  # so that the letter before the first exists
        rows = [(2, 0, 1), *[(1, 0, 1)] * len(word)]
        j = i + 1
        while j < len(words):
            other = words[j]
            del rows[shared[j] + 1 :]
            for at in range(shared[j], len(other)):
                rows.append(next_row(rows[at], padded, other[at], at))
                if min(rows[-1]) > 1:
                    j = bisect_left(words, other[: at + 1] + "\U0010FFFF", j + 1)
                    break
            else:
                place = len(word) - len(other) + 1
                if 0 <= place <= 2 and rows[-1][place] == 1:
                    yield i, j
                j += 1


# ----------------------------------------------------------------- windows
LIST = ["length", "start", "end", "rest"]


def _in_window(words: DataFrame) -> DataFrame:
    """Adds `rest`, what a word has outside its window, to rows that have the window."""
    tail = F.greatest(F.col("length") - F.col("end"), F.lit(0))
    rest = F.concat_ws(" ", F.left("word", F.col("start")), F.when(tail > 0, F.right("word", tail)).otherwise(""))
    return words.withColumn("rest", rest)


def _cut(words: DataFrame, start: Column, end: Column, parts: int) -> DataFrame:
    """One row for each part of the window from start to end."""
    size = end - start
    bounds = [F.struct((start + size * i / parts).cast("int").alias("start"), (start + size * (i + 1) / parts).cast("int").alias("end")) for i in range(parts)]
    parted = words.withColumn("part", F.explode(F.array(*bounds))).where("part.start < part.end")
    return _in_window(parted.select("word", "n", "length", "part.start", "part.end"))


def near_words(words: DataFrame, parts: int = 3, longest_list: int = 100_000) -> DataFrame:
    """word, near, near_n for all words of (word, n) that are one edit apart, in both directions.

    The window of an edit is one of `parts` parts of the shorter word.  Lists of
    more than `longest_list` words are split by halving their windows, down to
    windows of one letter, where a list holds few words whatever the vocabulary.
    """
    lengths = F.array(F.length("word"), F.length("word") - 1)
    # `length` is that of the shorter of two words; a word meets words of its length and one more, and of one less
    rows = words.select("word", "n", F.explode(lengths).alias("length"))
    rows = _cut(rows, F.lit(0), F.col("length") + 1, parts)
    ready = []
    while True:
        sizes = rows.groupBy(*LIST).agg(F.count("*").alias("size"))
        crowded = stored(sizes.where((F.col("size") > longest_list) & (F.col("end") - F.col("start") > 1)).drop("size"), "word-lists")
        if crowded.isEmpty():
            ready.append(rows)
            break
        ready.append(rows.join(crowded, LIST, "left_anti").select(*rows.columns))
        rows = stored(_cut(rows.join(crowded, LIST, "left_semi"), F.col("start"), F.col("end"), 2), "word-lists")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines = chain.from_iterable(zip(*(b[c] for c in (*LIST, "word", "n"))) for b in batches)
        found = []
        for (length, start, end, _), group in groupby(lines, key=itemgetter(0, 1, 2, 3)):
            words, counts = zip(*(line[4:] for line in group))
            for i, j in near_in_list(list(words)):
                a, b = words[i], words[j]
                # the first letter that differs says which list gives the pair
                if min(len(a), len(b)) == length and start <= shared_start(a, b) < end:
                    found += [(a, b, counts[j]), (b, a, counts[i])]
            if len(found) > KEPT_WORDS:
                yield pd.DataFrame(found, columns=["word", "near", "near_n"])
                found = []
        if found:
            yield pd.DataFrame(found, columns=["word", "near", "near_n"])

    lists = ready[0]
    for more in ready[1:]:
        lists = lists.unionByName(more)
    lists = lists.repartition(*LIST).sortWithinPartitions(*LIST, "word")
    return lists.mapInPandas(scan, "word string, near string, near_n long")


def group_variants(words: DataFrame, ratio: int = 5, parts: int = 3, longest_list: int = 100_000) -> DataFrame:
    """Per word of (word, n): its form, the root of its forms, n, n_near and form_n.

    The form is the most frequent word one edit away, of equal ones the first in
    code-point order, if it is `ratio` times as frequent or more; else null.  The
    root is where the forms lead in the end, the word itself if it has none.
    Each word must come once; an empty table gives an empty one.
    """
    words = stored(words.select("word", "n"), "words")
    near = near_words(words, parts, longest_list).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    )
    known = words.join(near, "word", "left").withColumn("form_n", -F.col("best.minus_n"))
    far = F.col("form_n") >= ratio * F.col("n")
    known = stored(
        known.select(
            "word",
            F.when(far, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(far, F.col("form_n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = known.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        # forms grow more frequent, so they never lead in a circle; each round doubles the steps taken
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
