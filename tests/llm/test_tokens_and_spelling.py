"""Tokens, moved middles and spelling variants on small made-up rows, against libraries and brute force."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tillroll.llm import bpe, infill, spelling

DOCS = "doc_id long, text string, n string, ids string"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# made-up scraps of text, some odd
SCRAPS = ["Hello", " world", "'s", "  \n", "été", "漢字かな", "😀", "́", "a" * 90, "0042", "<P>", "<S>x", "࢏", "\t", " the", "__", "Ünï"]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=bpe.ranks_in(ranks), special_tokens={})


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = ["".join(rng.choices(SCRAPS, k=rng.randrange(1, 30))) for _ in range(80)]
    return list(enumerate(texts)) + [(200, None), (201, ""), (202, "x" * 200_000), (203, "né " * 50_000), (7, texts[7]), (None, "no id")]


@pytest.fixture()
def docs(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], DOCS)


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], DOCS)


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


# ---------------------------------------------------------------- tokens
def test_token_ids_match_library(docs, rows, empty, ranks, library):
    coded = docs.withColumn("tokens", bpe.encoder(ranks)("text")).withColumn("back", bpe.decoder(ranks)("tokens"))
    got = Counter((r.doc_id, r.tokens, r.back) for r in coded.collect())
    want = Counter((i, np.array(library.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in rows)
    assert {(i, bytes(a), bytes(b)): n for (i, a, b), n in got.items()} == dict(want)
    assert empty.select(bpe.decoder(ranks)(bpe.encoder(ranks)("text"))).count() == 0
    assert bpe.decoder(ranks).returnType.simpleString() == "binary"


def test_appends_and_edits_match_new_encoding(ranks):
    vocabulary = bpe.Vocabulary(bpe.ranks_in(ranks))
    rng = random.Random(2)
    for _ in range(40):
        word = bytes(rng.choices(b"abehinorst ", k=400))
        grown = bpe.Prefixes(vocabulary, word[:150])
        grown.append(word[150:])
        assert grown.tokens() == bpe.Prefixes(vocabulary, word).tokens()
        start = rng.randrange(401)
        stop = rng.randrange(start, min(400, start + 8) + 1)
        new = bytes(rng.choices(b"aest", k=rng.randrange(6)))
        redone = grown.replace(start, stop, new)
        fresh = bpe.Prefixes(vocabulary, word[:start] + new + word[stop:])
        assert (grown.chars, grown.last) == (fresh.chars, fresh.last)
        assert redone < 250


def test_byte_missing_from_vocabulary():
    with pytest.raises(ValueError, match="lacks byte 98"):
        bpe.Prefixes(bpe.Vocabulary({b"a": 0}), b"ab")


# --------------------------------------------------------- moved middles
def moved_by_hand(doc_id, text, seed=1):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = sha(f"{seed}:{'' if doc_id is None else doc_id}")
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in infill.MARKERS) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 20 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), form, len(prefix), len(middle), out


def test_moved_middles(docs, rows, empty):
    moved = infill.move_middles(docs)
    back = moved.withColumn("back", infill.original_text(F.col("output"), F.col("form")))
    got = [tuple(r) for r in back.collect()]
    assert Counter(got) == Counter((*moved_by_hand(i, t), t or "") for i, t in rows)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    assert infill.move_middles(empty).count() == 0


def test_every_unit_end():
    for text in ["", "a", "ab1", "été", "abcdefgh", "abcdefghi", "1234567é", "漢字ab😀z@[`{", "A" * 17 + "é" + "b" * 9]:
        found = infill.Units(text.encode())
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        assert [found.bytes_of(k) for k in range(len(found) + 1)] == [len("".join(units[:k]).encode()) for k in range(len(units) + 1)]


# ------------------------------------------------------ spelling variants
def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def made_up_words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    words = {"".join(rng.choices("abé", k=rng.randrange(6, 9))) for _ in range(n)}
    return sorted(words | {"aaaaaa", "aaaaaaa", "aaaaaaaa"})


def test_near_words_in_sorted_list():
    words = made_up_words(1, 400)
    got = set(spelling.near_in_list(words))
    assert got == {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if i < j and one_edit(a, b)}


@pytest.mark.parametrize("longest_list", [100_000, 20])
def test_variants_match_brute_force(spark, longest_list):
    rng = random.Random(3)
    count = {w: rng.choice([5, 6, 30, 30, 200, 2000]) for w in made_up_words(2, 150)}
    near = defaultdict(list)
    for a in count:
        near[a] = [b for b in count if one_edit(a, b)]
    form = {}
    for a, others in near.items():
        best = min(others, key=lambda b: (-count[b], b), default=None)
        form[a] = best if best and count[best] >= 5 * count[a] else None
    want = set()
    for a in count:
        root = a
        while form[root]:
            root = form[root]
        want.add((a, form[a], root, count[a], len(near[a]), count[form[a]] if form[a] else None))
    words = spark.createDataFrame(list(count.items()), "word string, n long")
    got = spelling.group_variants(words, longest_list=longest_list).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_counted_words(spark, docs, empty):
    texts = ["Straße ÉCOLE, colour COLOUR short", None, "", "colour-colour_colour 1color2 naïveté", "naïveté " * 5]
    words = spelling.count_words(spark.createDataFrame([(t,) for t in texts], "text string"), fewest=2)
    assert {tuple(r) for r in words.collect()} == {("colour", 5), ("naïveté", 6)}
    assert spelling.count_words(docs).count() > 0
    assert spelling.group_variants(spelling.count_words(empty)).count() == 0
