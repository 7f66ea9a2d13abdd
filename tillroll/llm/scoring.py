"""Scoring texts with a language model by online logistic context mixing.

A text is read byte by byte, and each byte as the yes/no decisions of a Huffman
code that depends on the byte before, so that likely bytes take few decisions.
For every decision several predictors, which know the last two, four and six
bytes, look up in a hashed table how it went in training.  Their log odds are
added up with weights, and a gate picks the weights: it asks how sure the longest
context is.  The weights are refined while a text is read: they start from common
values and follow the prediction errors of the text so far.

Counts are learned from every training document; partitions count which bytes
follow which, and Spark merges these counts piece by piece.  A table has at least
ROOM slots for each decision that training brought up, so it grows with the
training texts.  Tasks make its pieces, and Spark brings them to each machine as
files; there they become one table on disk, which all processes map into memory.
A slot keeps a check value of its context; another context that meets it there
is new.

Beside the mixed score there is a plain unigram score over words.  Frequent
words are looked up where a text is read; only rare ones are joined by a shuffle.
"""

from __future__ import annotations

import fcntl
import heapq
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.decontaminate import lower_ascii
from tillroll.llm.tables import stored

ORDERS = (2, 4, 6)  # how many of the last bytes each predictor knows
END = 256  # the symbol after the last byte, and before the first
ROOM = 2  # slots of a table for each decision it knows, at least
PIECE_BITS = 8  # a table is added up in so many parts, by the first bits of the context's hash
PART = 256 << PIECE_BITS  # slots come in so many, for each piece to have whole groups of 256, one for each node
PAIR_BITS = 17  # a symbol and the one before it
NODE_BITS = 24  # bits of a context's hash below its check value, which is the last part of it that counts
GROUP = 1 << 17  # bytes of text that are read together
HELD = 1 << 20  # counts that a task holds before it passes them on
ODDS_STEPS = 8  # log odds are kept in eighths
SURE = 2  # log odds
GATES = 3  # the longest context is new, unsure or sure
BLOCK = 256  # decisions between two refinements of the weights, about 75 bytes of text
RATE = 2e-4
# the weights a text starts with, by gate and predictor: the longest context counts most where it is known
WEIGHTS = ((0.5, 0.6, 0.4), (0.1, 0.4, 0.6), (0.2, 0.4, 0.7))
_ODD = np.uint64(0x9E3779B97F4A7C15)  # multiplying by it scatters 64-bit numbers


@dataclass(frozen=True)
class Code:
    """A binary code for each symbol after each other one.

    The decisions of symbol s after symbol b are at `start[p]` to `start[p] + size[p]`
    with p = b * (END + 1) + s: `node` has their numbers, `sign` 1 or -1 for the
    outcome.  The last BLOCK places stand for no decision; their sign is 0.
    """

    size: np.ndarray
    start: np.ndarray
    node: np.ndarray
    sign: np.ndarray

    def spread(self, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places start[i] to start[i] + size[i] for every i, one after another, and the i of each."""
        owner = np.repeat(np.arange(len(size)), size)
        return (start - (np.cumsum(size) - size)).take(owner) + np.arange(len(owner)), owner


def huffman(counts: Counter) -> list[list[tuple[int, int]]]:
    """(node, outcome) from the root, for each of the 257 symbols; symbols without a count have a code too."""
    heap = [(counts[s] + 1, s, (s,)) for s in range(END + 1)]
    heapq.heapify(heap)
    path: list[list[tuple[int, int]]] = [[] for _ in heap]
    node = 0
    while len(heap) > 1:
        a, b = heapq.heappop(heap), heapq.heappop(heap)
        for bit, (_, _, symbols) in enumerate((a, b)):
            for s in symbols:
                path[s].append((node, bit))
        heapq.heappush(heap, (a[0] + b[0], min(a[1], b[1]), a[2] + b[2]))
        node += 1
    return [p[::-1] for p in path]


def byte_pairs(words: pd.DataFrame) -> pd.DataFrame:
    """last, byte, n: how often each byte follows each other one in these words with spaces around them, each occurring `n` times."""
    spelled = [w.encode() for w in words["word"]]
    data = np.frombuffer(b" " + b"".join(w + b" " for w in spelled), dtype="uint8").astype("int64")
    times = np.repeat(words["n"].to_numpy("int64"), [len(w) + 1 for w in spelled])
    pairs, n = _sums(data[:-1] << 8 | data[1:], times) if len(times) else (times, times)
    return pd.DataFrame({"last": pairs >> 8, "byte": pairs & 255, "n": n})


def code_for(pairs: pd.DataFrame) -> Code:
    """The code that suits texts in which bytes follow each other so often."""
    after: dict[int, Counter] = {}
    every: Counter = Counter({END: 1})
    for last, byte, n in zip(*(pairs[c].tolist() for c in ("last", "byte", "n"))):
        after.setdefault(last, Counter())[byte] += n
        every[byte] += n
    usual = huffman(every)
    paths = [p for last in range(END + 1) for p in (huffman(after[last]) if last in after else usual)]
    size = np.array([len(p) for p in paths])
    node, outcome = np.array([step for p in paths for step in p] + [(0, 0.5)] * BLOCK).T
    return Code(size, np.cumsum(size) - size, node.astype("uint8"), (2 * outcome - 1).astype("int8"))


def contexts(texts: Sequence[bytes], spare: int = 0) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each byte of the texts and each text's end: its pair of symbols, and every predictor's hash of what came before.

    `spare` more places follow each end.
    """
    back = max(ORDERS)
    gap = bytes(back)
    data = np.frombuffer(gap + gap.join(texts) + gap, dtype="uint8")
    length = np.array([len(t) for t in texts])
    start = np.cumsum(length + back) - length
    edges = np.zeros(len(data), dtype="int8")
    edges[start] += 1
    edges[start + length] -= 1
    inside = np.cumsum(edges, dtype="int8").view("bool")
    symbols = np.where(inside, data, np.uint64(END))
    for more in range(spare + 1):
        inside[start + length + more] = True
    here = np.flatnonzero(inside)
    seen, hashes = np.zeros(len(data) - back, dtype="uint64"), []
    for i in range(1, back + 1):
        seen |= symbols[back - i : len(data) - i] << np.uint64(9 * (i - 1))
        if i in ORDERS:
            mixed = seen.take(here - back) * _ODD
            hashes.append((mixed ^ (mixed >> np.uint64(32))) * _ODD)
    return (symbols[here - 1] * np.uint64(END + 1) + symbols[here]).astype("int64"), hashes


def check_value(hashes: np.ndarray) -> np.ndarray:
    """The upper byte of a slot's entry, by which a context knows its own; no table is so large that it uses these bits."""
    return (hashes >> np.uint64(16)).astype("uint16") & np.uint16(0xFF00)


def parts(text: bytes) -> Iterator[tuple[bytes, int, bool]]:
    """A long text in parts of GROUP bytes: each with the bytes before it that predictors look at, their number, and whether the text ends there."""
    for at in range(0, len(text), GROUP):
        known = min(at, max(ORDERS))
        yield text[at - known : at + GROUP], known, at + GROUP >= len(text)


def readings(texts: Iterable[bytes]) -> Iterator[tuple[list[bytes], int, bool]]:
    """Short texts in groups of about GROUP bytes, and long ones in parts, with what `parts` tells about them."""
    group, size = [], 0
    for text in texts:
        if len(text) > GROUP:
            yield from (([part], known, ends) for part, known, ends in parts(text))
            continue
        group.append(text)
        size += len(text) + max(ORDERS)
        if size >= GROUP:
            yield group, 0, True
            group, size = [], 0
    if group:
        yield group, 0, True


@dataclass(frozen=True)
class Model:
    """A table of log odds for each predictor, and the weights a text starts with, by gate and predictor.

    An entry has a check value of its context in the upper byte and log odds in the lower.
    """

    code: Code
    tables: list[np.ndarray]
    weights: np.ndarray

    def log10_probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """log10 of the probability of each text and its end."""
        found = np.empty(len(texts))
        for i, text in enumerate(texts):
            if len(text) > GROUP:
                found[i], model = 0, self
                for part, known, ends in parts(text):
                    total, weights = model.read([part], known, ends)
                    found[i] += total[0]
                    model = replace(self, weights=weights[0])
        order = sorted((i for i in range(len(texts)) if len(texts[i]) <= GROUP), key=lambda i: len(texts[i]))
        done = 0
        for group, _, _ in readings(texts[i] for i in order):
            found[order[done : done + len(group)]] = self.read(group)[0]
            done += len(group)
        return found

    def odds(self, hashes: list[np.ndarray], owner: np.ndarray, node: np.ndarray) -> Iterator[np.ndarray]:
        """What each predictor knows of decisions, in eighths; 0 if it never saw the context, of which `owner` has the number."""
        for table, seen in zip(self.tables, hashes):
            context = (first_slot(seen, len(table)) << 16 | check_value(seen)).take(owner)
            entry = table.take((context >> 16) ^ node) ^ context.astype("uint16")
            yield entry.astype("uint8").view("int8") * (entry < 256)

    def read(self, texts: Sequence[bytes], known: int = 0, ends: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """log10 of the probability of each text and its end, and each text's weights after it.

        The texts are read side by side, a block of each at a time; none learns from
        another.  For a part of a longer text, `known` bytes at its start are only
        looked back at, and `ends` says whether the text's end comes after it.
        """
        pair, hashes = contexts(texts, spare=1)
        pair, hashes = pair[known:], [h[known:] for h in hashes]
        size, start = self.code.size[pair], self.code.start[pair]
        length = np.array([len(t) + 2 - known for t in texts])
        fill = np.cumsum(length) - 1  # the spare places fill up the last blocks
        size[fill] = 0
        if not ends:
            size[fill - 1] = 0
        steps = np.add.reduceat(size, fill + 1 - length)
        size[fill], start[fill] = -steps % BLOCK, len(self.code.node) - BLOCK
        places, owner = self.code.spread(start, size)
        node = self.code.node.take(places).astype("int64")

        # blocks are taken in turn: the first of every text, then the second, longest texts first
        blocks = -(-steps // BLOCK)
        longest = np.argsort(-blocks, kind="stable")
        begin = np.cumsum(blocks) - blocks
        turns = [longest[: np.count_nonzero(blocks > t)] for t in range(blocks.max())]
        text = np.concatenate(turns)
        block = np.concatenate([begin[now] + t for t, now in enumerate(turns)])

        # each predictor's log odds of what happened, under the gate that holds; 0 under the others
        sign = self.code.sign.take(places).reshape(-1, BLOCK)[block]
        odds = [found.reshape(-1, BLOCK)[block] for found in self.odds(hashes, owner, node)]
        known = np.abs(odds[-1])
        gates = (known == 0, (known > 0) & (known < SURE * ODDS_STEPS), known >= SURE * ODDS_STEPS)
        inputs = np.empty((len(block), GATES, len(ORDERS), BLOCK), dtype="float32")
        for i, found in enumerate(odds):
            agreed = (found * sign).astype("float32") / ODDS_STEPS
            for g, gate in enumerate(gates):
                np.multiply(agreed, gate, out=inputs[:, g, i])
        inputs = inputs.reshape(len(block), -1, BLOCK)

        weights = np.repeat(self.weights.reshape(1, 1, -1), len(texts), axis=0)
        chances = np.empty((len(block), 1, BLOCK), dtype="float32")
        done = 0
        for now in turns:
            x, w, chance = inputs[done : done + len(now)], weights[: len(now)], chances[done : done + len(now)]
            # the probability given to what happened, kept away from 0 and 1
            np.divide(np.float32(1 - 2e-4), 1 + np.exp(np.minimum(-(w @ x), 30)), out=chance)
            chance += np.float32(1e-4)
            w += np.float32(RATE) * ((1 - chance) @ x.transpose(0, 2, 1))
            done += len(now)
        logs = (np.log(chances[:, 0]) * np.abs(sign)).sum(axis=1, dtype="float64")
        total = np.bincount(text, weights=logs, minlength=len(texts)) / np.log(10)
        return total, weights[np.argsort(longest)].reshape(-1, GATES, len(ORDERS))


def first_slot(hashes: np.ndarray, slots: int) -> np.ndarray:
    """Where a context's decisions lie in a table of so many slots: exclusive or with a node's number gives its slot."""
    return ((hashes >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).astype("int64")


def word_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """word, n over all texts, A-Z lower-cased; words are separated by ASCII white space."""
    words = F.split(lower_ascii(F.col(text_col)), r"[\x20\x09-\x0D]+")
    return docs.select(F.explode(words).alias("word")).where("word != ''").groupBy("word").agg(F.count("*").alias("n"))


def _sums(keys: np.ndarray, *numbers: np.ndarray) -> list[np.ndarray]:
    """The distinct keys in order, and the sums of their numbers."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return [keys[first], *(np.add.reduceat(n[order], first, dtype=n.dtype) for n in numbers)]


def packed(numbers: bytes, width: int) -> bytes:
    """Sorted or small numbers of `width` bytes in little room: first the lowest byte of each, then the next, compressed."""
    return pa.compress(np.frombuffer(numbers, "uint8").reshape(-1, width).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, count: int, dtype: str) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    digits = np.frombuffer(pa.decompress(data, count * width, "zstd"), "uint8")
    return np.ascontiguousarray(digits.reshape(width, count).T).view(dtype).ravel()


def _count(texts: Iterator[bytes]) -> Iterator[pd.DataFrame]:
    """How often each symbol follows each context in one partition, by predictor and piece of its table."""

    def passed_on(i: int, keys: np.ndarray, n: np.ndarray) -> pd.DataFrame:
        cuts = np.searchsorted(keys, np.arange(1, 1 << PIECE_BITS, dtype="uint64") << np.uint64(64 - PIECE_BITS))
        parts = [(p, k.tobytes(), c.tobytes()) for p, (k, c) in enumerate(zip(np.split(keys, cuts), np.split(n, cuts))) if len(k)]
        return pd.DataFrame(parts, columns=["piece", "keys", "n"]).assign(predictor=i)[["predictor", "piece", "keys", "n"]]

    held: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in ORDERS]
    for group, known, ends in readings(texts):
        pair, hashes = contexts(group)
        use = slice(known, None if ends else -1)
        pair = pair[use]
        for i, seen in enumerate(h[use] for h in hashes):
            keys, n = np.unique((seen >> np.uint64(NODE_BITS) << np.uint64(NODE_BITS)) | pair.view("uint64"), return_counts=True)
            held[i].append((keys, n.astype("uint32")))
            if sum(len(k) for k, _ in held[i]) > HELD:
                held[i] = [tuple(_sums(*map(np.concatenate, zip(*held[i]))))]
                if len(held[i][0][0]) > HELD // 2:
                    yield passed_on(i, *held[i].pop())
    for i, counts in enumerate(held):
        if counts:
            yield passed_on(i, *_sums(*map(np.concatenate, zip(*counts))))


def _merge(keys: np.ndarray, n: np.ndarray, code: Code) -> tuple[np.ndarray, np.ndarray]:
    """Hash with node, and log odds, of each decision in one piece of a table, the most frequent last."""
    keys, n = _sums(keys, n.astype("int64"))
    pair = (keys & np.uint64((1 << PAIR_BITS) - 1)).astype("int64")
    size = code.size[pair]
    places, owner = code.spread(code.start[pair], size)
    # the hash down to its check value, then the node
    steps = (keys >> np.uint64(NODE_BITS) << np.uint64(NODE_BITS))[owner] | code.node[places]
    n = n[owner]
    steps, yes, every = _sums(steps, n * (code.sign[places] > 0), n)
    odds = np.clip(np.rint((np.log(yes + 0.4) - np.log(every - yes + 0.4)) * ODDS_STEPS), -127, 127).astype("int8")
    order = np.argsort(every, kind="stable")
    return steps[order], odds[order]


def table_size(known: int) -> int:
    """ROOM slots for each of `known` decisions, in whole parts."""
    return max(1, -(-ROOM * known // PART)) * PART


def piece_of(slots: int, piece: int, steps: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """One piece of a table; where two decisions meet in a slot, the later and more frequent one has it."""
    cells = np.zeros(slots >> PIECE_BITS, dtype="uint16")
    slot = first_slot(steps, slots) ^ (steps & np.uint64(0xFF)).astype("int64")
    cells[slot - piece * len(cells)] = check_value(steps) | odds.view("uint8")
    return cells


@dataclass(frozen=True)
class SharedTables:
    """Tables of so many `slots` that each machine puts together from files of pieces which Spark has brought there."""

    name: str
    files: tuple[str, ...]
    slots: tuple[int, ...]

    def _map(self, path: str, mode: str) -> list[np.ndarray]:
        return [np.memmap(path, "uint16", mode, 2 * sum(self.slots[:i]), (n,)) for i, n in enumerate(self.slots)]

    @lru_cache(maxsize=1)
    def open(self) -> list[np.ndarray]:
        """This machine's copy: the first process that asks writes it, and the others wait for it."""
        folder = SparkFiles.getRootDirectory()
        path = os.path.join(folder, self.name)
        with open(path + ".lock", "w") as lock:
            fcntl.flock(lock, fcntl.LOCK_EX)
            if not os.path.exists(path):
                with open(path + ".new", "wb") as new:
                    new.truncate(2 * sum(self.slots))
                tables = self._map(path + ".new", "r+")
                for file in self.files:
                    for rows in pq.ParquetFile(os.path.join(folder, file)).iter_batches(8):
                        for row in rows.to_pylist():
                            pieces = tables[row["predictor"]].reshape(1 << PIECE_BITS, -1)
                            pieces[row["piece"]] = np.frombuffer(pa.decompress(row["cells"], pieces[0].nbytes, "zstd"), "uint16")
                os.replace(path + ".new", path)
        return self._map(path, "r")


def learn(docs: DataFrame, words: DataFrame, text_col: str = "text") -> tuple[Code, SharedTables]:
    """The parts of a model that are learned from all the texts: a code for bytes, and the tables.

    `words` has the words of the texts and their counts; the code for bytes is made from them.
    """
    pairs = words.mapInPandas(lambda batches: map(byte_pairs, batches), "last long, byte long, n long")
    code = code_for(pairs.groupBy("last", "byte").agg(F.sum("n").alias("n")).toPandas())
    texts = docs.select(F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in _count(t for b in batches for t in b["text"]):
            yield pd.DataFrame(
                {
                    "predictor": found["predictor"],
                    "piece": found["piece"],
                    "size": found["n"].map(len) // 4,
                    "keys": [packed(k, 8) for k in found["keys"]],
                    "n": [packed(n, 4) for n in found["n"]],
                }
            )

    def merge(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [
            (unpacked(k, size, "uint64"), unpacked(n, size, "uint32")) for b in batches for size, k, n in zip(b["size"], b["keys"], b["n"])
        ]
        steps, odds = _merge(*map(np.concatenate, zip(*parts)), code)
        known = len(odds)
        steps, odds = packed(steps.tobytes(), 8), packed(odds.tobytes(), 1)
        yield pd.DataFrame({"predictor": [key[0]], "piece": [key[1]], "known": [known], "steps": [steps], "odds": [odds]})

    counts = texts.mapInPandas(count, "predictor int, piece int, size int, keys binary, n binary").groupBy("predictor", "piece")
    merged = stored(counts.applyInPandas(merge, "predictor int, piece int, known long, steps binary, odds binary"), "scoring")
    known = {r["predictor"]: r["known"] for r in merged.groupBy("predictor").agg(F.sum("known").alias("known")).collect()}

    slots = tuple(table_size(known.get(i, 0)) for i in range(len(ORDERS)))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for r in (r for b in batches for r in b.itertuples()):
            cells = piece_of(slots[r.predictor], r.piece, unpacked(r.steps, r.known, "uint64"), unpacked(r.odds, r.known, "int8"))
            yield pd.DataFrame({"predictor": [r.predictor], "piece": [r.piece], "cells": [pa.compress(cells, "zstd", asbytes=True)]})

    files = stored(merged.mapInPandas(build, "predictor int, piece int, cells binary"), "scoring").inputFiles()
    for file in files:
        docs.sparkSession.sparkContext.addFile(file)
    return code, SharedTables(uuid.uuid4().hex, tuple(os.path.basename(f) for f in files), slots)


def score(
    docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text", frequent: int = 200_000
) -> DataFrame:
    """One row per document: id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte.

    Tokens are the words and one end.  `base_score` adds up
    log10((c + 1) / (N + V + 1)) over them, with c, N and V the token's count, all
    tokens and distinct tokens in `training`.  `score` is the model's log10
    probability of the text.  Null counts as empty; with no training documents
    nothing is known.  Repeated rows are each scored.
    """
    counts = stored(word_counts(training, text_col), "scoring")
    ends = training.count()
    words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    n, distinct = words["n"] + ends, words["distinct"] + (ends > 0)
    common = counts.orderBy(F.desc("n"), "word").limit(frequent).toPandas()
    code, tables = learn(training, counts, text_col)
    known = {w.encode(): float(v) for w, v in zip(common["word"], np.log10(common["n"].to_numpy("float64") + 1))}
    shared = docs.sparkSession.sparkContext.broadcast((code, tables, known))
    del known, common

    @F.pandas_udf("score double, bytes long, n_tokens long, n_known long, known_sum double, rare array<long>")
    def read(texts: pd.Series) -> pd.DataFrame:
        code, tables, known = shared.value
        model = Model(code, tables.open(), np.array(WEIGHTS, dtype="float32"))
        rows = []
        for text, log10 in zip(texts, model.log10_probabilities(list(texts))):
            tokens = text.lower().split()
            logs = [known.get(t) for t in tokens]
            rare = [xxhash.xxh64_intdigest(t, 42) for t, x in zip(tokens, logs) if x is None]
            found = [x for x in logs if x is not None]
            signed = np.array(rare, dtype="uint64").view("int64")
            rows.append((log10, len(text), len(tokens) + 1, len(found), sum(found), signed))
        return pd.DataFrame(rows, columns=["score", "bytes", "n_tokens", "n_known", "known_sum", "rare"])

    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.monotonically_increasing_id().alias("row"),
            read(F.coalesce(text_col, F.lit("")).cast("binary")).alias("r"),
        ).select("id", "row", "r.*"),
        "scoring",
    )
    rare = (
        rows.select("row", F.explode("rare").alias("token"))
        .join(counts.select(F.xxhash64("word").alias("token"), "n"), "token")
        .groupBy("row")
        .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_sum"))
    )
    log_end = float(np.log10(ends + 1))
    sums = F.col("known_sum") + F.coalesce("rare_sum", F.lit(0.0)) + log_end
    return rows.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (sums - F.col("n_tokens") * float(np.log10(n + distinct + 1))).alias("base_score"),
        "score",
        (-F.col("score") / float(np.log10(2)) / (F.col("bytes") + 1)).alias("bits_per_byte"),
    )
