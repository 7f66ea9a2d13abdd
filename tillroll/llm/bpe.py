"""Byte-level BPE encoding and decoding, by dynamic programming over byte prefixes.

A BPE encoding has no two neighbours that merging would have joined, and two
tokens can be tested for that alone.  So each prefix of a text has exactly one
token that can end it: the one that fits the last token of the prefix before.
Storing that token for each prefix gives the encoding by walking back from the
end.  More bytes extend the table, and after an edit only the prefixes near it
change.

Token ids are stored as little-endian unsigned 32-bit integers in one binary
value, four bytes a token.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters and digits that Unicode added after version 16. The tokenizers count them as signs.
NEWER_LETTERS = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1"
    r"\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DF1\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF3"
    r"\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191"
    r"\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    r"\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5"
    r"\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E"
    r"\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)
NEWER_DIGITS = (
    r"\U00011DE0-\U00011DE9\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016FF4-\U00016FF6"
)


def _pieces(letter: str, digit: str) -> regex.Pattern:
    """Each match is encoded by itself: endings such as 's, then runs of letters, digits, signs or white space."""
    return regex.compile(rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+")


PIECES = _pieces(r"\p{L}", r"\p{N}")
PIECES_WITH_NEWER = _pieces(rf"[\p{{L}}--[{NEWER_LETTERS}]]", rf"[\p{{N}}--[{NEWER_DIGITS}]]")
FIRST_NEWER = "\u0558"

REMEMBERED_PIECES = 1 << 17
LONGEST_REMEMBERED = 64


class Vocabulary:
    """The tokens of a byte-level BPE by rank, which is both their id and the order of the merges."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=0)
        # how each token is merged from two others; single bytes have no entry
        self.halves: dict[int, tuple[int, int]] = {}
        # finds all tokens in a text of one character a byte, except those that merging never makes
        self.matches = ahocorasick.Automaton()
        made: dict[bytes, int] = {}
        for rank in sorted(self.tokens):
            token = self.tokens[rank]
            if len(token) == 1 or self._find_halves(rank, token, made):
                made[token] = rank
                self.matches.add_word(token.decode("latin-1"), (rank, len(token)))
        self.matches.make_automaton()
        self.fits = lru_cache(maxsize=1 << 18)(self.stay_apart)

    def _find_halves(self, rank: int, token: bytes, made: dict[bytes, int]) -> bool:
        for cut in range(1, len(token)):
            left, right = made.get(token[:cut]), made.get(token[cut:])
            if left is not None and right is not None and self.stay_apart(left, right, rank):
                self.halves[rank] = left, right
                return True
        return False

    def stay_apart(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Whether no merge ranked below `until` crosses the border of two neighbouring tokens.

        Goes back in time: the token made last is taken apart, and the two tokens
        then at the border must not merge before it was made.  Of equal merges the
        one further left comes first.
        """
        while True:
            merged = self.ranks.get(self.tokens[left] + self.tokens[right])
            if merged is not None and merged < until:
                return False
            made_left = left if left in self.halves else -1
            made_right = right if right in self.halves else -1
            if made_left == made_right == -1:
                return True
            if made_right >= made_left:
                until, right = min(until, made_right + 1), self.halves[right][0]
            else:
                until, left = min(until, made_left), self.halves[left][1]


class Prefixes:
    """The last token of every prefix of one piece of text, kept up to date while the piece changes."""

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b""):
        self.vocabulary = vocabulary
        self.chars = ""  # one character a byte
        self.last: list[int] = []
        self.append(piece)

    def append(self, more: bytes) -> None:
        self.chars += more.decode("latin-1")
        self._extend(len(self.chars))

    def _extend(self, to: int) -> None:
        last, fits = self.last, self.vocabulary.fits
        first = max(0, len(last) + 1 - self.vocabulary.longest)
        for at, (token, length) in self.vocabulary.matches.iter(self.chars, first, to):
            # only one of the tokens that end here fits what comes before it
            if at == len(last) and (at < length or fits(last[at - length], token)):
                last.append(token)
        if len(last) < to:
            raise ValueError(f"the vocabulary lacks byte {ord(self.chars[len(last)])}")

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Puts `new` in place of the bytes from start to stop; returns how many prefixes were worked out anew.

        Behind the edit, a last token depends on the bytes and last tokens within
        the longest token's length, so once that many are as before, so is the rest.
        """
        before, edited, longest = self.last[stop:], start + len(new), self.vocabulary.longest
        self.chars = self.chars[:start] + new.decode("latin-1") + self.chars[stop:]
        del self.last[start:]
        self._extend(edited)
        done = 0
        while done < len(before):
            self._extend(min(edited + done + longest, len(self.chars)))
            done += longest
            if self.last[-longest:] == before[done - longest : done]:
                self.last.extend(before[done:])
                break
        return min(edited + done, len(self.chars)) - start

    def tokens(self) -> list[int]:
        whole = self.vocabulary.ranks.get(self.chars.encode("latin-1"))
        if whole is not None:
            return [whole]
        found, end = [], len(self.chars)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class _Pieces(dict):
    """The ids of each piece as bytes, looked up for pieces met before.

    When the table is full, it becomes the older one and a new one starts; what
    is not used until that is full too is forgotten.  Very long pieces are not kept.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = b"".join([token.to_bytes(4, "little") for token in Prefixes(self.vocabulary, piece.encode()).tokens()])
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class Encoder:
    """Turns texts into token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pieces = _Pieces(Vocabulary(ranks))

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        split = PIECES if text.isascii() or max(text) < FIRST_NEWER else PIECES_WITH_NEWER
        return b"".join([self.pieces[found[0]] for found in split.finditer(text)])


def ranks_in(rank_file: bytes) -> dict[bytes, int]:
    """The tokens of a .tiktoken file, whose lines hold a token in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


# made once per worker process
@lru_cache(maxsize=1)
def _encoder(rank_file: bytes) -> Encoder:
    return Encoder(ranks_in(rank_file))


@lru_cache(maxsize=1)
def _tokens(rank_file: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in ranks_in(rank_file).items()}


def encoder(rank_file: bytes) -> Callable[[Column | str], Column]:
    """A column function from text to its token ids, by the contents of a .tiktoken rank file.

    Special tokens are ordinary text.  A null text counts as empty and has no ids.
    Each text is encoded by itself, whatever its length, so repeated rows agree.
    """

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(_encoder(rank_file).encode)

    return encode.asNondeterministic()  # so that Spark does not encode again for each use of the ids


def decoder(rank_file: bytes) -> Callable[[Column | str], Column]:
    """A column function from token ids to the UTF-8 bytes of their text; null counts as no ids."""

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        tokens = _tokens(rank_file)
        return ids.map(lambda value: b"".join(map(tokens.__getitem__, np.frombuffer(value or b"", "<u4").tolist())))

    return decode
