"""Column expressions for comparing and parsing the raw text of an export.

Export files are typed by hand at the till, so the same value arrives in
several spellings.  Keys (invoice numbers, stock codes) are compared after
dropping trailing spaces and upper-casing; free text (descriptions,
countries) additionally ignores accents.  Everything here is a built-in
Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Letters that decompose into a base letter and accents, then the accents
    themselves; and the base letters (e.g. 'É' -> 'E').  Derived by rule rather
    than listed by hand.  An accent has no counterpart, so it is dropped."""
    accents = [chr(code) for code in range(0x300, 0x370)]
    src, dst = [], []
    for code in range(0xC0, 0x2000):
        base, *marks = unicodedata.normalize("NFD", chr(code))
        if marks and all(m in accents for m in marks):
            src.append(chr(code))
            dst.append(base)
    return "".join(src + accents), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()

# Text shapes accepted when typing a staging line.
INTEGER_TEXT = r"^-?[0-9]+\z"
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DIGITS_TEXT = r"^[0-9]+\z"
# A decimal text with no more digits before the point than decimal(10,2) holds.
PRICE_TEXT = r"^-?[0-9]{1,8}(\.[0-9]+)?\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_key(c: Column | str) -> Column:
    """Key comparison form: trailing spaces dropped, upper case."""
    return F.upper(F.rtrim(_c(c)))


def strip_accents(c: Column | str) -> Column:
    # ASCII text, one byte a character, has no accents to look for
    c = _c(c)
    return F.when(F.octet_length(c) == F.length(c), c).otherwise(F.translate(c, ACCENTED, UNACCENTED))


def fold_text(c: Column | str) -> Column:
    """Free-text comparison form: trailing spaces dropped, accents and case ignored."""
    return F.upper(strip_accents(F.rtrim(_c(c))))


def is_blank(c: Column | str) -> Column:
    """NULL, empty, or only spaces."""
    c = _c(c)
    return c.isNull() | (F.rtrim(c) == F.lit(""))


def parse_quantity(c: Column | str) -> Column:
    """Integer from an optional minus sign and digits, else NULL (also on overflow)."""
    c = _c(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def parse_price(c: Column | str) -> Column:
    """decimal(10,2) rounded half away from zero, NULL if not a number or too large."""
    c = _c(c)
    return F.when(c.rlike(PRICE_TEXT), c.try_cast("decimal(10,2)"))


def parse_datetime(c: Column | str) -> Column:
    """timestamp_ntz from exactly 'yyyy-MM-dd HH:mm:ss' naming a real time, else NULL."""
    c = _c(c)
    return F.when(c.rlike(DATETIME_TEXT), c.try_cast("timestamp_ntz"))


def converted() -> dict[str, Column]:
    """The quantity, price and invoice_date of an export line, parsed.  What is costly to
    parse and used more than once can be made a column first and passed on."""
    return {
        "quantity": parse_quantity("quantity"),
        "price": parse_price("price"),
        "invoice_date": parse_datetime("invoice_date"),
    }


def customer_head(c: Column | str) -> Column:
    """Customer id text before the first point, trailing spaces dropped first."""
    return F.substring_index(F.rtrim(_c(c)), ".", 1)


def parse_customer_id(c: Column | str) -> Column:
    """Integer written before the first point ('13085.0' -> 13085); NULL when
    blank or not all digits."""
    c = _c(c)
    head = customer_head(c)
    return F.when(~is_blank(c) & head.rlike(DIGITS_TEXT), head.try_cast("bigint"))


def customer_id_malformed(c: Column | str) -> Column:
    """Non-blank id text whose part before the first point is not all digits."""
    c = _c(c)
    return ~is_blank(c) & ~customer_head(c).rlike(DIGITS_TEXT)
