"""Text normalisation and address shape rules as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address shape rules of the validation step (Java regular expressions); \z is
# the very end, where $ would also accept a final newline.
# ADDRESS_LINE: a house number (optionally with a 'b'), then capitalised words.
# DIGITS_ONLY: a line made only of digit groups, which is rejected.
# PLACE_NAME: one or more capitalised words of letters (city, state, country).
ADDRESS_LINE = r"^\d+b?\s[A-Z0-9][a-z0-9']*(?:\s[A-Z0-9][a-z0-9']*)*\z"
DIGITS_ONLY = r"^\s*\d+(\s+\d+)*\s*\z"
PLACE_NAME = r"^[A-Z][a-z]+(?:\s[A-Z][a-z]+)*\z"

# Characters kept by the text cleaner: ASCII letters, digits and the apostrophe.
_NOT_KEPT = r"[^A-Za-z0-9']+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Every run of characters other than ASCII letters, digits and ``'`` becomes
    one space; outer spaces are removed. Case is kept; NULL stays NULL.

    Idempotent: cleaning twice equals cleaning once.
    """
    return F.trim(F.regexp_replace(_col(c), _NOT_KEPT, " "))


def title_words(c: Column | str) -> Column:
    """Each space-separated word gets an upper-case first character and a
    lower-case rest (``d'ARCY`` -> ``D'arcy``)."""
    return F.initcap(_col(c))


def clean_title_case(c: Column | str) -> Column:
    """``clean_text`` followed by per-word title case."""
    return title_words(clean_text(c))


def capitalize_first(c: Column | str) -> Column:
    """Upper-case the first character of the whole value and lower-case the
    rest, without trimming; NULL becomes the text ``None``.

    ``' Individual'`` stays ``' individual'``, ``'vip'`` becomes ``'Vip'``.
    """
    c = _col(c)
    rest = c.substr(F.lit(2), F.length(c))
    return F.coalesce(F.concat(F.upper(F.substring(c, 1, 1)), F.lower(rest)),
                      F.lit("None"))


def matches(c: Column | str, pattern: str) -> Column:
    """Whole-value regular-expression test; NULL input gives NULL."""
    return _col(c).rlike(pattern)


def line_ok(c: Column | str) -> Column:
    return matches(c, ADDRESS_LINE)


def place_ok(c: Column | str) -> Column:
    return matches(c, PLACE_NAME)


def address_ok(line: Column, city: Column, state: Column, country_rule: Column) -> Column:
    """Line has the address shape and is not digits only; city and state are
    place names; ``country_rule`` decides the country. NULL counts as false."""
    passed = (matches(line, ADDRESS_LINE) & ~matches(line, DIGITS_ONLY)
              & place_ok(city) & place_ok(state) & country_rule)
    return F.coalesce(passed, F.lit(False))
