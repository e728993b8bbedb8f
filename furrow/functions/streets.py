"""Street-name expansion and abbreviation over space-separated tokens."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abbreviation -> long form of street designators and compass points, as the
# address matcher expands them (case-sensitive, whole tokens).
STREET_WORDS = {
    "N": "North",
    "S": "South",
    "W": "West",
    "E": "East",
    "NW": "Northwest",
    "NE": "Northeast",
    "SW": "Southwest",
    "SE": "Southeast",
    "Ave": "Avenue",
    "St": "Street",
    "Rd": "Road",
    "Dr": "Drive",
    "Pl": "Place",
    "Ln": "Lane",
    "Way": "Way",
    "Blvd": "Boulevard",
    "Ct": "Court",
    "Hwy": "Highway",
    "Pkwy": "Parkway",
}

# Long form -> abbreviation, the inverse of the map above.
STREET_ABBREVIATIONS = {long: short for short, long in STREET_WORDS.items()}


def _map_literal(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def _map_tokens(c: Column, mapping: dict[str, str]) -> Column:
    """Split on whitespace and replace each whole token found in ``mapping``.

    A token ending in ``,`` is looked up without its commas and keeps one
    trailing comma after the replacement. Tokens are re-joined by one space.
    """
    lookup = _map_literal(mapping)
    tokens = F.filter(F.split(c, r"\s+"), lambda t: t != "")

    def one(t: Column) -> Column:
        bare = F.regexp_replace(t, ",", "")
        mapped_bare = F.coalesce(F.try_element_at(lookup, bare), bare)
        mapped = F.coalesce(F.try_element_at(lookup, t), t)
        return F.when(t.endswith(","), F.concat(mapped_bare, F.lit(","))).otherwise(mapped)

    return F.array_join(F.transform(tokens, one), " ")


def expand_street_names(c: Column | str) -> Column:
    """Remove every lower-case `` street``, then expand abbreviations token by token."""
    c = F.col(c) if isinstance(c, str) else c
    return _map_tokens(F.replace(c, F.lit(" street"), F.lit("")), STREET_WORDS)


def abbreviate_street_names(c: Column | str) -> Column:
    """Replace long street words and compass points by their abbreviations."""
    c = F.col(c) if isinstance(c, str) else c
    return _map_tokens(c, STREET_ABBREVIATIONS)


def street_part(c: Column | str) -> Column:
    """Text before the first ``, `` (the whole value when there is none)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.substring_index(c, ", ", 1)


def house_number(c: Column | str) -> Column:
    """Text before the first space (the whole value when there is none)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.substring_index(c, " ", 1)
