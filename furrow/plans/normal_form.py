"""Addresses in normal form: every country, state, city and address line stored once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.ids import assign_positions

#: Level (its id is ``<level>_id``): the column that names it. Every level lies within the one before.
LEVELS = {"country": "country", "state": "state", "city": "city", "line": "addressline"}


def split_addresses(addresses: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> dict[str, DataFrame]:
    """The tables of all :data:`LEVELS`, and ``address``, which links every address to its line.

    A level's table has its id, its text, and the id of the level above. Texts are
    compared exactly. Silver addresses have no NULL texts; a row with one is left
    out. ``store`` writes a table under a name and returns it read back.
    """
    rows, above, tables = addresses.dropna(subset=list(LEVELS.values())), [], {}
    for level, column in LEVELS.items():
        key = [*above, column]
        entries = rows.select(*key).distinct()
        tables[level] = store(assign_positions(entries, [F.col(c) for c in key], f"{level}_id"), level)
        # The id takes the place of the text and of the ids above it.
        rows = rows.join(tables[level], key).drop(*key)
        above = [f"{level}_id"]
    tables["address"] = store(rows, "address")
    return tables


def joined_addresses(tables: dict[str, DataFrame]) -> DataFrame:
    """The addresses put together again from their tables, with the ids of all levels."""
    out = tables["address"]
    for level in reversed(LEVELS):
        out = out.join(tables[level], f"{level}_id")
    return out.select("id", "created_on", *reversed(LEVELS.values()), *[f"{level}_id" for level in reversed(LEVELS)])
