"""Versioned cells: a long table (row_key, family, qualifier, version, value).

Cell writes arrive as tab-separated lines; a repeated put of a cell is a
newer version and is kept. Gets, scans and counts are queries over the
long table. Comparisons are on text in binary order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.sources.landing import file_lines

CELL = ["row_key", "family", "qualifier"]
CELL_COLUMNS = CELL + ["version", "value"]


def load_cells(landing: DataFrame, prefix: str = "cells/") -> DataFrame:
    """One row per non-empty put line: row_key, family, qualifier, version, value."""
    parts = F.split(F.col("line"), "\t", 4)
    column = F.get(parts, 1)
    lines = file_lines(landing, prefix)
    return lines.select(
        F.get(parts, 0).alias("row_key"),
        F.substring_index(column, ":", 1).alias("family"),
        F.when(F.instr(column, ":") > 0, column.substr(F.instr(column, ":") + 1, F.length(column)))
         .otherwise(F.lit("")).alias("qualifier"),
        F.get(parts, 2).try_cast("bigint").alias("version"),
        F.get(parts, 3).alias("value"))


def put_cells(cells: DataFrame | None, rows: DataFrame, key: str, families: dict[str, Sequence[str]],
              version: Column | int) -> DataFrame:
    """Write every listed attribute of ``rows`` as a cell at ``version``.

    ``families`` maps a family to the columns it holds. Returns the cell table
    with the new cells appended (older versions stay).
    """
    version_col = F.lit(version) if isinstance(version, int) else version
    puts = F.array(*[F.struct(F.lit(family).alias("family"), F.lit(c).alias("qualifier"),
                              F.col(c).cast("string").alias("value"))
                     for family, cols in families.items() for c in cols])
    out = (rows.select(F.col(key).cast("string").alias("row_key"),
                       version_col.cast("bigint").alias("version"), F.explode(puts).alias("put"))
           .select("row_key", "put.family", "put.qualifier", "version", "put.value")
           .filter(F.col("value").isNotNull()))
    return out if cells is None else cells.select(*CELL_COLUMNS).unionByName(out)


def versions(cells: DataFrame, family: str | None = None, qualifier: str | None = None,
             n: int = 1, row_keys: Sequence[str] | None = None) -> DataFrame:
    """Rows holding each cell's ``n`` highest distinct versions (ties all kept),
    narrowed to a family, a column and/or row keys. The rank filter lets
    Spark cut each cell to its top versions before the final ranking."""
    df = cells
    if family is not None:
        df = df.filter(F.col("family") == family)
    if qualifier is not None:
        df = df.filter(F.col("qualifier") == qualifier)
    if row_keys is not None:
        df = df.filter(F.col("row_key").isin(*row_keys))
    w = Window.partitionBy(*CELL).orderBy(F.col("version").desc())
    return (df.withColumn("__r", F.dense_rank().over(w)).filter(F.col("__r") <= n)
            .select(*CELL_COLUMNS))


def snapshot(cells: DataFrame) -> DataFrame:
    """Latest value of every cell: highest version, then greatest value."""
    return (cells.groupBy(*CELL)
            .agg(F.max(F.struct("version", "value")).alias("__v"))
            .select(*CELL, "__v.version", "__v.value"))


_OPS = {
    "=": lambda c, v: c == v, "==": lambda c, v: c == v, "!=": lambda c, v: c != v,
    "<": lambda c, v: c < v, "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v, ">=": lambda c, v: c >= v,
}


def where(snap: DataFrame, family: str, qualifier: str, op: str, value: str) -> DataFrame:
    """All latest cells of rows whose latest ``family:qualifier`` passes
    ``value op`` as text; rows lacking that column pass."""
    test = _OPS[op](F.col("value"), F.lit(value))
    failing = (snap.filter((F.col("family") == family) & (F.col("qualifier") == qualifier))
               .filter(~F.coalesce(test, F.lit(False)))
               .select("row_key").distinct())
    return snap.join(failing, "row_key", "left_anti").select(*CELL_COLUMNS)


def with_qualifier_prefix(df: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Rows whose qualifier (not family) starts with one of ``prefixes``."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col("qualifier").startswith(p)
    return df.filter(cond)


def count_rows_with_value(snap: DataFrame, value: str) -> DataFrame:
    """row_count: distinct row keys holding a latest cell equal to ``value``."""
    return snap.filter(F.col("value") == value).agg(
        F.count_distinct("row_key").alias("row_count"))
