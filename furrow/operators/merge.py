"""Keyed merges that compute the next state of a table from its current rows.

Parquet tables have no transactional MERGE, so each merge is a join whose
result is written to a new location (never over the path being read). Every
merge shuffles target and source once on the key.
A NULL key never matches: such target rows stay and such source rows are
inserted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.operators.lists import one_row

_T = "__t"
_S = "__s"
_NEW = "__new"
_RANK = "__rank"


class DuplicateSourceKey(RuntimeError):
    """Two different source rows match the same target row."""


def _non_key(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in keys]


def _keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _changed(cols: Sequence[str], null_safe: bool) -> Column:
    """Some non-key column differs between target and source.

    Plain inequality treats NULL against anything as no difference; with
    ``null_safe`` a change to or from NULL counts.
    """
    if not cols:
        return F.lit(False)
    diff = None
    for c in cols:
        t, s = F.col(f"{_T}.{c}"), F.col(f"{_NEW}.{c}")
        d = ~t.eqNullSafe(s) if null_safe else (t != s)
        diff = d if diff is None else (diff | d)
    return F.coalesce(diff, F.lit(False))


def _numbered_source(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct source rows with a non-NULL key: the keys, ``__new`` and ``__rank``.

    ``__rank`` is above 1 for all but the first of different rows under one
    key. The rows are sorted by key as the join needs them, so finding
    copies takes no further shuffle and no memory per key.
    """
    values = _non_key(source, keys)
    of_key = Window.partitionBy(*keys).orderBy(*(values or keys))
    return (source.filter(_keys_present(keys))
            .select("*", F.rank().over(of_key).alias(_RANK), F.row_number().over(of_key).alias("__row"))
            .filter(F.col("__row") == F.col(_RANK))
            .select(*keys, F.struct(*values).alias(_NEW), _RANK))


def _merge_frame(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join of target rows and distinct source rows on the key.

    Result columns: the keys, ``__t`` (target struct or NULL), ``__new``
    (source struct or NULL) and ``__rank``. Different source rows that
    match a target row fail the job.
    """
    values = _non_key(target, keys)
    t = target.filter(_keys_present(keys)).select(*keys, F.struct(*values).alias(_T))
    joined = t.join(_numbered_source(source.select(*target.columns), keys), list(keys), "full_outer")
    # The check is NULL unless the job fails; filtering on it keeps the raise_error in the plan.
    check = F.when(F.col(_T).isNotNull() & (F.col(_RANK) > 1),
                   F.raise_error(F.lit("merge: two source rows match one target row")))
    return joined.filter(check.isNull())


def _first_copy(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The source with exact copies of keyed rows removed. Rows with a NULL key
    never match anything, so each is kept as its own row. The NULL-key branch
    is a second scan whose contradicting-looking filter (key IS NULL) Parquet
    answers from row-group statistics; a filter on the key still reaches both
    scans, which a per-row tag in one distinct would prevent."""
    keyed = source.filter(_keys_present(keys)).distinct()
    return keyed.unionByName(_null_key_rows(source, keys))


def _null_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.filter(~_keys_present(keys))


def upsert_changed(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                   null_safe: bool = False, with_action: bool = False,
                   compare: Sequence[str] | None = None) -> DataFrame:
    """Change-only upsert.

    Keys only in the source are inserted; keys only in the target stay; a
    matched row takes the source row only when some non-key column compares
    unequal (plain ``!=`` unless ``null_safe``), otherwise the target row is
    kept. Exact copies in the source count once; two different source rows
    for one matched key fail the job. With ``target=None`` the result is the
    source with exact copies removed. ``compare`` names the non-key columns that
    make a change (by default all), so a row can carry the time it last changed.

    With ``with_action`` an ``__action`` column tells what happened to each
    output row: ``insert``, ``update``, ``keep`` (matched, unchanged) or
    ``target`` (not in the source).
    """
    keys = list(keys)
    cols = source.columns
    if target is None:
        res = _first_copy(source, keys)
        return res.withColumn("__action", F.lit("insert")) if with_action else res
    target = target.select(*cols)
    values = _non_key(target, keys)
    joined = _merge_frame(target, source, keys)
    changed = _changed(values if compare is None else compare, null_safe)
    action = (F.when(F.col(_T).isNull(), F.lit("insert"))
              .when(F.col(_NEW).isNull(), F.lit("target"))
              .when(changed, F.lit("update"))
              .otherwise(F.lit("keep")))
    take_new = action.isin("insert", "update")
    out = joined.select(
        *keys,
        *[F.when(take_new, F.col(f"{_NEW}.{c}")).otherwise(F.col(f"{_T}.{c}")).alias(c)
          for c in values],
        action.alias("__action"))
    null_rows = (_null_key_rows(target, keys).withColumn("__action", F.lit("target"))
                 .unionByName(_null_key_rows(source.select(*cols), keys)
                              .withColumn("__action", F.lit("insert"))))
    res = out.select(*cols, "__action").unionByName(null_rows)
    return res if with_action else res.drop("__action")


def upsert_few(target: DataFrame, source: DataFrame, keys: Sequence[str],
               compare: Sequence[str] | None = None) -> DataFrame:
    """:func:`upsert_changed` for a stored ``source`` that is small beside ``target``.

    Only target rows with a key of the source are merged. The others are kept
    without a shuffle if the source's keys are small enough to broadcast.
    """
    wanted = source.select(*keys)
    touched, others = (target.join(wanted, list(keys), how) for how in ("left_semi", "left_anti"))
    return upsert_changed(touched, source, keys, compare=compare).unionByName(others)


def dedupe_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key of a snapshot whose rows sharing a key are copies (a
    primary key that is never NULL).

    Equal to a first merge into an empty table for such data, in one shuffle
    whose hash partitioning by the key later joins on the key reuse.
    """
    return df.dropDuplicates(list(keys))


def upsert_always(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite-or-insert merge: first run copies the source; later runs keep
    target rows whose key is not in the source and add every source row.

    A NULL key never matches: such a target row stays and such a source row is added.
    """
    keys = list(keys)
    if target is None:
        return source
    target = target.select(*source.columns)
    kept = target.join(source.filter(_keys_present(keys)).select(*keys).distinct(), keys, "left_anti")
    return kept.select(*source.columns).unionByName(source)


def insert_missing(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-only merge: every target row stays (a bag), and every source row
    whose key matches no target row is added with its own multiplicity.

    Returns only the rows to append. A NULL in any key column never matches.
    Of the target only keys that the source has are kept, so a source small
    enough to broadcast leaves the target unshuffled.
    """
    keys = list(keys)
    if target is None:
        return source
    seen = target.select(*keys).join(source.select(*keys), keys, "left_semi").distinct()
    return source.join(seen, keys, "left_anti").select(*source.columns)


def upsert_columns(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                   update: Sequence[str]) -> DataFrame:
    """Upsert where a matched row takes only the ``update`` columns from the
    source and keeps its other columns; unmatched source rows are inserted whole.

    Exact copies in the source count once; different rows for one matched key
    fail the job.
    """
    keys = list(keys)
    cols = source.columns
    if target is None:
        return upsert_changed(None, source, keys)
    target = target.select(*cols)
    values = _non_key(target, keys)
    joined = _merge_frame(target, source, keys)
    out = joined.select(
        *keys,
        *[(F.when(F.col(_NEW).isNull(), F.col(f"{_T}.{c}")).otherwise(F.col(f"{_NEW}.{c}"))
           if (c in update) else
           F.when(F.col(_T).isNull(), F.col(f"{_NEW}.{c}")).otherwise(F.col(f"{_T}.{c}"))).alias(c)
          for c in values]).select(*cols)
    null_rows = _null_key_rows(target, keys).unionByName(_null_key_rows(source.select(*cols), keys))
    return out.unionByName(null_rows)


def merge_counts(merged_with_action: DataFrame, source: DataFrame) -> DataFrame:
    """Counts of one change-only load, computed from the data in one pass.

    ``merged_with_action`` is the result of ``upsert_changed(..., with_action=True)``.
    Returns one row: num_source_rows, num_inserted, num_updated, num_output_rows.
    """
    counts = merged_with_action.agg(
        F.count_if(F.col("__action") == "insert").alias("num_inserted"),
        F.count_if(F.col("__action") == "update").alias("num_updated"),
        F.count(F.lit(1)).alias("num_output_rows"))
    src = source.agg(F.count(F.lit(1)).alias("num_source_rows"))
    return one_row(src, counts).select(
        "num_source_rows", "num_inserted", "num_updated", "num_output_rows")
