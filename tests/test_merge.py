"""Keyed merges: change-only upsert, overwrite upsert, insert-only, column upsert."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from furrow.operators.merge import (insert_missing, merge_counts, upsert_always, upsert_changed,
                                    upsert_columns, upsert_few)
from furrow.session import fresh_dir
from furrow.sources.files import write_replace

SCHEMA = "id bigint, a string, b int"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_changed_plain_inequality(spark):
    target = spark.createDataFrame([(1, "x", 1), (2, "y", None), (3, "z", 3), (None, "n", 0)], SCHEMA)
    source = spark.createDataFrame([(1, "x", 1), (2, "y", 5), (3, "q", 3), (4, "new", 4),
                                    (4, "new", 4), (None, "m", 9)], SCHEMA)
    out = upsert_changed(target, source, ["id"])
    # id 2: NULL -> 5 alone is not a change; id 3 changes; copies of id 4 count once;
    # NULL keys never match: both NULL-key rows stay.
    assert rows(out) == sorted([(1, "x", 1), (2, "y", None), (3, "q", 3), (4, "new", 4),
                                (None, "n", 0), (None, "m", 9)], key=repr)


def test_upsert_changed_null_safe_sees_null_changes(spark):
    target = spark.createDataFrame([(2, "y", None)], SCHEMA)
    source = spark.createDataFrame([(2, "y", 5)], SCHEMA)
    assert rows(upsert_changed(target, source, ["id"], null_safe=True)) == [(2, "y", 5)]


def test_upsert_changed_is_idempotent(spark):
    target = spark.createDataFrame([(1, "x", 1), (2, "y", 2)], SCHEMA)
    source = spark.createDataFrame([(2, "w", 2), (3, "z", 3)], SCHEMA)
    once = upsert_changed(target, source, ["id"])
    twice = upsert_changed(once, source, ["id"])
    assert rows(once) == rows(twice)


def test_upsert_changed_fails_on_two_source_rows_for_one_target(spark):
    target = spark.createDataFrame([(1, "x", 1)], SCHEMA)
    source = spark.createDataFrame([(1, "p", 1), (1, "q", 1)], SCHEMA)
    with pytest.raises(PySparkException):
        upsert_changed(target, source, ["id"]).collect()


def test_merge_counts(spark):
    target = spark.createDataFrame([(1, "x", 1), (2, "y", 2), (None, "n", 0)], SCHEMA)
    source = spark.createDataFrame([(2, "w", 2), (3, "z", 3), (None, "m", 1)], SCHEMA)
    merged = upsert_changed(target, source, ["id"], with_action=True)
    r = merge_counts(merged, source).first()
    assert (r.num_source_rows, r.num_inserted, r.num_updated, r.num_output_rows) == (3, 2, 1, 5)
    again = upsert_changed(merged.drop("__action"), source, ["id"], with_action=True)
    r2 = merge_counts(again, source).first()
    assert (r2.num_inserted, r2.num_updated) == (1, 0)  # only the NULL-key row is inserted again


def test_upsert_always_overwrites_every_match(spark):
    target = spark.createDataFrame([(1, "x", 1), (2, "y", None), (None, "t", 0)], SCHEMA)
    source = spark.createDataFrame([(2, "y", 5), (3, "z", 3), (None, "s", 1)], SCHEMA)
    assert rows(upsert_always(target, source, ["id"])) == sorted(
        [(1, "x", 1), (2, "y", 5), (3, "z", 3), (None, "t", 0), (None, "s", 1)], key=repr)
    assert rows(upsert_always(None, source, ["id"])) == rows(source)


def test_insert_missing_keeps_bags(spark):
    schema = "o bigint, i bigint, q bigint"
    target = spark.createDataFrame([(1, 1, 2), (1, 1, 2)], schema)
    source = spark.createDataFrame([(1, 1, 2), (1, 1, 3), (1, 1, 3), (2, None, 1)], schema)
    new = insert_missing(target, source, ["o", "i", "q"])
    # A corrected quantity adds lines; identical new lines all go in; NULL keys never match.
    assert rows(new) == sorted([(1, 1, 3), (1, 1, 3), (2, None, 1)], key=repr)
    assert rows(insert_missing(target.unionByName(new), source, ["o", "i", "q"])) == [(2, None, 1)]


def test_upsert_columns_updates_only_listed_columns(spark):
    target = spark.createDataFrame([(1, "keep", 1)], SCHEMA)
    source = spark.createDataFrame([(1, "other", 7), (2, "new", 2)], SCHEMA)
    out = upsert_columns(target, source, ["id"], ["b"])
    assert rows(out) == [(1, "keep", 7), (2, "new", 2)]


def test_merge_plan_shuffles_each_side_once(spark):
    target = spark.range(100).select(F.col("id"), F.lit("a").alias("a"), F.lit(1).alias("b"))
    source = spark.range(50, 150).select(F.col("id"), F.lit("b").alias("a"), F.lit(1).alias("b"))
    plan = upsert_changed(target, source, ["id"])._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def test_few_new_rows_leave_a_large_table_unshuffled(spark, capsys):
    root = fresh_dir(spark, "few")
    stored = write_replace(spark.range(1000).selectExpr("id", "string(id % 7) AS a", "1 AS b"), f"{root}/stored")
    new = write_replace(spark.createDataFrame([(5, "5", 1), (6, "q", 1), (2000, "n", 1), (None, "n", 1)], SCHEMA), f"{root}/new")
    assert rows(upsert_few(stored, new, ["id"])) == rows(upsert_changed(stored, new, ["id"]))
    missing = insert_missing(stored, new, ["id"])
    assert rows(missing) == [(2000, "n", 1), (None, "n", 1)]
    missing.explain()
    # The stored keys meet the new ones by broadcast, before any exchange.
    assert "LeftSemi, BuildRight" in capsys.readouterr().out
