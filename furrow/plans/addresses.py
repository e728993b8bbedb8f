"""Address validation, dead-letter queue (DLQ) and repair.

A cycle validates bronze addresses, merges the valid ones into silver,
queues the rejects, repairs queued rows (clean text, title case, ``Us`` ->
``US``), merges the repaired rows that now pass into silver, removes them from
the queue and marks the rest processed. Bronze is never repaired in place, so
repaired rows re-enter and leave the queue on every run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.text import address_ok, clean_title_case, place_ok
from furrow.operators.merge import dedupe_copies, upsert_changed
from furrow.plans.silver import AS_OF, ts

ADDRESS_COLUMNS = ["created_on", "city", "state", "country", "id", "addressline"]
TEXT_COLUMNS = ["city", "state", "country", "addressline"]
DLQ_COLUMNS = ADDRESS_COLUMNS + ["is_processed", "dlq_timestamp"]


def rename_addresses(bronze: DataFrame) -> DataFrame:
    return bronze.select(F.col("createdOn").alias("created_on"), "city", "state", "country",
                         "id", "addressline")


def first_check(df: DataFrame) -> DataFrame:
    """Add ``ok``: line shape, not digits only, and city, state and country
    are place names (so ``US`` fails while ``Us`` and ``Canada`` pass)."""
    return df.withColumn("ok", address_ok(F.col("addressline"), F.col("city"), F.col("state"),
                                          place_ok("country")))


def pattern_flags(bronze: DataFrame) -> DataFrame:
    """Per raw address: id, line_ok, city_ok, state_ok, country_ok (NULL in, NULL out)."""
    from furrow.functions.text import line_ok
    return bronze.select("id", line_ok("addressline").alias("line_ok"),
                         place_ok("city").alias("city_ok"), place_ok("state").alias("state_ok"),
                         place_ok("country").alias("country_ok"))


def clean_address_text(bronze: DataFrame) -> DataFrame:
    """Per raw address: id and the four text columns cleaned (case kept)."""
    from furrow.functions.text import clean_text
    return bronze.select("id", *[clean_text(c).alias(c)
                                 for c in ["addressline", "city", "state", "country"]])


def repaired_columns() -> tuple[dict[str, F.Column], F.Column]:
    """Expressions of the repaired text columns and of the repaired test.

    Each text column is cleaned and title-cased, ``Us`` becomes ``US``, and the
    test is the address test with the country rule ``= 'US'``.
    """
    country = clean_title_case("country")
    cols = {
        "city": clean_title_case("city"),
        "state": clean_title_case("state"),
        "country": F.when(country == "Us", F.lit("US")).otherwise(country),
        "addressline": clean_title_case("addressline"),
    }
    ok = address_ok(cols["addressline"], cols["city"], cols["state"], cols["country"] == "US")
    return cols, ok


def repair(queued: DataFrame) -> DataFrame:
    """Queued rows with repaired text and ``is_valid`` = the repaired test."""
    cols, ok = repaired_columns()
    return queued.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in ADDRESS_COLUMNS],
                         ok.alias("is_valid"))


def dlq_enqueue(dlq: DataFrame | None, rejects: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Upsert rejects into the queue on id: a new or changed reject gets
    ``is_processed = false`` and ``dlq_timestamp = as_of``; an unchanged one
    keeps both (plain inequality, as in the change-only upsert)."""
    fresh = (rejects.select(*ADDRESS_COLUMNS)
             .withColumn("is_processed", F.lit(False)).withColumn("dlq_timestamp", ts(as_of)))
    return upsert_changed(dlq, fresh, ["id"], compare=["created_on", *TEXT_COLUMNS])


def check_and_repair(bronze: DataFrame, dlq: DataFrame | None, as_of: dt.datetime = AS_OF,
                     materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """The rows that one cycle brings to silver (valid and repaired ones) and the new queue.

    Repaired rows leave the queue, every other row in it is marked processed.
    The queue is joined once. Both results come from that join, so
    ``materialize`` checkpoints it.
    """
    checked = first_check(rename_addresses(bronze))
    queue = dlq_enqueue(dlq, checked.filter(~F.col("ok")), as_of)
    fixed, fixed_ok = repaired_columns()
    queue = queue.withColumn("fixed", ~F.col("is_processed") & F.coalesce(fixed_ok, F.lit(False)))
    if materialize:
        queue = queue.checkpoint()
    repaired = queue.filter("fixed").select(*[fixed[c].alias(c) if c in fixed else F.col(c)
                                              for c in ADDRESS_COLUMNS])
    left = (queue.filter(~F.col("fixed") | F.col("id").isNull())
            .withColumn("is_processed", F.lit(True)).select(*DLQ_COLUMNS))
    return checked.filter("ok").select(*ADDRESS_COLUMNS).unionByName(repaired), left


def first_cycle(bronze: DataFrame, as_of: dt.datetime = AS_OF,
                unique_ids: bool = False) -> tuple[DataFrame, DataFrame]:
    """The cycle on empty silver and queue tables, in one pass over bronze.

    Each row is checked, repaired and checked again in one projection: rows
    that pass first are stored as they are, rows that pass after repair are
    stored repaired, the rest stay queued (unrepaired, processed). Rows
    sharing an id are copies, so one de-duplication by id replaces the merges
    of the general cycle; with ``unique_ids`` (each id once in the snapshot)
    even that shuffle is skipped.
    """
    checked = first_check(rename_addresses(bronze))
    fixed, fixed_ok = repaired_columns()
    both = checked.select(*ADDRESS_COLUMNS, "ok",
                          *[fixed[c].alias(f"__r_{c}") for c in TEXT_COLUMNS],
                          fixed_ok.alias("__r_ok"))
    stored = (both.filter(F.col("ok") | F.col("__r_ok"))
              .select(*[F.when(F.col("ok"), F.col(c)).otherwise(F.col(f"__r_{c}")).alias(c)
                        if c in TEXT_COLUMNS else F.col(c) for c in ADDRESS_COLUMNS]))
    queued = (both.filter(~F.col("ok") & ~F.col("__r_ok")).select(*ADDRESS_COLUMNS)
              .withColumn("is_processed", F.lit(True)).withColumn("dlq_timestamp", ts(as_of)))
    if unique_ids:
        return stored, queued
    return dedupe_copies(stored, ["id"]), dedupe_copies(queued, ["id"])


def address_dlq_cycle(bronze: DataFrame, silver: DataFrame | None, dlq: DataFrame | None,
                      as_of: dt.datetime = AS_OF, shortcut: bool = True,
                      materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """One validation and repair cycle; returns (new silver addresses, new queue).

    ``silver`` and ``dlq`` may be None for a first run on empty tables, which
    takes :func:`first_cycle` unless ``shortcut`` is False. With
    ``materialize`` the checked queue is checkpointed once, so writing both
    outputs does not merge it twice.
    """
    if silver is None and dlq is None and shortcut:
        return first_cycle(bronze, as_of)
    incoming, queue = check_and_repair(bronze, dlq, as_of, materialize)
    return upsert_changed(silver, incoming, ["id"]), queue


def first_rejects_repaired(bronze: DataFrame) -> DataFrame:
    """The repair step alone over the rejects of a first validation."""
    checked = first_check(rename_addresses(bronze))
    return repair(checked.filter(~F.col("ok")).drop("ok"))
