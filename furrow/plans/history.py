"""Every version of a row with the time it was valid, and rows joined as they were at a moment."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.plans.silver import ts


def add_versions(history: DataFrame | None, rows: DataFrame, key: str, columns: Sequence[str],
                 since: dt.datetime) -> DataFrame:
    """``history`` after a load of ``rows``: ``key``, version, ``columns``, valid_from, valid_to, is_current.

    A row whose ``columns`` differ from its current version (NULL equals NULL)
    closes that version at ``since`` and adds the next one, valid from then on.
    First versions have no known start, the current one has no end. Keys that
    ``rows`` lacks stay as they are, so adding the same load again changes
    nothing. ``rows`` holds each key once.
    """
    begins, ends = (F.lit(None).cast("timestamp").alias(c) for c in ("valid_from", "valid_to"))

    def version(number, values, start, end):
        return F.struct(number.cast("int").alias("version"), *[values[c].alias(c) for c in columns],
                        start.alias("valid_from"), end.alias("valid_to"))

    loaded = rows.select(key, F.struct(*columns).alias("loaded"))
    if history is None:
        found = loaded.select(key, version(F.lit(1), F.col("loaded"), begins, ends).alias("v"))
    else:
        held = history.select(key, F.struct("version", *columns, "valid_from", "valid_to").alias("held"),
                              F.struct(*columns).alias("known"))
        both = held.join(loaded, key, "full_outer")
        changed = (F.col("held.valid_to").isNull() & F.col("loaded").isNotNull()
                   & ~F.col("known").eqNullSafe(F.col("loaded")))
        closed = version(F.col("held.version"), F.col("held"), F.col("held.valid_from"), ts(since))
        following = version(F.col("held.version") + 1, F.col("loaded"), ts(since), ends)
        versions = (F.when(F.col("held").isNull(), F.array(version(F.lit(1), F.col("loaded"), begins, ends)))
                    .when(changed, F.array(closed, following))
                    .otherwise(F.array(version(F.col("held.version"), F.col("held"), F.col("held.valid_from"),
                                               F.col("held.valid_to")))))
        found = both.select(key, F.explode(versions).alias("v"))
    return found.select(key, "v.*").withColumn("is_current", F.col("valid_to").isNull())


def join_valid(rows: DataFrame, history: DataFrame, key: str, at: str, columns: dict[str, str]) -> DataFrame:
    """``rows`` with ``columns`` (history's name: new name) of the version of ``key`` valid at the time ``at``.

    Without a version, or without a time, the new columns are NULL. A version
    holds from its start (included) to its end (excluded).
    """
    versions = history.select(F.col(key).alias("__key"), F.col("valid_from").alias("__from"), F.col("valid_to").alias("__to"),
                              *[F.col(c).alias(new) for c, new in columns.items()])
    valid = ((rows[key] == F.col("__key")) & rows[at].isNotNull()
             & (F.col("__from").isNull() | (F.col("__from") <= rows[at])) & (F.col("__to").isNull() | (rows[at] < F.col("__to"))))
    return rows.join(versions, valid, "left").drop("__key", "__from", "__to")


def orders_as_created(orders: DataFrame, customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Orders (``order_id``, ``created_on``, ``customer_id``, ``address_id``) with the customer and the address of that time."""
    out = join_valid(orders, customers, "customer_id", "created_on", {"type": "customer_type", "status": "customer_status"})
    return join_valid(out, addresses, "address_id", "created_on", {c: c for c in ("addressline", "city", "state", "country")})
