"""Successive enrichment runs, one per creation year of the silver addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.ids import assign_positions
from furrow.plans.enrich import ADDRESS_KEY, ENRICHED_COLUMNS, enrich_addresses, located_addresses


def enrich_by_creation_year(silver_addresses: DataFrame, gazetteer: DataFrame,
                            max_distance: int = 10) -> DataFrame:
    """The dimension that yearly runs leave behind, computed in one pass.

    Run k sees every address created up to the k-th creation year (a last run
    with NULL years sees all), so an address first enters in the run of its
    earliest non-NULL creation year, or the last run if it has none. The
    gazetteer answers the same way in every run, so an address that cannot be
    located is never located later. Hence the final dimension is every
    locatable distinct address, numbered by (entry run, full_address): one
    geocoding join and one numbering instead of a loop of runs.
    """
    entry = (silver_addresses.groupBy(*ADDRESS_KEY)
             .agg(F.min(F.year("created_on")).alias("__run")))
    found = located_addresses(silver_addresses, None, gazetteer, max_distance).join(entry, ADDRESS_KEY)
    order = [F.col("__run").asc_nulls_last(), F.col("full_address"), *[F.col(k) for k in ADDRESS_KEY]]
    return assign_positions(found, order, name="id").select(*ENRICHED_COLUMNS)


def enrich_in_runs(silver_addresses: DataFrame, gazetteer: DataFrame,
                   max_distance: int = 10) -> DataFrame:
    """The same dimension grown run by run with the incremental enrichment
    (run k sees every address created up to the k-th year; a final run with
    NULL years sees all rows). This is the daily job's own path, one run per
    day; it serves here to check :func:`enrich_by_creation_year`.

    Only the distinct years travel to the driver. Each run's dimension is
    checkpointed, which cuts the lineage between runs.
    """
    years = [r["y"] for r in silver_addresses.select(F.year("created_on").alias("y"))
             .distinct().collect()]
    known = sorted(y for y in years if y is not None)
    runs: list[F.Column] = [F.year("created_on") <= y for y in known]
    if any(y is None for y in years):
        runs.append(F.lit(True))
    dimension = None
    for cond in runs:
        batch = silver_addresses.filter(cond)
        dimension = enrich_addresses(batch, dimension, gazetteer, max_distance).checkpoint()
    if dimension is None:
        return enrich_addresses(silver_addresses.limit(0), None, gazetteer, max_distance)
    return dimension
