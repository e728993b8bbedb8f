"""Address enrichment against a gazetteer (a table of geocoder answers).

Geocoding is a join: each distinct address builds its query text and looks
up the gazetteer's first hit. A miss, or a hit whose street is more than
``max_distance`` edits away, retries once with a fallback query. New
addresses are numbered with dense surrogate ids continuing from the current
maximum and appended to the enriched dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.streets import (abbreviate_street_names, expand_street_names,
                                      house_number, street_part)
from furrow.operators.ids import assign_positions
from furrow.operators.lists import one_row

ADDRESS_KEY = ["addressline", "country", "state", "city"]
ANSWER = ["lat", "lng", "postal_code", "county", "neighborhood", "completed_address"]
ENRICHED_COLUMNS = ["id", "addressline", "country", "state", "city", "full_address",
                    "completed_address", "lat", "lng", "postal_code", "county", "neighborhood"]


def first_hits(gazetteer: DataFrame) -> DataFrame:
    """One row per query: its rank-1 answer (stored copies collapse)."""
    return (gazetteer.filter(F.col("hit_rank") == 1)
            .groupBy("query")
            .agg(F.max(F.struct(*ANSWER)).alias("hit")))


def full_address(line, city, state, country):
    """``line, city, state, country``; NULL when any part is NULL."""
    return F.concat(line, F.lit(", "), city, F.lit(", "), state, F.lit(", "), country)


def geocode(addresses: DataFrame, gazetteer: DataFrame, max_distance: int = 10) -> DataFrame:
    """Geocode distinct (addressline, city, state, country) rows.

    Adds full_address, the answer columns and used_fallback. ``Us 101`` is
    spelt ``US Highway 101`` in queries. The first query is
    ``line, city, state, country``; the fallback is
    ``line, city city, state state, United States``.
    """
    hits = first_hits(gazetteer)
    line = F.replace(F.col("addressline"), F.lit("Us 101"), F.lit("US Highway 101"))
    base = addresses.select(
        *ADDRESS_KEY,
        full_address(F.col("addressline"), F.col("city"), F.col("state"), F.col("country"))
        .alias("full_address"),
        line.alias("__line"),
        full_address(line, F.col("city"), F.col("state"), F.col("country")).alias("__q1"),
        F.concat(line, F.lit(", "), F.col("city"), F.lit(" city, "), F.col("state"),
                 F.lit(" state, United States")).alias("__q2"))
    h1 = hits.select(F.col("query").alias("__q1"), F.col("hit").alias("__h1"))
    h2 = hits.select(F.col("query").alias("__q2"), F.col("hit").alias("__h2"))
    first = base.join(h1, "__q1", "left")
    distance = F.levenshtein(abbreviate_street_names(F.col("__line")),
                             abbreviate_street_names(street_part(F.col("__h1.completed_address"))))
    keep_first = F.col("__h1").isNotNull() & F.coalesce(distance <= max_distance, F.lit(True))
    first = first.withColumn("__keep", keep_first)
    second = first.join(h2, "__q2", "left")
    chosen = F.when(F.col("__keep"), F.col("__h1")).otherwise(F.col("__h2"))
    return second.select(*ADDRESS_KEY, "full_address",
                         *[chosen[c].alias(c) for c in ANSWER],
                         (~F.col("__keep")).alias("used_fallback"))


def geocode_fallback_report(silver_addresses: DataFrame, gazetteer: DataFrame,
                            max_distance: int = 10) -> DataFrame:
    """full_address, answer columns and used_fallback per distinct silver address."""
    distinct = silver_addresses.select(*ADDRESS_KEY).distinct()
    return geocode(distinct, gazetteer, max_distance).select(
        "full_address", "lat", "lng", "postal_code", "county", "neighborhood",
        "completed_address", "used_fallback")


def located_addresses(silver_addresses: DataFrame, enriched: DataFrame | None,
                      gazetteer: DataFrame, max_distance: int = 10) -> DataFrame:
    """Distinct silver addresses not yet in ``enriched``, geocoded, keeping only
    answers with lat, lng and a completed address (no ids yet)."""
    fresh = silver_addresses.select(*ADDRESS_KEY).distinct()
    if enriched is not None:
        seen = enriched.select(*ADDRESS_KEY)
        cond = None
        for k in ADDRESS_KEY:
            c = fresh[k].eqNullSafe(seen[k])
            cond = c if cond is None else cond & c
        fresh = fresh.join(seen, cond, "left_anti")
    return (geocode(fresh, gazetteer, max_distance)
            .filter(F.col("lat").isNotNull() & F.col("lng").isNotNull()
                    & F.col("completed_address").isNotNull())
            .drop("used_fallback"))


def new_enriched_rows(silver_addresses: DataFrame, enriched: DataFrame | None,
                      gazetteer: DataFrame, max_distance: int = 10) -> DataFrame:
    """Rows to append to the enriched dimension in this run.

    Distinct unseen addresses are geocoded; answers lacking lat, lng or a
    completed address are dropped and tried again next run. ids continue from
    the dimension's maximum (0 when empty) in ascending full_address order.
    """
    found = located_addresses(silver_addresses, enriched, gazetteer, max_distance)
    start = 0
    if enriched is not None:
        top = enriched.agg(F.max("id").alias("m")).first()
        start = int(top["m"]) if top and top["m"] is not None else 0
    numbered = assign_positions(found, [F.col("full_address"), *[F.col(k) for k in ADDRESS_KEY]],
                                name="id", start=start)
    return numbered.select(*ENRICHED_COLUMNS)


def enrich_addresses(silver_addresses: DataFrame, enriched: DataFrame | None,
                     gazetteer: DataFrame, max_distance: int = 10) -> DataFrame:
    """The enriched dimension after appending this run's new rows."""
    new = new_enriched_rows(silver_addresses, enriched, gazetteer, max_distance)
    return new if enriched is None else enriched.select(*ENRICHED_COLUMNS).unionByName(new)


def match_scores(enriched: DataFrame) -> DataFrame:
    """id, input_street, matched_street, street_distance, input_number, matched_number."""
    matched = street_part(F.col("completed_address"))
    return enriched.select(
        "id",
        expand_street_names("addressline").alias("input_street"),
        matched.alias("matched_street"),
        F.levenshtein(expand_street_names("addressline"), matched).alias("street_distance"),
        house_number("addressline").alias("input_number"),
        house_number(matched).alias("matched_number"))


def coverage(silver_addresses: DataFrame, enriched: DataFrame) -> DataFrame:
    """One row: enriched_rows, distinct_address_lines, missing_postal_codes, not_enriched."""
    e = enriched.agg(F.count(F.lit(1)).alias("enriched_rows"),
                     F.count_if(F.col("postal_code").isNull()).alias("missing_postal_codes"))
    lines = silver_addresses.agg(F.count_distinct("addressline").alias("distinct_address_lines"))
    keys = silver_addresses.select(*ADDRESS_KEY).distinct()
    missing = keys.join(enriched.select(*ADDRESS_KEY), ADDRESS_KEY, "left_anti").agg(
        F.count(F.lit(1)).alias("not_enriched"))
    return one_row(e, lines, missing).select(
        "enriched_rows", "distinct_address_lines", "missing_postal_codes", "not_enriched")


def retry_queue(silver_addresses: DataFrame, gazetteer: DataFrame,
                max_distance: int = 10) -> DataFrame:
    """Distinct silver addresses the gazetteer cannot locate yet: the rows the
    enrichment drops and retries on the next run.

    full_address, the two query texts tried, and reason: ``no_answer`` (no
    usable hit for either query), ``no_coordinates`` or ``no_completed_address``.
    """
    distinct = silver_addresses.select(*ADDRESS_KEY).distinct()
    line = F.replace(F.col("addressline"), F.lit("Us 101"), F.lit("US Highway 101"))
    answered = geocode(distinct, gazetteer, max_distance).withColumns({
        "first_query": full_address(line, F.col("city"), F.col("state"), F.col("country")),
        "fallback_query": F.concat(line, F.lit(", "), F.col("city"), F.lit(" city, "), F.col("state"),
                                   F.lit(" state, United States")),
    })
    reason = (F.when(F.col("lat").isNull() & F.col("lng").isNull()
                     & F.col("completed_address").isNull(), F.lit("no_answer"))
              .when(F.col("lat").isNull() | F.col("lng").isNull(), F.lit("no_coordinates"))
              .when(F.col("completed_address").isNull(), F.lit("no_completed_address")))
    return (answered.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("full_address", *ADDRESS_KEY, "first_query", "fallback_query", "used_fallback",
                    "reason"))
