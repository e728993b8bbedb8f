"""Delivery zones: neighbouring addresses in groups of limited size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.operators.ids import assign_positions


def delivery_zones(places: DataFrame, max_addresses: int = 50) -> DataFrame:
    """id, zone_id, zone_lat, zone_lng (the zone's mean position) for ``places`` (id, state, city, lat, lng).

    A city gets the fewest zones that can hold its addresses. It is cut into
    strips from west to east, and each strip into zones from south to north,
    all zones of a city holding the same number of addresses, give or take
    one. There are as many strips as make zones about square. Ranks come from
    sorts of the whole table, so no city has to fit in one task.
    """
    city = ["state", "city"]
    places = places.select("id", *[F.coalesce(c, F.lit("")).alias(c) for c in city], "lat", "lng")
    eastward = assign_positions(places, [F.col(c) for c in (*city, "lng", "id")])
    n, zones = F.count(F.lit(1)), F.ceil(F.count(F.lit(1)) / max_addresses)
    width, height = F.stddev_pop("lng") * F.cos(F.radians(F.avg("lat"))), F.stddev_pop("lat")
    strips = F.when(height > 0, F.round(F.sqrt(zones * width / height))).otherwise(zones)
    cities = eastward.groupBy(*city).agg(F.min("position").alias("start"), n.alias("n"), zones.alias("zones"),
                                         F.least(F.greatest(strips, F.lit(1)), zones).cast("long").alias("strips"))
    # The part of a city's row by its rank, when the city is cut into equal parts, one per zone.
    part = F.floor((F.col("position") - F.col("start")) * F.col("zones") / F.col("n"))
    strip = F.floor(((part + 1) * F.col("strips") - 1) / F.col("zones"))
    stripped = eastward.join(cities, city).withColumn("strip", strip).drop("position")
    northward = assign_positions(stripped, [F.col(c) for c in (*city, "strip", "lat", "id")])
    zone = Window.partitionBy("zone_id")  # at most max_addresses rows
    return (northward.select("id", (F.col("start") + part).alias("zone_id"), "lat", "lng")
            .select("id", "zone_id", F.avg("lat").over(zone).alias("zone_lat"), F.avg("lng").over(zone).alias("zone_lng")))
