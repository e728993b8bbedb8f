"""Daily temperatures per geohash cell without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.geohash import geohash


def daily_values(weather: DataFrame, precision: int = 4) -> DataFrame:
    """geohash, reading_date, avg_tmpr_f: the mean of a cell's readings on a day, repeated rows included.

    Rows without a cell, a valid date or a finite temperature are left out.
    """
    date = F.concat_ws("-", *[F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in ("year", "month", "day")]).try_cast("date")
    temperature = F.col("avg_tmpr_f")
    finite = F.abs(temperature) < float("inf")  # false for NaN, which is larger than any number
    return (weather.filter(finite).select(geohash("lat", "lng", precision).alias("geohash"), date.alias("reading_date"), temperature)
            .filter(F.col("geohash").isNotNull() & F.col("reading_date").isNotNull())
            .groupBy("geohash", "reading_date").agg(F.avg("avg_tmpr_f").alias("avg_tmpr_f")))


def complete_series(values: DataFrame, days_around: int = 10, area_precision: int = 2) -> DataFrame:
    """``values`` with a row for every cell and day from the first to the last day of any cell, and is_estimated.

    A missing value is estimated as what is usual for the cell plus how far
    its area (the cells that share the first ``area_precision`` characters) is from usual
    around that day. The second part is the mean over the area's values of the
    ``days_around`` days before and after, 0 if there are none.
    """
    area = F.substring("geohash", 1, area_precision).alias("area")
    day, value = F.col("reading_date"), F.col("avg_tmpr_f")
    usual = values.groupBy("geohash").agg(F.avg(value).alias("usual"))
    departures = (values.join(usual, "geohash").groupBy(area, day)
                  .agg(F.sum(value - F.col("usual")).alias("total"), F.count(F.lit(1)).alias("n")))
    near = F.explode(F.sequence(F.date_sub(day, days_around), F.date_add(day, days_around)))
    season = (departures.select("area", near.alias("reading_date"), "total", "n").groupBy("area", "reading_date")
              .agg((F.sum("total") / F.sum("n")).alias("departure")))
    # A cell seen only in winter is no cold cell: its level is what remains without the season.
    levels = (values.select("*", area).join(season, ["area", "reading_date"]).groupBy("geohash")
              .agg(F.avg(value - F.col("departure")).alias("level")))
    first, last = values.agg(F.min(day), F.max(day)).first()
    every_day = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    grid = levels.select("geohash", area, "level", every_day.alias("reading_date"))
    estimate = F.col("level") + F.coalesce("departure", F.lit(0.0))
    return (grid.join(values, ["geohash", "reading_date"], "left").join(season, ["area", "reading_date"], "left")
            .select("geohash", "reading_date", F.coalesce(value, estimate).alias("avg_tmpr_f"), value.isNull().alias("is_estimated")))
