"""Column expressions: text cleaning, capitalisation, shape rules, streets, geohash, weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from furrow.functions.geohash import geohash
from furrow.functions.streets import abbreviate_street_names, expand_street_names
from furrow.functions.text import (capitalize_first, clean_text, clean_title_case, line_ok,
                                   place_ok)


def one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text(spark):
    values = ["12  oak#st.", "Café", "d'Arcy\t3rd", "###", None, "  a  "]
    assert one(spark, values, clean_text) == ["12 oak st", "Caf", "d'Arcy 3rd", "", None, "a"]
    twice = one(spark, values, lambda c: clean_text(clean_text(c)))
    assert twice == one(spark, values, clean_text)


def test_clean_title_case(spark):
    assert one(spark, ["12  oak#st.", "NE", "d'ARCY 3RD st", None, "USA"], clean_title_case) == [
        "12 Oak St", "Ne", "D'arcy 3rd St", None, "Usa"]


def test_capitalize_first(spark):
    assert one(spark, [" Individual", "vip", "VIP ", None, "", "aFFILIATE"], capitalize_first) == [
        " individual", "Vip", "Vip ", "None", "", "Affiliate"]


def test_shape_rules(spark):
    # Words are one capital (or digit) then lower case, so 'NE' and "O'Neil" fail;
    # a digits-only line has the shape and is rejected by the separate digits rule.
    lines = ["1421 Alder Rd", "12b Oak St", "7 Us 101", "12 34", "1421 ne alder rd.", None,
             "12 D'arcy St", "12 Oak St ", "1421 NE Alder Rd", "12 O'Neil St"]
    assert one(spark, lines, line_ok) == [True, True, True, True, False, None, True, False,
                                          False, False]
    places = ["US", "Us", "Canada", "New York", "new york", None, "Saint  Paul"]
    assert one(spark, places, place_ok) == [False, True, True, True, False, None, False]


def test_street_names(spark):
    assert one(spark, ["1421 NE Alder Rd", "12 Main street St,", "9  W  Way", None],
               expand_street_names) == ["1421 Northeast Alder Road", "12 Main Street,",
                                        "9 West Way", None]
    assert one(spark, ["1421 Northeast Alder Road", "5 Main Street, Apt"],
               abbreviate_street_names) == ["1421 NE Alder Rd", "5 Main St, Apt"]


def test_geohash_examples_and_bounds(spark):
    pts = [(57.64911, 10.40744), (42.6, -5.6), (90.0, 180.0), (-90.0, -180.0), (None, 1.0),
           (float("nan"), 1.0), (95.0, 1.0), (1.0, -181.5), (1.0, -1.0)]
    df = spark.createDataFrame(pts, "lat double, lng double")
    got = [r[0] for r in df.select(geohash("lat", "lng")).collect()]
    assert got[:8] == ["u4pr", "ezs4", "zzzz", "0000", None, None, None, None]
    assert len(got[8]) == 4 and got[8].isalnum()


def test_geohash_is_prefix_of_longer_hashes(spark):
    df = spark.range(2000).select((F.rand(7) * 180 - 90).alias("lat"), (F.rand(8) * 360 - 180).alias("lng"))
    cols = [geohash("lat", "lng", p).alias(f"p{p}") for p in range(1, 10)]
    for r in df.select(*cols).collect():
        for p in range(1, 9):
            assert r[p].startswith(r[p - 1])
