"""Lookup tables: metropolitan principal cities and state capitals."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.sources.landing import files_under

# Decorations removed from principal-city names, longest first so that
# 'metropolitan' is removed whole before 'metro' could match inside it.
CITY_DECORATIONS = ["consolidated", "metropolitan", "government", "(balance)", "unified",
                    "County", "metro"]

# USPS two-letter codes of the 50 states and the District of Columbia.
STATE_CODES = {
    "Alabama": "AL", "Alaska": "AK", "Arizona": "AZ", "Arkansas": "AR", "California": "CA",
    "Colorado": "CO", "Connecticut": "CT", "Delaware": "DE", "District of Columbia": "DC",
    "Florida": "FL", "Georgia": "GA", "Hawaii": "HI", "Idaho": "ID", "Illinois": "IL",
    "Indiana": "IN", "Iowa": "IA", "Kansas": "KS", "Kentucky": "KY", "Louisiana": "LA",
    "Maine": "ME", "Maryland": "MD", "Massachusetts": "MA", "Michigan": "MI", "Minnesota": "MN",
    "Mississippi": "MS", "Missouri": "MO", "Montana": "MT", "Nebraska": "NE", "Nevada": "NV",
    "New Hampshire": "NH", "New Jersey": "NJ", "New Mexico": "NM", "New York": "NY",
    "North Carolina": "NC", "North Dakota": "ND", "Ohio": "OH", "Oklahoma": "OK", "Oregon": "OR",
    "Pennsylvania": "PA", "Rhode Island": "RI", "South Carolina": "SC", "South Dakota": "SD",
    "Tennessee": "TN", "Texas": "TX", "Utah": "UT", "Vermont": "VT", "Virginia": "VA",
    "Washington": "WA", "West Virginia": "WV", "Wisconsin": "WI", "Wyoming": "WY",
}

CAPITALS_FILE = "lookups/state_capital_cities.json"


def clean_city_name(c):
    """Remove the decorations (case-sensitive), trim, then 'Urban Honolulu' -> 'Honolulu'."""
    pattern = "|".join(d.replace("(", r"\(").replace(")", r"\)") for d in CITY_DECORATIONS)
    return F.replace(F.trim(F.regexp_replace(c, pattern, "")), F.lit("Urban Honolulu"),
                     F.lit("Honolulu"))


def metropolitan_cities(statistical_areas: DataFrame, state_geocodes: DataFrame) -> DataFrame:
    """city, state, metropolitan for principal cities of metropolitan areas.

    Rows whose state code has no state vanish; repeated (city, state) pairs
    are kept, as the source lists them.
    """
    areas = (statistical_areas
             .filter(F.col("statistical_category") == "Metropolitan Statistical Area")
             .select(clean_city_name(F.col("city")).alias("city"), "state_code", "metropolitan"))
    states = state_geocodes.filter(F.col("state_code") != 0).select("state_code", "state")
    return areas.join(states, "state_code").select("city", "state", "metropolitan")


def state_abbreviation(c) -> F.Column:
    """USPS code of an exact state name; NULL for anything else."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(STATE_CODES.items())])
    return F.try_element_at(lookup, c)


def state_capitals(landing: DataFrame, path: str = CAPITALS_FILE) -> DataFrame:
    """city, state, abbreviation: one row per element of the capitals JSON array."""
    doc = files_under(landing, path).filter(F.col("path") == path)
    rows = doc.select(F.inline(F.from_json("body", "array<struct<city:string,state:string>>")))
    return rows.select("city", "state", state_abbreviation(F.col("state")).alias("abbreviation"))
