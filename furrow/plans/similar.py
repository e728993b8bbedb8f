"""Known addresses that are spelt almost like one that the gazetteer can't locate."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.plans.enrich import first_hits, retry_queue

#: Length of the pieces by which similar texts are found.
GRAM = 2
#: How many of the most frequent pieces are told apart by their frequency.
RANKED_PIECES = 2000


def _split(texts: DataFrame) -> DataFrame:
    """(``text``, ``number``, ``rest``) of every distinct text; the house number ends at the first space."""
    number = F.substring_index("text", " ", 1)
    return texts.distinct().select("text", number.alias("number"), F.substr("text", F.char_length(number) + 1).alias("rest"))


def _frequencies(split: DataFrame) -> dict[str, int]:
    """How often each of the most frequent pieces occurs."""
    starts = F.sequence(F.lit(1), F.char_length("rest") - (GRAM - 1))
    pieces = split.filter(F.char_length("rest") >= GRAM).select(
        F.explode(F.transform(starts, lambda i: F.substr("rest", i, F.lit(GRAM)))).alias("piece"))
    top = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("times")).orderBy(F.desc("times"), "piece").limit(RANKED_PIECES)
    return {row.piece: row.times for row in top.collect()}


def _marks(split: DataFrame, frequencies: dict[str, int], max_distance: int) -> DataFrame:
    """(``text``, ``number``, ``mark``): the rarest pieces of every text.

    An edit changes at most ``GRAM`` pieces. So texts within ``max_distance`` edits
    share one of their first ``GRAM * max_distance + 1`` pieces in any order that all
    texts follow, counting repeated pieces apart. Texts too short for that share the
    empty mark. Each text is marked by itself, so its pieces are never shuffled.
    """
    shortest = GRAM * (max_distance + 1) + max_distance

    @F.pandas_udf("array<string>")
    def rarest(rests: pd.Series) -> pd.Series:
        def marks(rest: str) -> list[str]:
            seen, found = Counter(), []
            for i in range(len(rest) - GRAM + 1):
                piece = rest[i:i + GRAM]
                seen[piece] += 1
                found.append((frequencies.get(piece, 0), piece, seen[piece]))
            found = [f"{time} {piece}" for _, piece, time in sorted(found)[:GRAM * max_distance + 1]]
            return found + [""] if len(rest) < shortest else found
        return rests.map(marks)

    return split.select("text", "number", F.explode(rarest("rest")).alias("mark"))


def similar_texts(asked: DataFrame, known: DataFrame, max_distance: int) -> DataFrame:
    """(``asked``, ``known``, ``distance``) of all pairs with one house number and at most ``max_distance`` edits.

    Both tables have a column ``text``. The house number ends at the first space.
    Texts that share marks are far more than similar ones, so the distance is
    taken before a pair found by several marks is reduced to one row. Marks are
    merged, as Spark judges their size by the texts and would broadcast them.
    """
    asked, known = _split(asked.dropna()), _split(known.dropna())
    frequencies = _frequencies(known)
    left = _marks(asked, frequencies, max_distance).withColumnRenamed("text", "asked")
    right = _marks(known, frequencies, max_distance).withColumnRenamed("text", "known")
    near = F.abs(F.char_length("asked") - F.char_length("known")) <= max_distance
    return (left.join(right.hint("merge"), ["number", "mark"]).filter(near)
            .select("asked", "known", F.levenshtein("asked", "known", max_distance).alias("distance"))
            .filter(F.col("distance") >= 0).distinct())


def fuzzy_matches(silver_addresses: DataFrame, gazetteer: DataFrame, max_distance: int = 5) -> DataFrame:
    """full_address, matched_query, distance, lat, lng and completed_address of every similar known address.

    An address that can't be located was asked for in two spellings; the
    distance is that to the closer one. Neither spelling matches itself.
    """
    missing = retry_queue(silver_addresses, gazetteer).select(
        "full_address", F.explode(F.array_distinct(F.array("first_query", "fallback_query"))).alias("asked"),
        F.array("first_query", "fallback_query").alias("tried"))
    answers = first_hits(gazetteer).select("query", "hit.lat", "hit.lng", "hit.completed_address").dropna()
    pairs = similar_texts(missing.select(F.col("asked").alias("text")), answers.select(F.col("query").alias("text")), max_distance)
    return (missing.join(pairs, "asked").filter(~F.array_contains("tried", F.col("known")))
            .groupBy("full_address", F.col("known").alias("query")).agg(F.min("distance").alias("distance"))
            .join(answers, "query")
            .select("full_address", F.col("query").alias("matched_query"), "distance", "lat", "lng", "completed_address"))
