"""Find benchmark questions in documents, also with other numbers, names and units.

Texts are compared as templates: numbers, names (runs of capitalised words) and
units become typed placeholders. Windows of template words are joined by hash,
and what stands in the placeholders must change in a consistent way. Windows of
the plain words in lower case are joined too, for copies whose capitals differ.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.tables import stored

#: Short units of measure that may follow a number, and words for units, which may have a plural s.
_SIGNS = ("km", "m", "cm", "mm", "kg", "g", "mg", "l", "ml", "feet", "inches")
_WORDS = ("mile", "metre", "meter", "kilometre", "kilometer", "foot", "inch", "yard", "gram", "kilogram", "pound", "ounce",
          "ton", "litre", "liter", "hour", "minute", "second", "day", "week", "month", "year", "percent", "dollar", "cent",
          "euro", "degree")
UNITS = (*_SIGNS, *_WORDS, *(f"{word}s" for word in _WORDS))
#: Words by which a question in a document may shift against the benchmark's, as some words are added or left out.
DRIFT = 16
#: Benchmark windows that are broadcast at most (about 50 bytes each); more are joined by shuffling.
MAX_BROADCAST = 500_000


def _joined(text: Column) -> Column:
    """The text with § inside decimal numbers and between the words of a name."""
    out = F.regexp_replace(F.translate(text, "§", " "), r"(?<=\d)[.,](?=\d)", "§")
    # Each run of letters is looked at once, however long it is.
    return F.regexp_replace(out, r"(?<!\p{L})([\p{L}&&\P{Lu}]*+\p{Lu}\p{L}*+)\s++(?=\p{Lu})", "$1§")


def _split(text: Column) -> Column:
    return F.filter(F.split(text, r"[^\p{L}\p{N}§]+"), lambda w: w != "")


def words(text: Column) -> Column:
    """The words of a text as they stand; a decimal number is one word, and so is a run of capitalised words."""
    return _split(_joined(text))


def template(text: Column) -> Column:
    """:func:`words` with 0 for numbers, U for units behind them, N for names."""
    # Possessive, as a regex that can step back overflows the stack on a run of thousands of names or numbers.
    out = F.regexp_replace(_joined(text), r"\d++(?:§\d++)*+", "0")
    out = F.regexp_replace(out, r"\p{Lu}\p{L}*+(?:§\p{Lu}\p{L}*+)*+", "N")
    return _split(F.regexp_replace(out, rf"0([^\p{{L}}\p{{N}}]*)(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", "0$1U"))


def plain_words(text: Column) -> Column:
    """Every word of a text by itself; a decimal number is one word."""
    return _split(F.regexp_replace(F.translate(text, "§", " "), r"(?<=\d)[.,](?=\d)", "§"))


def _windows(df: DataFrame, key: str, size: int) -> DataFrame:
    """(``key``, ``plain``, ``at``, ``window``) of every run of ``size`` template words and of ``size`` plain words."""
    # Hashes of runs twice as long come from two neighbours; the last runs reach past the end and go.
    def runs_of(hashed: DataFrame) -> DataFrame:
        runs, length = F.col("words"), 1
        while length < size:
            step = min(length, size - length)
            runs = F.zip_with(runs, F.slice(runs, step + 1, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.xxhash64(a, b))
            length += step
        whole = F.slice(runs, 1, F.greatest(F.size("words") - (size - 1), F.lit(0)))
        return hashed.select(key, "plain", F.posexplode(whole).alias("at", "window"))

    kinds = ((False, template(F.col("text"))), (True, plain_words(F.lower("text"))))
    templates, plain = (runs_of(df.select(key, F.lit(is_plain).alias("plain"), F.transform(
        found, lambda w: F.xxhash64(w)).alias("words"))) for is_plain, found in kinds)
    return templates.unionByName(plain)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 5, least_share: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item: (``doc_id``, ``item_id``, ``share``, ``same_values``).

    An item is in a document if at least ``least_share`` of its windows of
    ``size`` words are, in one passage: either of its plain words, whatever
    their case, or of its template words if each value in the item's
    placeholders stands for one value there throughout. ``same_values`` is false
    for a question with other numbers, names or units. Items of fewer than
    ``size`` words match nothing, nor do NULL texts; rows without doc_id or
    item_id take no part. Rows that share a doc_id are one document. Other
    columns are ignored.
    """
    docs = docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text")
    items = benchmark.filter(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", "text")
    asked = _windows(items, "item_id", size)
    totals = asked.groupBy("item_id", "plain").agg(F.count(F.lit(1)).alias("windows"))
    known = asked.join(totals, ["item_id", "plain"]).withColumnRenamed("at", "item_at")
    if known.count() <= MAX_BROADCAST:
        known = F.broadcast(known)
    # Windows of one passage lie at about the same distance from their places in the item. Passages
    # overlap by half, so one of them has all windows of a question; others with its template don't mix in.
    distance = F.col("at") - F.col("item_at")
    passages = F.array(F.floor(distance / DRIFT), F.floor(distance / DRIFT) + 1)
    passage = ["doc_id", "item_id", "plain", "windows", "passage"]
    hits = (_windows(docs, "doc_id", size).join(known, ["window", "plain"]).withColumn("passage", F.explode(passages))
            .groupBy(*passage, "item_at").agg(F.collect_set("at").alias("places")))
    found = (hits.groupBy(*passage).agg(F.sort_array(F.collect_list(F.struct("item_at", "places"))).alias("hits"))
             .filter(F.size("hits") >= F.lit(least_share) * F.col("windows")))
    found = stored(found, "shared-windows")
    copies = _same_words(found.filter("plain"), items, size)
    alike = _consistent(stored(_aligned(found.filter(~F.col("plain"))), "aligned-windows"), docs, items, size)
    return (copies.unionByName(alike).groupBy("doc_id", "item_id")
            .agg(F.max("share").alias("share"), F.max("same_values").alias("same_values")))


def _same_words(found: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """Pairs that share plain words; values are the same if shared windows hold all of the item's."""
    asked = items.select("item_id", plain_words(F.col("text")).alias("asked"))
    value = F.transform("asked", lambda w: w.rlike(r"^[\p{Lu}\d]") | w.isin(*UNITS))
    held = F.flatten(F.transform("hits", lambda h: F.sequence(h["item_at"], h["item_at"] + (size - 1))))
    at = F.filter(F.sequence(F.lit(0), F.size("asked") - 1), lambda i: F.get("value", i))
    return (found.join(asked.withColumn("value", value), "item_id")
            .select("doc_id", "item_id", (F.size("hits") / F.col("windows")).alias("share"),
                    (F.size(F.array_except(at, held)) == 0).alias("same_values")))


def _aligned(found: DataFrame) -> DataFrame:
    """One place for every window: the one closest to the most frequent distance in its passage.

    A window that an item repeats is found at each of its places.
    """
    distances = F.flatten(F.transform("hits", lambda h: F.transform(h["places"], lambda at: at - h["item_at"])))
    usual = F.array_max(F.transform(F.array_distinct("distances"), lambda d: F.struct(
        F.size(F.filter("distances", lambda other: other == d)).alias("n"), d.alias("distance"))))["distance"]
    hits = F.transform("hits", lambda h: F.struct(h["item_at"].alias("item_at"), F.array_min(F.transform(
        h["places"], lambda at: F.struct(F.abs(at - h["item_at"] - F.col("usual")).alias("off"), at.alias("at"))))["at"].alias("at")))
    return (found.withColumn("distances", distances).withColumn("usual", usual)
            .select("doc_id", "item_id", "windows", hits.alias("hits")).distinct())


def _consistent(found: DataFrame, docs: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """Keep the pairs whose placeholders hold values that correspond one to one."""
    item_words = items.select("item_id", template(F.col("text")).alias("kinds"), words(F.col("text")).alias("asked"))

    def beside(told: Column) -> Column:
        """Every word of every matched window with the word in its place in the document."""
        return F.flatten(F.transform("hits", lambda h: F.transform(
            F.sequence(F.lit(0), F.lit(size - 1)), lambda j: F.struct(
                F.get("kinds", h["item_at"] + j).alias("kind"), F.get("asked", h["item_at"] + j).alias("asked"),
                F.get(told, h["at"] + j).alias("told")))))

    # First by id alone, so that only the candidates' texts are shuffled.
    docs = docs.join(found.select("doc_id").distinct(), "doc_id", "left_semi")
    aligned = found.join(item_words, "item_id").join(docs, "doc_id")
    # An array of one element, so that a text is split once and not for every word.
    pairs = F.array_distinct(F.flatten(F.transform(F.array(words(F.col("text"))), beside)))
    slots = F.filter(pairs, lambda p: p["kind"].isin("0", "U", "N"))
    values = F.array_distinct(F.transform("slots", lambda p: F.struct(p["kind"], p["asked"])))
    return (aligned.withColumn("slots", slots)
            .filter(F.size("slots") == F.size(values))
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.size("hits") / F.col("windows")).alias("share"),
                 F.max(F.forall("slots", lambda p: p["asked"] == p["told"])).alias("same_values")))
