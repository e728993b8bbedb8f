"""Drop lines that other documents already hold, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.tables import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    trimmed = F.trim(line, F.lit(_SPACE))
    plain = F.octet_length(trimmed) == F.char_length(trimmed)
    return F.when(plain, F.lower(trimmed)).otherwise(F.translate(trimmed, _UPPER, _LOWER))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2, counts: bool = True) -> DataFrame:
    """Keep each line only in the document with the smallest ``doc_id`` that holds it.

    A line is dropped if its key (:func:`line_key`) has at least ``min_chars``
    characters, occurs in at least ``min_docs`` documents, and a smaller
    doc_id holds it too. All columns of ``docs`` are kept, ``text`` with the
    remaining lines in their order. With ``counts``, ``n_lines`` and ``n_dropped``
    are added (columns of these names are replaced). A NULL text is one empty
    line and becomes an empty text. Rows sharing a doc_id are one document to
    this rule and all keep their lines; a row without doc_id keeps all its
    lines and takes part in no count.
    """
    text = F.xxhash64("text").alias("text_hash")  # tells rows apart that share a doc_id
    lines = (docs.filter(F.col("doc_id").isNotNull())
             .select("doc_id", text, F.posexplode(F.split("text", "\n")).alias("at", "line"))
             .filter(F.char_length("line") >= min_chars)
             .select("doc_id", "text_hash", "at", line_key(F.col("line")).alias("key"))
             .filter(F.char_length("key") >= min_chars)
             # Two chained hashes: 128 bits name a line.
             .select("doc_id", "text_hash", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    holders = F.count_distinct("doc_id") if min_docs > 2 else F.lit(min_docs)
    # Stored, so that the join can split a line that very many documents hold over several tasks.
    shared = stored(lines.groupBy("h1", "h2")
                    .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), holders.alias("holders"))
                    .filter((F.col("first") < F.col("last")) & (F.col("holders") >= min_docs))
                    .select("h1", "h2", "first"), "shared-lines")
    dropped = (lines.join(shared, ["h1", "h2"]).filter(F.col("doc_id") > F.col("first"))
               .groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("dropped_at")))
    # The row as one value, so that its columns can have any name.
    joined = docs.select("doc_id", text, F.struct(*docs.columns).alias("row")).join(dropped, ["doc_id", "text_hash"], "left")

    def remaining(split: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), "dropped_at")
        return F.array_join(F.transform(kept, lambda i: F.get(split, i)), "\n")

    whole = F.coalesce("row.text", F.lit(""))
    # An array of one element, so that a text is split once and not for every line.
    rest = F.transform(F.array(F.split(whole, "\n")), remaining)[0]
    columns = {c: F.col("row")[c] for c in docs.columns}
    columns["text"] = F.when(F.col("dropped_at").isNull(), whole).otherwise(rest)
    if counts:
        columns["n_lines"] = (F.char_length(whole) - F.char_length(F.replace(whole, F.lit("\n"))) + 1).cast("long")
        columns["n_dropped"] = F.when(F.col("dropped_at").isNull(), 0).otherwise(F.size("dropped_at")).cast("long")
    return joined.select(*[value.alias(name) for name, value in columns.items()])
