"""Mixed-shape product JSON documents to one typed table.

Each line is parsed once into a VARIANT; fields whose type varies between
documents (string or array, number or text, number or object) are read
with typed, failure-tolerant variant extraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.sources.landing import file_lines


def _get(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def _string_or_array(v: Column, path: str) -> Column:
    """A string becomes a one-element array; an array of strings stays; absent is NULL."""
    as_array = _get(v, path, "array<string>")
    as_string = _get(v, path, "string")
    return F.when(as_array.isNotNull(), as_array).when(as_string.isNotNull(), F.array(as_string))


def normalize_documents(landing: DataFrame, prefix: str = "docs/") -> DataFrame:
    """One row per non-blank line under ``prefix``; a line that is not JSON fails the job."""
    docs = (file_lines(landing, prefix).filter(F.trim("line") != "")
            .select(F.parse_json("line").alias("v")))
    v = F.col("v")
    limits = _get(v, "$.limits", "map<string,variant>")

    def limit_entry(_k: Column, x: Column) -> Column:
        n_text = F.try_variant_get(x, "$.n", "string")
        unlimited = F.coalesce(n_text == "unlimited", F.lit(False))
        return F.struct(
            F.try_variant_get(x, "$.units", "string").alias("units"),
            F.when(~unlimited, F.try_variant_get(x, "$.n", "bigint")).alias("n"),
            unlimited.alias("unlimited"),
            F.try_variant_get(x, "$.over_rate", "double").alias("over_rate"))

    tariffs = _get(v, "$.additional_tarriffs", "array<variant>")

    def tariff(x: Column) -> Column:
        return F.struct(
            F.try_variant_get(x, "$.kind", "string").alias("kind"),
            F.try_variant_get(x, "$.amount", "double").alias("amount"),
            F.try_variant_get(x, "$.amount.percent_of_service", "double").alias("percent_of_service"))

    return docs.select(
        F.coalesce(_get(v, "$._id['$oid']", "string"), _get(v, "$._id", "string")).alias("id"),
        _get(v, "$.name", "string").alias("name"),
        _string_or_array(v, "$.type").alias("types"),
        _string_or_array(v, "$.for").alias("for_ids"),
        _get(v, "$.brand", "string").alias("brand"),
        _get(v, "$.color", "string").alias("color"),
        _get(v, "$.price", "double").alias("price"),
        _get(v, "$.monthly_price", "double").alias("monthly_price"),
        _get(v, "$.warranty_years", "bigint").alias("warranty_years"),
        _get(v, "$.term_years", "bigint").alias("term_years"),
        _get(v, "$.cancel_penalty", "bigint").alias("cancel_penalty"),
        _get(v, "$.available", "boolean").alias("available"),
        _get(v, "$.sales_tax", "boolean").alias("sales_tax"),
        F.transform_values(limits, limit_entry).alias("limits"),
        F.transform(tariffs, tariff).alias("tariffs"))
