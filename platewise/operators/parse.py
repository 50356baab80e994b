"""Parse model replies into typed analysis records or a reject reason.

A reply should hold one JSON object with the analysis. Everything runs as native expressions:
the text between the first ``{`` and the last ``}`` is parsed with ``try_parse_json``, which is
strict JSON (double quotes only, no trailing comma, no NaN / Infinity, no repeated key). It
tolerates text after the first value, so the slice is wrapped in ``[...]`` and must yield
exactly one element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.json_values import json_type, loose, string_list, string_or_null

TEXT_FIELDS = ("name", "short_description", "cuisine", "how_its_made")
LIST_FIELDS = ("ingredients", "allergens", "dietary_tags", "health_benefits", "health_concerns")
NUTRIENTS = ("calories", "protein", "carbs", "fat")
ANALYSIS_FIELDS = (
    "name",
    "short_description",
    "cuisine",
    "ingredients",
    "nutrients",
    "allergens",
    "how_its_made",
    "health_score",
    "dietary_tags",
    "health_benefits",
    "health_concerns",
)
REJECT_REASONS = ("no_json", "invalid_json", "missing_name", "bad_name", "bad_nutrients")


def json_slice(raw: Column) -> Column:
    """Text from the first '{' to the last '}', or null when there is no such slice.

    The greedy regex runs only when a '}' follows the first '{' (found with linear byte
    searches), so it never backtracks over the text more than once."""
    first = F.instr(raw, "{")
    after_last_close = F.length(F.substring_index(raw, "}", -1))
    last = F.length(raw) - after_last_close
    return F.when((first > 0) & (last > first), F.regexp_extract(raw, r"(?s)\{.*\}", 0))


def _variant_struct(keys) -> str:
    return "struct<" + ",".join(f"{k}:variant" for k in keys) + ">"


def parse_replies(replies: DataFrame, raw_col: str = "raw_text") -> DataFrame:
    """Add the typed analysis fields and ``reject_reason`` to each reply row.

    All input columns are kept. Accepted rows get the 11 analysis fields; rejected rows get
    nulls in them. Nutrient amounts and the health score stay ``loose`` (text or number) because
    each report reads them by its own rule. The parsed object is cast once into a struct of
    per-key variants (absent keys become null), so each field is looked up once per row.
    """
    sliced = json_slice(F.col(raw_col))
    # The parser ignores what follows a closed value, so a mark behind the slice must be read too.
    mark = F.xxhash64(sliced)
    wrapped = F.try_parse_json(F.concat(F.lit("["), sliced, F.lit(","), mark, F.lit("]")))
    df = replies.withColumn("_wrapped", wrapped).withColumn("_sliced_ok", sliced.isNotNull())
    obj = F.try_variant_get(F.col("_wrapped"), "$[0]", "variant")
    single = obj.isNotNull() & F.coalesce(F.try_variant_get(F.col("_wrapped"), "$[1]", "bigint") == mark, F.lit(False))
    df = df.withColumn("_obj", F.when(single, obj))
    df = df.withColumn("_f", F.try_variant_get(F.col("_obj"), "$", _variant_struct(ANALYSIS_FIELDS)))
    df = df.withColumn("_n", F.try_variant_get(F.col("_f.nutrients"), "$", _variant_struct(NUTRIENTS)))

    name_v = F.col("_f.name")
    nutrients_v = F.col("_f.nutrients")
    reason = (
        F.when(~F.col("_sliced_ok"), F.lit("no_json"))
        .when(F.col("_obj").isNull(), F.lit("invalid_json"))
        .when(name_v.isNull(), F.lit("missing_name"))
        .when(~json_type(name_v).isin("STRING", "VOID"), F.lit("bad_name"))
        .when(nutrients_v.isNotNull() & F.col("_n").isNull(), F.lit("bad_nutrients"))
    )
    df = df.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()

    fields: dict[str, Column] = {}
    for key in TEXT_FIELDS:
        fields[key] = string_or_null(F.col(f"_f.{key}"))
    for key in LIST_FIELDS:
        fields[key] = string_list(F.col(f"_f.{key}"))
    fields["nutrients"] = F.when(
        nutrients_v.isNotNull(), F.struct(*[loose(F.col(f"_n.{k}")).alias(k) for k in NUTRIENTS])
    )
    fields["health_score"] = loose(F.col("_f.health_score"))
    typed = [F.when(ok, c).alias(k) for k, c in fields.items()]
    keep = [c for c in replies.columns]
    return df.select(*keep, *typed, "reject_reason")


def accepted(parsed: DataFrame) -> DataFrame:
    """Parsed replies without a reject reason."""
    return parsed.filter(F.col("reject_reason").isNull())
