"""Typed access to parsed JSON (Spark ``VARIANT``) values.

The analysis shape is requested from a model and never guaranteed, so every field is inspected
by its JSON type before it is typed. Variant is used only while parsing; tables store plain
Spark types.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

LOOSE = StructType([StructField("text", StringType()), StructField("num", DoubleType())])


def json_type(v: Column) -> Column:
    """Spark's name for the JSON type of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), ARRAY<...> or OBJECT<...>; SQL null when the value is absent."""
    return F.schema_of_variant(v)


def is_number_or_bool(t: Column) -> Column:
    """True for the JSON type names of numbers and booleans."""
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "BOOLEAN") | t.startswith(
        "DECIMAL"
    )


def field(v: Column, key: str) -> Column:
    """The variant under ``key`` of a JSON object; SQL null when the key is absent."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def string_or_null(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def loose(v: Column) -> Column:
    """``struct<text, num>`` of a JSON value; null struct when the value is absent."""
    t = json_type(v)
    return F.when(
        v.isNotNull(),
        F.struct(
            F.when(t == "STRING", F.try_variant_get(v, "$", "string")).alias("text"),
            F.when(is_number_or_bool(t), F.try_variant_get(v, "$", "double")).alias("num"),
        ),
    )


def string_list(v: Column) -> Column:
    """String elements of a JSON array in order; [] when absent, null or not an array."""
    arr = F.try_variant_get(v, "$", "array<variant>")
    strings = F.filter(arr, lambda x: F.schema_of_variant(x) == "STRING")
    return F.coalesce(
        F.transform(strings, lambda x: F.try_variant_get(x, "$", "string")),
        F.array().cast("array<string>"),
    )
