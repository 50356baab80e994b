"""Name keys used to match analyses, searches and catalog foods.

All rules are native Column expressions so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (Java's White_Space property via (?U)).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def unicode_trim(c: Column) -> Column:
    """Strip leading and trailing Unicode white space; inner spaces stay.

    Spark's ``trim`` only removes ASCII blanks, so ideographic spaces and tabs need a regex.
    """
    return F.regexp_replace(c, _EDGE_SPACE, "")


def name_key(c: Column) -> Column:
    """Lookup and search key: Unicode lower case, then trimmed of surrounding white space."""
    return unicode_trim(F.lower(c))


def catalog_match_key(food_name: Column) -> Column:
    """Catalog side key: lower-cased only, so a trailing blank in a food name stays part of it."""
    return F.lower(food_name)


def lowered_trimmed(c: Column) -> Column:
    """Normalised list element (tags, ingredients): lower case, trimmed."""
    return name_key(c)


# Rows whose join key is null are spread over this many hash buckets.
NULL_KEY_BUCKETS = 1024


def spread_null_key(df, col: str, spread_col: str) -> Column:
    """Left-side key for an outer join on ``col`` that keeps null keys apart.

    ``struct(is_null, value)``: a null key never equals a real one (``is_null`` differs), and
    rows with a null key get a bucket of ``spread_col`` as their value, so they spread over
    many partitions instead of all hashing to one."""
    dtype = df.schema[col].dataType
    bucket = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(NULL_KEY_BUCKETS)).cast(dtype)
    return F.struct(F.col(col).isNull().alias("is_null"), F.coalesce(F.col(col), bucket).alias("value"))


def present_key(col: str) -> Column:
    """Right-side key matching :func:`spread_null_key` for rows whose key is present."""
    return F.struct(F.lit(False).alias("is_null"), F.col(col).alias("value"))
