"""Text forms of numbers as the app shows or stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _plain_decimal(c: Column, scale: int) -> Column:
    """Plain (non-scientific) decimal text of a double without trailing zeros.

    Casting a double to a decimal goes through its shortest decimal digits, so the text keeps
    exactly the digits of the double; trailing zeros and a bare trailing dot are removed.
    """
    s = c.try_cast(f"decimal(38,{scale})").cast("string")
    return F.regexp_replace(F.regexp_replace(s, "0+$", ""), r"\.$", "")


def shortest_number_text(c: Column) -> Column:
    """Shortest decimal text of a number: 450, 12.5, and 12.0 shows as 12."""
    whole = F.when(
        (F.abs(c) < 1e15) & (c == F.floor(c)), c.try_cast("bigint").cast("string")
    )
    return F.coalesce(whole, _plain_decimal(c, 15), c.cast("string"))


def python_float_text(c: Column) -> Column:
    """The text Python gives a float: shortest round-trip digits with at least one fractional
    digit ("12.0", "0.5"), and scientific notation ("1e-05", "1e+16") outside [1e-4, 1e16)."""
    plain = _plain_decimal(c, 22)
    plain = F.when(plain.contains("."), plain).otherwise(F.concat(plain, F.lit(".0")))
    java = c.cast("string")  # e.g. 1.0E-5 or 1.2345E20
    mantissa = F.regexp_replace(F.regexp_extract(java, r"^(-?[\d.]+)E", 1), r"\.0$", "")
    exponent = F.regexp_extract(java, r"E(-?\d+)$", 1).cast("int")
    scientific = F.concat(
        mantissa,
        F.lit("e"),
        F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exponent).cast("string"), 2, "0"),
    )
    return (
        F.when(c == 0, F.when(java.startswith("-"), F.lit("-0.0")).otherwise(F.lit("0.0")))
        .when((F.abs(c) >= 1e-4) & (F.abs(c) < 1e16), plain)
        .when(java.contains("E"), scientific)
        .otherwise(java)
    )


def truncated_text(c: Column) -> Column:
    """Whole part of a number as text, truncated toward zero ("285" for 285.9)."""
    return c.try_cast("bigint").cast("string")


def loose_shown(v: Column) -> Column:
    """Stored loose value as the app shows it: text as written, a number in shortest form,
    null when absent or JSON null."""
    return F.coalesce(v["text"], shortest_number_text(v["num"]))
