"""Number rules for the loosely typed values a model writes into an analysis.

A ``loose`` value is ``struct<text string, num double>``: a JSON string fills ``text``, a JSON
number or boolean fills ``num``, JSON null / array / object leave both null, and an absent key
makes the struct itself null. The rules below deliberately disagree on the same input, because
each screen of the app reads amounts its own way; do not merge them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.functions.keys import unicode_trim

# Devanagari digits 0-9 followed by full-width digits 0-9, and their ASCII equivalents.
NON_ASCII_DIGITS = "०१२३४५६७८९０１２３４５６７８９"
ASCII_DIGITS = "0123456789" * 2

# One plain decimal number: optional sign, digits with optional fraction (or a bare fraction),
# optional exponent. Spark's own cast also takes suffixes such as "8d" and "8f", so text is
# checked against this pattern before it is cast.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def ascii_digits(c: Column) -> Column:
    """Read Devanagari and full-width digits as ASCII digits."""
    return F.translate(c, NON_ASCII_DIGITS, ASCII_DIGITS)


def _strict_decimal(text: Column) -> Column:
    """Double when ``text`` is wholly one decimal number, else null."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def amount(v: Column) -> Column:
    """Amount rule: numbers pass through; text has commas removed and its first
    ``digits[.digits]`` run read (sign and unit ignored); anything else is 0.0."""
    text = ascii_digits(F.regexp_replace(v["text"], ",", ""))
    run = F.regexp_extract(text, r"(\d+\.?\d*)", 1)
    return F.coalesce(v["num"], F.when(run != "", run.try_cast("double")), F.lit(0.0))


def has_amount(v: Column) -> Column:
    """True when the amount rule reads a real value: a number, or text holding a digit run."""
    text = ascii_digits(F.regexp_replace(v["text"], ",", ""))
    return v["num"].isNotNull() | F.coalesce(text.rlike(r"\d"), F.lit(False))


def whole_amount(v: Column) -> Column:
    """Whole-number rule: numbers truncate toward zero; text gives its first digit run as an
    integer ("12.5g" is 12, "-5" is 5); anything else is 0."""
    text = ascii_digits(F.regexp_replace(v["text"], ",", ""))
    run = F.regexp_extract(text, r"(\d+)", 1)
    return F.coalesce(
        v["num"].try_cast("bigint"),
        F.when(run != "", run.try_cast("bigint")),
        F.lit(0).cast("bigint"),
    )


def strict_grams(v: Column) -> tuple[Column, Column]:
    """Strict grams rule for the macro chart. Returns ``(grams, failed)``.

    Numbers pass through; text loses every lower-case ``g``, is trimmed and must then be one
    decimal number, else it fails; an absent key is 0.0; JSON null or a list gives null.
    """
    cleaned = unicode_trim(ascii_digits(F.replace(v["text"], F.lit("g"), F.lit(""))))
    parsed = _strict_decimal(cleaned)
    grams = (
        F.when(v.isNull(), F.lit(0.0))
        .when(v["num"].isNotNull(), v["num"])
        .when(v["text"].isNotNull(), parsed)
    )
    failed = v.isNotNull() & v["num"].isNull() & v["text"].isNotNull() & parsed.isNull()
    return grams, F.coalesce(failed, F.lit(False))


def score_value(v: Column) -> Column:
    """Health score as read for a verdict: absent is 0; a number is itself; trimmed text must be
    one decimal number; JSON null, a list or unreadable text give null."""
    text = unicode_trim(ascii_digits(v["text"]))
    return (
        F.when(v.isNull(), F.lit(0.0))
        .when(v["num"].isNotNull(), v["num"])
        .when(v["text"].isNotNull(), _strict_decimal(text))
    )


def score_or_zero(v: Column) -> Column:
    """Health score as the statistics read it: unreadable values count as 0.0."""
    return F.coalesce(score_value(v), F.lit(0.0))


def round_half_up_1(c: Column) -> Column:
    """One decimal, halves away from zero (aggregate outputs)."""
    return F.round(c, 1)


# Exact type for sums and means: amounts are short decimals, so decimal arithmetic gives the
# true mean (7.75, not 7.7499...) whatever the order in which partitions are added.
EXACT = "decimal(38,9)"


def _if_exact(c: Column, exact: Column, plain: Column) -> Column:
    """The decimal result if every value fits the exact type and the sum does, else the double one."""
    return F.coalesce(F.when(F.count(c.try_cast(EXACT)) == F.count(c), exact.cast("double")), plain)


def exact_sum(c: Column) -> Column:
    """Sum in decimal arithmetic (order-independent); double sum if a value or the sum is too large."""
    return _if_exact(c, F.try_sum(c.try_cast(EXACT)), F.sum(c))


def rounded_sum(c: Column) -> Column:
    """Sum rounded to one decimal, halves away from zero, computed exactly."""
    return _if_exact(c, F.round(F.try_sum(c.try_cast(EXACT)), 1), F.round(F.sum(c), 1))


def rounded_mean(c: Column) -> Column:
    """Mean rounded to one decimal, halves away from zero, computed exactly."""
    return _if_exact(c, F.round(F.try_avg(c.try_cast(EXACT)), 1), F.round(F.avg(c), 1))


def round_half_even_exact_1(c: Column) -> Column:
    """Nearest one-decimal number to the exact binary value, ties to even.

    ``format_number`` rounds the exact binary value half-even, so 0.15 gives 0.1 and 0.35 gives
    0.3, which ``round`` and ``bround`` do not; grouping commas are removed before the cast back.
    """
    return F.regexp_replace(F.format_number(c, 1), ",", "").try_cast("double")
