"""Fitting values to fixed widths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO = "zero"


def fit_zero(value: Column, width: int) -> Column:
    """Numeric fit: every space becomes 0, the value is zero-filled to
    ``width`` after any leading sign, and the rightmost ``width`` characters
    are kept. ``'42'`` -> ``00042``, ``'-5'`` -> ``-0005``, ``'1234567'`` -> ``34567``.

    ``value`` should be a column reference; it is read several times.
    """
    s = F.translate(value, " ", "0")
    zeros = F.lit("0" * width)
    signed_short = s.rlike("^[+-]") & (F.char_length(s) < F.lit(width))
    signed = F.concat(F.substring(s, 1, 1),
                      F.substring(F.concat(zeros, F.substring(s, 2, 1 << 30)), -(width - 1), width - 1)) \
        if width > 1 else F.substring(s, 1, 1)
    return F.when(signed_short, signed).otherwise(F.substring(F.concat(zeros, s), -width, width))


def fit_text(value: Column, width: int) -> Column:
    """Text fit: keep the leftmost ``width`` characters, pad with spaces."""
    return F.rpad(value, width, " ")


def fit(value: Column, width: int, pad_kind: str) -> Column:
    return fit_zero(value, width) if pad_kind == ZERO else fit_text(value, width)


def default_value(width: int, pad_kind: str) -> Column:
    """Value of an unfilled field: all zeros or all spaces."""
    return F.lit(("0" if pad_kind == ZERO else " ") * width)


def digits_or_zero(text: Column) -> Column:
    """Read an amount field: spaces count as zeros, any other non-digit
    makes the amount 0."""
    s = F.translate(text, " ", "0")
    return F.when(s.rlike("^[0-9]+$"), s.cast("decimal(38,0)").cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def zero_filled(number: Column, width: int, what: str) -> Column:
    """``number`` zero-filled to ``width`` digits; the job fails when it does
    not fit, instead of wrapping."""
    text = number.cast("string")
    return F.when((number < 0) | (F.char_length(text) > width),
                  F.raise_error(F.concat(F.lit(f"{what} does not fit in {width} digits: "), text))
                  ).otherwise(F.lpad(text, width, "0"))
