"""Building Spark SQL expression text.

Wide layouts give projections of hundreds of columns. Writing each column
as one SQL expression string (parsed once by Spark) keeps building such
plans fast; the expressions are the same built-in functions the Column API
would produce.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def q(name: str) -> str:
    """Quote a column name."""
    return "`" + name.replace("`", "``") + "`"


def lit(value) -> str:
    """A SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    s = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return "'" + s + "'"


def col(text: str, alias: str | None = None, metadata: dict | None = None) -> Column:
    c = F.expr(text)
    if alias is None:
        return c
    return c.alias(alias, metadata=metadata) if metadata else c.alias(alias)


def fit_zero_sql(value: str, width: int) -> str:
    """SQL of :func:`tessera.functions.fixed_width.fit_zero`; ``value`` is a
    column reference (it is read several times)."""
    s = f"translate({value}, ' ', '0')"
    zeros = lit("0" * width)
    plain = f"substring(concat({zeros}, {s}), {-width}, {width})"
    if width > 1:
        signed = (f"concat(substring({s}, 1, 1), substring(concat({zeros}, substring({s}, 2)), "
                  f"{-(width - 1)}, {width - 1}))")
    else:
        signed = f"substring({s}, 1, 1)"
    return (f"CASE WHEN {s} RLIKE '^[+-]' AND char_length({s}) < {width} "
            f"THEN {signed} ELSE {plain} END")


def fit_text_sql(value: str, width: int) -> str:
    return f"rpad({value}, {width}, ' ')"


def fit_sql(value: str, width: int, pad_kind: str) -> str:
    return fit_zero_sql(value, width) if pad_kind == "zero" else fit_text_sql(value, width)


def default_sql(width: int, pad_kind: str) -> str:
    return lit(("0" if pad_kind == "zero" else " ") * width)
