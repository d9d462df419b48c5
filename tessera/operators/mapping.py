"""Mapping source records onto the target layout.

A field mapping row names a target segment and field, its width and pad
kind, and up to three source fields (or a keyword). All rules are compiled
into column expressions over the wide form, so a whole conversion stage is a
single projection with no per-field job and no UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.fixed_width import default_value, fit
from tessera.functions.sqltext import default_sql, fit_sql, lit, q
from tessera.sources.layouts import (IBAN_POOL_FIELD, NOT_AVAILABLE, SEGMENT_TAG_FIELD,
                                     CodeLists, FieldMapping, MappingRow, SourceLayout,
                                     column_name)


def _is_empty(seg, fld) -> bool:
    return seg is None or fld is None or seg == "" or fld == ""


def activating_rows(layout: SourceLayout, mapping: FieldMapping) -> dict[str, MappingRow]:
    """For each source column, the mapping row whose target segment it turns
    on: the first row naming it as source 1, else as source 2, else source 3."""
    out = {}
    for seg, fld in layout.columns():
        for slot in range(3):
            hit = next((r for r in mapping.rows if r.sources[slot] == (seg.key, fld.name)), None)
            if hit is not None:
                out[column_name(seg.key, fld.name)] = hit
                break
    return out


def presence_columns(layout: SourceLayout, mapping: FieldMapping) -> dict[str, Column]:
    """Boolean column per target segment: some activating source is non-null."""
    by_segment: dict[str, list[str]] = {}
    for col, row in activating_rows(layout, mapping).items():
        by_segment.setdefault(row.target_segment, []).append(col)
    out = {}
    for seg in mapping.segment_order():
        cols = by_segment.get(seg, [])
        expr = F.lit(False)
        for c in cols:
            expr = expr | F.col(c).isNotNull()
        out[seg] = expr
    return out


def presence_sql(layout: SourceLayout, mapping: FieldMapping) -> dict[str, str]:
    """SQL flag per target segment: some activating source is non-null."""
    by_segment: dict[str, list[str]] = {}
    for col, row in activating_rows(layout, mapping).items():
        by_segment.setdefault(row.target_segment, []).append(col)
    return {seg: (" OR ".join(f"{q(c)} IS NOT NULL" for c in by_segment.get(seg, [])) or "false")
            for seg in mapping.segment_order()}


def with_presence(wide: DataFrame, layout: SourceLayout, mapping: FieldMapping) -> DataFrame:
    """Add ``_p_<segment>`` flags and ``segments`` (present target segments
    in canonical order)."""
    flags = presence_sql(layout, mapping)
    step = wide.selectExpr("*", *[f"({e}) AS {q('_p_' + s)}" for s, e in flags.items()])
    items = ", ".join(f"CASE WHEN {q('_p_' + s)} THEN {lit(s)} END" for s in flags)
    return step.selectExpr("*", f"array_compact(array({items})) AS segments")


def present(segment: str) -> Column:
    return F.col(f"_p_{segment}")


def record_length_column(mapping: FieldMapping) -> Column:
    """1 (the terminator) plus the widths of all fields of present segments."""
    parts = " + ".join(f"CASE WHEN {q('_p_' + seg)} THEN {mapping.segment_width(seg)} ELSE 0 END"
                       for seg in mapping.segment_order())
    return F.expr(f"CAST(1 + {parts} AS INT)")


def raw_value(row: MappingRow, layout: SourceLayout) -> Column:
    """Unformatted value of one non-keyword mapping row."""
    default = default_value(row.width, row.pad_kind)
    if row.target_field == SEGMENT_TAG_FIELD:
        return F.lit(row.target_segment)
    seg1, fld1 = row.sources[0]
    if _is_empty(seg1, fld1) or fld1 == NOT_AVAILABLE:
        return default
    chain = []
    for slot, (seg, fld) in enumerate(row.sources):
        if _is_empty(seg, fld):
            if slot == 0:
                return default
            continue
        if fld.startswith("#"):
            break
        if layout.has_column(seg, fld):
            chain.append(F.col(column_name(seg, fld)))
    return F.coalesce(*chain, default) if chain else default


def formatted_value(row: MappingRow, layout: SourceLayout) -> Column:
    return fit(raw_value(row, layout), row.width, row.pad_kind)


def coded_rows(mapping: FieldMapping, codes: CodeLists) -> list[MappingRow]:
    """Mapping rows whose target field has a code list (the IBAN pool aside)."""
    return [r for r in mapping.rows if r.keyword is None and r.label != IBAN_POOL_FIELD
            and codes.codes(r.label) is not None]


def checked(value: Column, allowed: tuple[str, ...]) -> Column:
    """Keep a listed value; replace any other (null included) by the first code."""
    return F.when(value.isin(*allowed), value).otherwise(F.lit(allowed[0]))


RAW, FORMATTED, CHECKED = "_r", "_f", "_c"


def value_col(stage: str, row: MappingRow) -> Column:
    return F.col(f"{stage}{row.row_no}")


def raw_value_sql(row: MappingRow, layout: SourceLayout) -> str:
    """SQL of :func:`raw_value`."""
    default = default_sql(row.width, row.pad_kind)
    if row.target_field == SEGMENT_TAG_FIELD:
        return lit(row.target_segment)
    seg1, fld1 = row.sources[0]
    if _is_empty(seg1, fld1) or fld1 == NOT_AVAILABLE:
        return default
    chain = []
    for slot, (seg, fld) in enumerate(row.sources):
        if _is_empty(seg, fld):
            if slot == 0:
                return default
            continue
        if fld.startswith("#"):
            break
        if layout.has_column(seg, fld):
            chain.append(q(column_name(seg, fld)))
    return f"coalesce({', '.join(chain)}, {default})" if chain else default


def fit_python(value: str, width: int, pad_kind: str) -> str:
    """The width fit of a constant, computed once on the driver."""
    if pad_kind == "zero":
        return value.replace(" ", "0").zfill(width)[-width:]
    return value[:width].ljust(width)


def with_values(prepared: DataFrame, layout: SourceLayout, mapping: FieldMapping,
                codes: CodeLists | None = None, only: list[MappingRow] | None = None,
                keep_raw: bool = True) -> DataFrame:
    """Add, per non-keyword mapping row, the raw value ``_r<n>``, the fitted
    value ``_f<n>`` and (with ``codes``, for coded fields) the code-checked
    value ``_c<n>``; see :func:`checked_name`.

    Each stage is its own projection over column references, which keeps
    generated code small however wide the mapping is.
    """
    rows = [r for r in (only or mapping.rows) if r.keyword is None]
    # Text fits read their input once, so without ``keep_raw`` their raw
    # value is folded into the fit; numeric fits read it several times and
    # keep it as a column.
    staged = [r for r in rows if keep_raw or r.pad_kind == "zero"]
    step = prepared.selectExpr("*", *[f"{raw_value_sql(r, layout)} AS {RAW}{r.row_no}" for r in staged])
    staged_nos = {r.row_no for r in staged}
    step = step.selectExpr("*", *[
        f"{fit_sql(RAW + str(r.row_no) if r.row_no in staged_nos else raw_value_sql(r, layout), r.width, r.pad_kind)} "
        f"AS {FORMATTED}{r.row_no}" for r in rows])
    if codes is None:
        return step
    out = []
    for r in rows:
        if not is_coded(r, codes):
            continue
        allowed = codes.codes(r.label)
        v = f"{FORMATTED}{r.row_no}"
        listed = ", ".join(lit(a) for a in allowed)
        first = fit_python(allowed[0], r.width, r.pad_kind)
        out.append(f"CASE WHEN {v} IN ({listed}) THEN {v} ELSE {lit(first)} END AS {CHECKED}{r.row_no}")
    return step.selectExpr("*", *out) if out else step


def is_coded(row: MappingRow, codes: CodeLists) -> bool:
    return row.keyword is None and row.label != IBAN_POOL_FIELD and codes.codes(row.label) is not None


def checked_name(row: MappingRow, codes: CodeLists) -> str:
    """Column of a row's value after the code check: its own column for
    coded fields, the fitted value for all others (which the check passes)."""
    return f"{CHECKED if is_coded(row, codes) else FORMATTED}{row.row_no}"


def drop_values(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c[:2] in (RAW, FORMATTED, CHECKED) and c[2:].isdigit()])


def mapped_rows(prepared: DataFrame, mapping: FieldMapping, keep: list[str], stage: str) -> DataFrame:
    """Explode to one row per (line, non-keyword mapping row of a present
    segment): ``row_no`` and the value of ``stage``."""
    items = [F.when(present(r.target_segment),
                    F.struct(F.lit(r.row_no).alias("row_no"), value_col(stage, r).alias("value")))
             for r in mapping.rows if r.keyword is None]
    arr = F.array_compact(F.array(*items))
    return prepared.select(*keep, F.explode(arr).alias("m")).select(*keep, "m.row_no", "m.value")


def unmapped_columns(layout: SourceLayout, mapping: FieldMapping) -> list[tuple[str, str]]:
    """Source columns no mapping row names in any slot."""
    used = {src for r in mapping.rows for src in r.sources}
    return [(s.key, f.name) for s, f in layout.columns() if (s.key, f.name) not in used]


def unmapped_field_counts(wide: DataFrame, layout: SourceLayout, mapping: FieldMapping) -> DataFrame:
    """Per unmapped source column, the number of lines where it is non-null;
    one aggregate pass, then an unpivot of the single result row."""
    cols = unmapped_columns(layout, mapping)
    if not cols:
        return wide.sparkSession.createDataFrame([], "segment string, field string, lines bigint")
    counts = wide.agg(*[F.count(column_name(s, f)).alias(f"c{i}") for i, (s, f) in enumerate(cols)])
    stacked = F.explode(F.array(*[F.struct(F.lit(s).alias("segment"), F.lit(f).alias("field"),
                                           F.col(f"c{i}").alias("lines"))
                                  for i, (s, f) in enumerate(cols)]))
    return counts.select(stacked.alias("u")).select("u.segment", "u.field", "u.lines") \
        .where(F.col("lines") > 0)
