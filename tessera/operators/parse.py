"""Parsing record lines into their chain of tagged fixed-width segments.

The walk starts with the untagged leading segment at offset 0. Each further
segment begins with a tag that names its type; its length is where its last
declared field ends. The walk is compiled into one regular expression that
matches contiguous known segments, so the whole chain is found by a single
JVM-side ``regexp_extract_all`` per line: no Python, no shuffle.

The nested result keeps, per line, the parallel arrays ``seg_keys`` and
``seg_bodies`` (leading segment first) and the ``reject`` that ended the walk,
if any. Every other view (segment rows, one table per segment type, the wide
form, rejects) is a projection of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.sqltext import lit, q
from tessera.functions.tags import chain_pattern, raw_tag, reachable_keys, resolve_tag
from tessera.sources.layouts import SourceLayout, column_name

LINE_KEY = ["file_name", "received_at", "line_no"]


def parse_lines(lines: DataFrame, layout: SourceLayout, keep: list[str] | None = None) -> DataFrame:
    """Walk every line; one row per line with the nested segment chain.

    ``lines`` needs ``line`` and the columns in ``keep`` (default: file_name,
    received_at, line_no). Output adds ``seg_keys``, ``seg_bodies``,
    ``kept_length`` (characters covered by kept segments) and ``reject``
    (struct offset, tag, reason, kept; null when the walk ended cleanly).
    """
    keep = list(LINE_KEY if keep is None else keep)
    rules = layout.rules
    lead = layout.lead
    lead_len = lead.length
    pattern = chain_pattern(layout)
    known = reachable_keys(layout)

    line = F.col("line")
    has_lead = F.char_length(line) >= F.lit(lead_len)
    chain = F.when(has_lead, F.regexp_extract_all(F.substring(line, lead_len + 1, 1 << 30),
                                                  F.lit(pattern), F.lit(0)))
    # A generator keeps filters on the chain from being pushed below it, where each
    # would match the expression again.
    step1 = lines.select(*keep, "line", F.inline(F.array(F.struct(chain.alias("_chain")))))

    c = F.col("_chain")
    kept_length = F.when(c.isNotNull(), F.lit(lead_len) + F.char_length(F.array_join(c, "")))
    step2 = step1.select(
        *keep, "line", "_chain",
        F.when(c.isNotNull(), F.concat(F.array(F.lit(lead.key)),
                                       F.transform(c, lambda b: resolve_tag(b, rules))))
        .otherwise(F.array().cast("array<string>")).alias("seg_keys"),
        F.when(c.isNotNull(), F.concat(F.array(F.substring(line, 1, lead_len)), c))
        .otherwise(F.array().cast("array<string>")).alias("seg_bodies"),
        kept_length.alias("kept_length"),
    )

    rest = F.substring(F.col("line"), F.col("kept_length") + 1, 1 << 30)
    resolved = resolve_tag(rest, rules)
    truncated = resolved.isin(*known)
    reject_struct = F.struct(
        F.col("kept_length").cast("int").alias("offset"),
        F.when(truncated, resolved).otherwise(raw_tag(rest, rules)).alias("tag"),
        F.when(truncated, F.lit("truncated")).otherwise(F.lit("unknown_tag")).alias("reason"),
        F.size("seg_bodies").cast("int").alias("kept"),
    )
    no_lead = F.struct(F.lit(0).alias("offset"), F.lit(lead.key).alias("tag"),
                       F.lit("truncated").alias("reason"), F.lit(0).alias("kept"))
    reject = (F.when(F.col("kept_length").isNull(), no_lead)
              .when((rest == F.lit("")) | rest.startswith("  "), F.lit(None))
              .otherwise(reject_struct))
    return step2.select(*keep, "line", "_chain", "seg_keys", "seg_bodies", "kept_length",
                        reject.alias("reject"), has_lead_expr(lead_len).alias("has_lead"))


def has_lead_expr(lead_len: int) -> Column:
    """Whether the line holds the lead segment. It depends on the line
    length only, so filters on it are pushed below deduplication and the
    segment walk."""
    return F.char_length(F.col("line")) >= F.lit(lead_len)


def lines_with_lead(lines: DataFrame, layout: SourceLayout) -> DataFrame:
    """Lines that hold the lead segment, for jobs that need no other segment."""
    return lines.withColumn("has_lead", has_lead_expr(layout.lead.length)).where("has_lead")


def segment_rows(parsed: DataFrame, keep: list[str] | None = None,
                 with_offsets: bool = True) -> DataFrame:
    """One row per kept segment occurrence: ordinal, segment, offset, body."""
    keep = list(LINE_KEY if keep is None else keep)
    if not with_offsets:
        zipped = F.arrays_zip(F.col("seg_keys").alias("segment"), F.col("seg_bodies").alias("body"))
        exploded = parsed.select(*keep, F.posexplode(zipped).alias("ordinal", "seg"))
        return exploded.select(*keep, F.col("ordinal").cast("int").alias("ordinal"),
                               F.col("seg.segment").alias("segment"), F.col("seg.body").alias("body"))
    offsets = F.aggregate(
        F.col("_chain"), F.array(F.lit(0)),
        lambda acc, b: F.array_append(acc, F.element_at(acc, -1) + F.char_length(b)))
    lead_len = F.char_length(F.element_at("seg_bodies", 1))
    seg_offsets = F.when(
        F.size("seg_bodies") > 0,
        F.concat(F.array(F.lit(0)),
                 F.transform(F.slice(offsets, 1, F.size("_chain")), lambda o: o + lead_len)))
    zipped = F.arrays_zip(F.col("seg_keys").alias("segment"), seg_offsets.alias("offset"),
                          F.col("seg_bodies").alias("body"))
    exploded = parsed.select(*keep, F.posexplode(zipped).alias("ordinal", "seg"))
    return exploded.select(*keep, F.col("ordinal").cast("int").alias("ordinal"),
                           F.col("seg.segment").alias("segment"),
                           F.col("seg.offset").cast("int").alias("offset"),
                           F.col("seg.body").alias("body"))


def field_columns(layout: SourceLayout, segment: str, body: Column) -> list[Column]:
    """Untrimmed field columns of ``segment`` cut from ``body``."""
    seg = layout.segment(segment)
    return [F.substring(body, f.start + 1, f.width).alias(f.name) for f in seg.fields]


def slice_fields(segments: DataFrame, layout: SourceLayout, segment: str,
                 keep: list[str] | None = None) -> DataFrame:
    """All occurrences of one segment type, with one column per field."""
    keep = list(LINE_KEY + ["ordinal"] if keep is None else keep)
    return (segments.where(F.col("segment") == F.lit(segment))
            .select(*keep, *field_columns(layout, segment, F.col("body"))))


def last_body(segment: str) -> Column:
    """Body of the last occurrence of ``segment`` in the line, or null."""
    return F.expr(last_body_sql(segment))


def last_body_sql(segment: str, reversed_keys: str = "reverse(seg_keys)",
                  reversed_bodies: str = "reverse(seg_bodies)") -> str:
    pos = f"array_position({reversed_keys}, {lit(segment)})"
    return f"CASE WHEN {pos} > 0 THEN element_at({reversed_bodies}, CAST({pos} AS INT)) END"


def wide_from_parsed(parsed: DataFrame, layout: SourceLayout,
                     keep: list[str] | None = None, extra: list[str] | None = None) -> DataFrame:
    """One row per line that has the leading segment; one column per source
    field, ``S<segment>_<field>``, from the last occurrence of the segment.
    Absent segments give nulls; blanks stay blanks."""
    keep = list(LINE_KEY if keep is None else keep)
    extra = list(extra or [])
    with_lead = parsed.where(F.col("has_lead")).selectExpr(
        *[q(c) for c in keep + extra], "reverse(seg_keys) AS _rk", "reverse(seg_bodies) AS _rb")
    bodies = with_lead.selectExpr(*[q(c) for c in keep + extra],
                                  *[f"{last_body_sql(s.key, '_rk', '_rb')} AS {q('_b_' + s.key)}"
                                    for s in layout.segments])
    cols = [f"substring({q('_b_' + seg.key)}, {fld.start + 1}, {fld.width}) "
            f"AS {q(column_name(seg.key, fld.name))}" for seg, fld in layout.columns()]
    return bodies.selectExpr(*[q(c) for c in keep + extra], *cols)


def rejects_from_parsed(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lines whose walk ended with a reject: offset, tag, reason, kept."""
    keep = list(LINE_KEY if keep is None else keep)
    return parsed.where(F.col("reject").isNotNull()).select(
        *keep, "reject.offset", "reject.tag", "reject.reason", "reject.kept")


def union_segment_tables(segments: DataFrame, layout: SourceLayout,
                         keep: list[str] | None = None) -> DataFrame:
    """Stack the per-segment tables by column name, filling absent columns
    with nulls; equivalent to ``unionByName(allowMissingColumns=True)`` over
    one table per segment type, computed as a single projection."""
    keep = list(LINE_KEY + ["ordinal", "segment"] if keep is None else keep)
    cols = [f"CASE WHEN segment = {lit(seg.key)} THEN substring(body, {fld.start + 1}, {fld.width}) END "
            f"AS {q(column_name(seg.key, fld.name))}" for seg, fld in layout.columns()]
    return segments.selectExpr(*[q(c) for c in keep], *cols)


def union_by_name(frames: list[DataFrame], distinct: bool = False) -> DataFrame:
    """Stack frames with differing columns by name, nulls for missing ones."""
    if not frames:
        raise ValueError("nothing to stack")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.dropDuplicates() if distinct else out
