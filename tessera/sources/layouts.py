"""Layout configuration: source layout, field mapping and code lists.

These tables are small, fixed configuration. They are read once on the
driver and compiled into column expressions, the same way a user would pass
a layout as a Python literal. Their size is checked so that a data table is
never pulled to the driver by mistake.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Configuration tables above this many rows are refused.
MAX_CONFIG_ROWS = 100_000


def collect_config(df: DataFrame, what: str) -> list:
    """Collect a configuration table after checking that it is small."""
    rows = df.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(f"{what} has more than {MAX_CONFIG_ROWS} rows; it is not configuration")
    return rows


def column_name(segment: str, field_name: str) -> str:
    """Column name for a source or target field: ``S<segment>_<field>``."""
    return f"S{segment}_{field_name}"


def column_label(segment: str, field_name: str) -> str:
    """Human label of a field: ``<segment> - <field>``."""
    return f"{segment} - {field_name}"


@dataclass(frozen=True)
class FieldDef:
    name: str
    rank: int
    start: int
    width: int
    field_type: str
    initial_value: str | None


@dataclass(frozen=True)
class SegmentDef:
    key: str
    name: str
    rank: int
    fields: tuple[FieldDef, ...]

    @property
    def length(self) -> int:
        """A segment ends where its last declared field ends (tag included)."""
        return max(f.start + f.width for f in self.fields)


@dataclass(frozen=True)
class TagRules:
    """How the next segment's tag is read from a line.

    ``long_prefixes``: two-character starts that make a four-character tag.
    ``variant_tags``: two-character tags whose key takes a suffix from the
    third character, by ``variant_suffix``; other characters leave the bare tag.
    ``lead_key``: the untagged segment at offset 0.
    """
    lead_key: str = "FT"
    long_prefixes: tuple[str, ...] = ("ST", "SO")
    variant_tags: tuple[str, ...] = ("36", "37", "38", "39")
    variant_suffix: tuple[tuple[str, str], ...] = (("1", "B"), (" ", "B"), ("2", "E"))


@dataclass(frozen=True)
class SourceLayout:
    segments: tuple[SegmentDef, ...]
    rules: TagRules = field(default_factory=TagRules)

    @property
    def keys(self) -> list[str]:
        return [s.key for s in self.segments]

    def segment(self, key: str) -> SegmentDef:
        for s in self.segments:
            if s.key == key:
                return s
        raise KeyError(key)

    @property
    def lead(self) -> SegmentDef:
        return self.segment(self.rules.lead_key)

    def columns(self) -> list[tuple[SegmentDef, FieldDef]]:
        """All (segment, field) pairs in segment rank, then field rank."""
        return [(s, f) for s in self.segments for f in s.fields]

    def column_names(self) -> list[str]:
        return [column_name(s.key, f.name) for s, f in self.columns()]

    def has_column(self, segment: str, field_name: str) -> bool:
        return any(s.key == segment and f.name == field_name for s, f in self.columns())


def source_layout_from_rows(rows, rules: TagRules | None = None) -> SourceLayout:
    """Build a layout from rows with segment, segment_name, segment_rank,
    field, field_rank, start, width, field_type and initial_value."""
    by_key: dict[str, dict] = {}
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        seg = by_key.setdefault(d["segment"], {"name": d["segment_name"],
                                                "rank": d["segment_rank"], "fields": {}})
        seg["fields"][(d["field_rank"], d["field"])] = FieldDef(
            d["field"], d["field_rank"], d["start"], d["width"], d["field_type"],
            d.get("initial_value"))
    segments = []
    for key, seg in by_key.items():
        fields = tuple(seg["fields"][k] for k in sorted(seg["fields"]))
        names = [f.name for f in fields]
        if len(set(names)) != len(names):
            raise ValueError(f"segment {key} declares a field name twice")
        segments.append(SegmentDef(key, seg["name"], seg["rank"], fields))
    segments.sort(key=lambda s: (s.rank, s.key))
    return SourceLayout(tuple(segments), rules or TagRules())


def load_source_layout(df: DataFrame, rules: TagRules | None = None) -> SourceLayout:
    return source_layout_from_rows(collect_config(df, "source layout"), rules)


# Canonical order of target segments in a converted record.
TARGET_SEGMENT_ORDER = (
    ["FT", "11", "13", "14", "05", "12", "15", "16", "17", "19", "90", "95",
     "B3", "B4", "B5", "M1", "M3", "M4", "PZ"]
    + [str(n) for n in range(60, 80)]
    + ["91"]
)

# Mapping keywords: source fields starting with '#' that the converter fills.
KEYWORDS = ("#laenge", "#auftragsdatum", "#laufendeNr", "#beitragssumme",
            "#gesamtlaenge", "#reserve")

# Target field that receives the segment key itself.
SEGMENT_TAG_FIELD = "satzartbezeichnungSZAT"

NOT_AVAILABLE = "n.a."


@dataclass(frozen=True)
class MappingRow:
    row_no: int
    target_segment: str
    target_field: str
    width: int
    pad_kind: str
    sources: tuple[tuple[str | None, str | None], ...]

    @property
    def keyword(self) -> str | None:
        seg, fld = self.sources[0]
        if fld is not None and fld.startswith("#"):
            return fld
        return None

    @property
    def label(self) -> str:
        return column_label(self.target_segment, self.target_field)

    @property
    def column(self) -> str:
        return column_name(self.target_segment, self.target_field)


@dataclass(frozen=True)
class FieldMapping:
    rows: tuple[MappingRow, ...]

    def segment_order(self) -> list[str]:
        present = {r.target_segment for r in self.rows}
        order = [s for s in TARGET_SEGMENT_ORDER if s in present]
        extra = sorted(present - set(order))
        return order + extra

    def rows_of(self, segment: str) -> list[MappingRow]:
        return [r for r in self.rows if r.target_segment == segment]

    def segment_width(self, segment: str) -> int:
        return sum(r.width for r in self.rows_of(segment))


def field_mapping_from_rows(rows, own_keywords=()) -> FieldMapping:
    """The mapping stated by table rows. ``own_keywords`` are allowed besides the known ones."""
    out = []
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        sources = ((d.get("src_segment"), d.get("src_field")),
                   (d.get("src_segment_2"), d.get("src_field_2")),
                   (d.get("src_segment_3"), d.get("src_field_3")))
        out.append(MappingRow(int(d["row_no"]), d["target_segment"], d["target_field"],
                              int(d["width"]), d["pad_kind"], sources))
    out.sort(key=lambda m: m.row_no)
    seen = set()
    for m in out:
        key = (m.target_segment, m.target_field)
        if key in seen:
            raise ValueError(f"target field {m.label} is mapped twice")
        seen.add(key)
        kw = m.keyword
        if kw is not None and kw not in KEYWORDS and kw not in own_keywords:
            raise ValueError(f"unknown keyword {kw} in mapping row {m.row_no}")
    return FieldMapping(tuple(out))


def load_field_mapping(df: DataFrame, own_keywords=()) -> FieldMapping:
    return field_mapping_from_rows(collect_config(df, "field mapping"), own_keywords)


@dataclass(frozen=True)
class CodeLists:
    """Allowed codes per target field label, in position order."""
    lists: dict[str, tuple[str, ...]]

    def codes(self, label: str) -> tuple[str, ...] | None:
        return self.lists.get(label)


# Code list that holds the replacement IBAN pool rather than allowed codes.
IBAN_POOL_FIELD = "15 - iban"


def code_lists_from_rows(rows) -> CodeLists:
    by_field: dict[str, dict[int, str]] = {}
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        by_field.setdefault(d["field"], {})[int(d["position"])] = d["code"]
    return CodeLists({f: tuple(v[p] for p in sorted(v)) for f, v in by_field.items()})


def load_code_lists(df: DataFrame) -> CodeLists:
    return code_lists_from_rows(collect_config(df, "code lists"))


_LABEL = re.compile(r"^(?P<segment>[^ ]+) - (?P<field>.+)$")


def split_label(label: str) -> tuple[str, str]:
    m = _LABEL.match(label)
    if not m:
        raise ValueError(label)
    return m.group("segment"), m.group("field")
