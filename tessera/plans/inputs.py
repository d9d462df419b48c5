"""Lazy access to the stored tables of one folder and their parsed forms."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import parse as P
from tessera.operators.joins import fits_broadcast
from tessera.sources.layouts import (CodeLists, FieldMapping, SourceLayout, collect_config,
                                     load_code_lists, load_field_mapping, load_source_layout)
from tessera.sources.tables import distinct_lines, read_table


class Inputs:
    """Tables of one folder (``<root>/<name>.parquet``) and derived frames.

    Every derived frame is a lazy plan; nothing is computed until an action.
    ``keywords`` adds keywords for the field mapping: from ``#name`` to SQL over the
    columns of a delivery record.
    """

    def __init__(self, spark: SparkSession, root: str, keywords: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keywords = dict(keywords or {})
        self._small: dict[str, bool] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def layout(self) -> SourceLayout:
        return load_source_layout(self.table("source_layout"))

    @cached_property
    def mapping(self) -> FieldMapping:
        return load_field_mapping(self.table("field_mapping"), self.keywords)

    @cached_property
    def codes(self) -> CodeLists:
        return load_code_lists(self.table("code_lists"))

    @cached_property
    def address_pool(self) -> list[dict]:
        pool = collect_config(self.table("address_pool").orderBy("pool_id"), "address pool")
        return [r.asDict() for r in pool]

    def is_small(self, name: str) -> bool:
        """Whether table ``name`` has few enough rows to broadcast."""
        if name not in self._small:
            self._small[name] = fits_broadcast(self.table(name))
        return self._small[name]

    @property
    def lines(self) -> DataFrame:
        """Distinct physical lines."""
        return distinct_lines(self.table("payment_lines"))

    @property
    def parsed(self) -> DataFrame:
        """One row per line with its nested segment chain."""
        return P.parse_lines(self.lines, self.layout)

    @property
    def segments(self) -> DataFrame:
        return P.segment_rows(self.parsed)

    @property
    def wide(self) -> DataFrame:
        return P.wide_from_parsed(self.parsed, self.layout)
