"""Behaviour chosen where the original tool would crash or misbehave."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import masking as M
from tessera.operators.mapping import raw_value
from tessera.sources.layouts import field_mapping_from_rows, source_layout_from_rows

LAYOUT = source_layout_from_rows([
    {"segment": "FT", "segment_name": "lead", "segment_rank": 1, "field": "a", "field_rank": 1,
     "start": 0, "width": 2, "field_type": "AN", "initial_value": None},
    {"segment": "11", "segment_name": "x", "segment_rank": 2, "field": "v", "field_rank": 1,
     "start": 2, "width": 3, "field_type": "AN", "initial_value": None},
])


def _mapping(*sources, width=4, kind="text"):
    flat = {}
    for i, (seg, fld) in enumerate(sources):
        sfx = "" if i == 0 else f"_{i + 1}"
        flat[f"src_segment{sfx}"] = seg
        flat[f"src_field{sfx}"] = fld
    row = {"row_no": 1, "target_segment": "11", "target_field": "t", "width": width, "pad_kind": kind}
    row.update(flat)
    return field_mapping_from_rows([row]).rows[0]


def _eval(spark, expr):
    df = spark.createDataFrame([("aa", None), ("bb", "xyz")], "SFT_a string, S11_v string")
    return [r[0] for r in df.select(expr).collect()]


def test_fallback_chain(spark):
    # A missing column counts as null, an empty slot is skipped, a keyword
    # in a later slot ends the chain with the default.
    assert _eval(spark, raw_value(_mapping(("11", "v"), (None, None), ("FT", "a")), LAYOUT)) == ["aa", "xyz"]
    assert _eval(spark, raw_value(_mapping(("11", "zz"), ("11", "v")), LAYOUT)) == ["    ", "xyz"]
    assert _eval(spark, raw_value(_mapping(("11", "v"), ("11", "#reserve"), ("FT", "a")), LAYOUT)) == \
        ["    ", "xyz"]
    assert _eval(spark, raw_value(_mapping(("11", "n.a.")), LAYOUT)) == ["    ", "    "]


def test_mapping_rejects_unknown_keywords_and_duplicates():
    with pytest.raises(ValueError):
        _mapping(("FT", "#unbekannt"))
    row = {"row_no": 1, "target_segment": "11", "target_field": "t", "width": 1, "pad_kind": "text",
           "src_segment": "11", "src_field": "v"}
    with pytest.raises(ValueError):
        field_mapping_from_rows([row, dict(row, row_no=2)])


def test_intended_ids(spark):
    df = spark.createDataFrame([("Meier", True, "19500102", "1", 7), (None, False, None, None, 1002)],
                               "name string, has boolean, birth string, anrede string, seq long")
    expr = M.surrogate_case_id(F.col("name"), F.col("has"), F.col("seq"),
                               birth=M.intended_birth(F.col("birth")),
                               gender=M.intended_gender(F.col("has"), F.col("anrede")))
    assert [r[0] for r in df.select(expr).collect()] == ["19500102M05007", "19690000A00002"]


def test_a_code_listed_by_two_carriers_gives_one_row_per_delivery(spark):
    from tessera.operators.carriers import allowed_codes
    carriers = spark.createDataFrame(
        [("c1", "A", "RV", ["001", "002"], "12345678", "a"), ("c2", "B", "RV", ["002", "003"], "12345678", "b")],
        "carrier_id string, name string, branch string, panrs array<string>, company_no string, short_name string")
    main = spark.createDataFrame([(1, "002")], "delivery_id bigint, panr string")
    assert [tuple(r) for r in allowed_codes(main, carriers).collect()] == [(1, "002", ["002", "003"])]


def test_amounts_take_the_whole_field(spark):
    from tessera.operators.delivery import with_amount
    wide = spark.createDataFrame([("1234567890", None, None, None)],
                                 "S61_zlbt string, S71_zlbt string, S72_zlbt string, S76_temp string")
    assert with_amount(wide).first().amount == 1234567890
