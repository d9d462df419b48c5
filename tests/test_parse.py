"""The segment walk against a plain-Python walk, plus worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import walker
from helpers import duck, layout_rows, rows
from tessera.operators import parse as P
from tessera.plans.inputs import Inputs
from tessera.sources.layouts import source_layout_from_rows


def _expected(root):
    lengths = walker.seg_lengths(layout_rows(root))
    segs, rejects = set(), set()
    con = duck(root)
    for fn, ra, ln, line in con.execute(
            "select distinct file_name, received_at, line_no, line from payment_lines").fetchall():
        s, r = walker.walk(line, lengths)
        segs.update((fn, ln, o, k, off, b) for o, k, off, b in s)
        if r:
            rejects.add((fn, ln) + tuple(r))
    return segs, rejects


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_walk_matches_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    inp = Inputs(spark, root)
    exp_segs, exp_rej = _expected(root)
    got_segs = {(r.file_name, r.line_no, r.ordinal, r.segment, r.offset, r.body)
                for r in inp.segments.collect()}
    got_rej = {(r.file_name, r.line_no, r.offset, r.tag, r.reason, r.kept)
               for r in P.rejects_from_parsed(inp.parsed).collect()}
    assert got_segs == exp_segs
    assert got_rej == exp_rej


LAYOUT = [
    # An invented layout: lead segment of 6 characters, then tagged ones.
    {"segment": "FT", "segment_name": "lead", "segment_rank": 1, "field": "a", "field_rank": 1,
     "start": 0, "width": 2, "field_type": "AN", "initial_value": None},
    {"segment": "FT", "segment_name": "lead", "segment_rank": 1, "field": "b", "field_rank": 2,
     "start": 2, "width": 4, "field_type": "AN", "initial_value": None},
    {"segment": "11", "segment_name": "x", "segment_rank": 2, "field": "v", "field_rank": 1,
     "start": 2, "width": 3, "field_type": "AN", "initial_value": None},
    {"segment": "36B", "segment_name": "b", "segment_rank": 3, "field": "k", "field_rank": 1,
     "start": 2, "width": 1, "field_type": "AN", "initial_value": None},
    {"segment": "36B", "segment_name": "b", "segment_rank": 3, "field": "m", "field_rank": 2,
     "start": 3, "width": 2, "field_type": "N", "initial_value": None},
    {"segment": "36E", "segment_name": "e", "segment_rank": 4, "field": "k", "field_rank": 1,
     "start": 2, "width": 1, "field_type": "AN", "initial_value": None},
    {"segment": "36E", "segment_name": "e", "segment_rank": 4, "field": "m", "field_rank": 2,
     "start": 3, "width": 2, "field_type": "N", "initial_value": None},
    {"segment": "ST01", "segment_name": "s", "segment_rank": 5, "field": "p", "field_rank": 1,
     "start": 4, "width": 2, "field_type": "AN", "initial_value": None},
]


def _walk(spark, lines):
    layout = source_layout_from_rows(LAYOUT)
    df = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)],
                               "file_name string, line_no long, line string") \
        .withColumn("received_at", F.current_timestamp())
    parsed = P.parse_lines(df, layout)
    out = {}
    for r in parsed.collect():
        out[r.line_no] = (list(r.seg_keys), None if r.reject is None else tuple(r.reject))
    return out


def test_tag_forms_and_stops(spark):
    lines = [
        "AABBBB11xyz361abST01pq",      # tagged, variant 1 and long tag
        "AABBBB36 cd362ef",            # variant blank and 2
        "AABBBB11xyz369zz",            # variant 9 stays bare: unknown
        "AABBBB11xy",                  # known tag, too short: truncated
        "AABBBB11xyz  trailing",       # two blanks end the walk
        "AABB",                        # shorter than the lead segment
        "AABBBBZZ123",                 # unknown tag
        "AABBBB11xyz11abc",            # repeated segment
        "AABBBBST9912",                # long tag not in the layout
        "AABBBB11xyz ",                # one trailing blank is a tag
    ]
    got = _walk(spark, lines)
    assert got[1] == (["FT", "11", "36B", "ST01"], None)
    assert got[2] == (["FT", "36B", "36E"], None)
    assert got[3] == (["FT", "11"], (11, "36", "unknown_tag", 2))
    assert got[4] == (["FT"], (6, "11", "truncated", 1))
    assert got[5] == (["FT", "11"], None)
    assert got[6] == ([], (0, "FT", "truncated", 0))
    assert got[7] == (["FT"], (6, "ZZ", "unknown_tag", 1))
    assert got[8] == (["FT", "11", "11"], None)
    assert got[9] == (["FT"], (6, "ST99", "unknown_tag", 1))
    assert got[10] == (["FT", "11"], (11, " ", "unknown_tag", 2))


def test_wide_takes_last_occurrence_and_keeps_blanks(spark):
    layout = source_layout_from_rows(LAYOUT)
    df = spark.createDataFrame([("f", 1, "AABBBB11xyz11 b ")],
                               "file_name string, line_no long, line string") \
        .withColumn("received_at", F.current_timestamp())
    wide = P.wide_from_parsed(P.parse_lines(df, layout), layout).collect()[0]
    assert wide["S11_v"] == " b "
    assert wide["S36B_k"] is None


def test_partitioning_does_not_change_results(spark, sf_small):
    inp = Inputs(spark, sf_small)
    one = P.segment_rows(P.parse_lines(inp.lines.coalesce(1), inp.layout))
    many = P.segment_rows(P.parse_lines(inp.lines.repartition(7), inp.layout))
    assert rows(one) == rows(many)


def test_union_records_fills_other_segments_with_nulls(spark, sf_small):
    inp = Inputs(spark, sf_small)
    u = P.union_segment_tables(inp.segments, inp.layout)
    r = u.where(F.col("segment") == "61").first()
    assert r["S61_zlbe"] is not None and r["S11_name"] is None and r["SFT_voat"] is None
    assert u.count() == inp.segments.count()
