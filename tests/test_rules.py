"""Worked cases of the field, date, id and envelope rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tessera.functions.fixed_width import fit_text, fit_zero
from tessera.operators import delivery as D
from tessera.operators import masking as M
from tessera.operators.mapping import checked


def _one(spark, expr, schema, values):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_zero_fit(spark):
    got = _one(spark, fit_zero(F.col("v"), 5), "v string", ["42", "12 ", "1234567", "-5", ""])
    assert got == ["00042", "00120", "34567", "-0005", "00000"]


def test_zero_fit_matches_python_zfill(spark):
    values = ["", "+", "-", "+5", "-1234567", "  ", " 7", "abc", "0", "-12 "]
    for w in (1, 2, 3, 7):
        got = _one(spark, fit_zero(F.col("v"), w), "v string", values)
        assert got == [v.replace(" ", "0").zfill(w)[-w:] for v in values]


def test_text_fit(spark):
    assert _one(spark, fit_text(F.col("v"), 5), "v string", ["ab", "abcdefg"]) == ["ab   ", "abcde"]


def test_code_list_check(spark):
    got = _one(spark, checked(F.col("v"), ("1", "3")), "v string", ["3", "7", " ", None])
    assert got == ["3", "1", "1", "1"]


def test_amount_reading(spark):
    from tessera.functions.fixed_width import digits_or_zero
    got = _one(spark, digits_or_zero(F.col("v")), "v string", ["0001234", "12 4", "12a4", "       "])
    assert got == [1234, 1204, 0, 0]


# Expected first payment months for accounting months in 2021, by timing and
# period (worked out by hand from the rule).
START_TABLE = {
    ("0", 1): ("202101", "202107", "202201", "202207"),
    ("0", 2): ("202102", "202104", "202107", "202107"),
    ("0", 5): ("202105", "202107", "202107", "202107"),
    ("0", 8): ("202108", "202110", "202201", "202207"),
    ("0", 11): ("202111", "202201", "202201", "202207"),
    ("1", 1): ("202012", "202007", "202101", "202107"),
    ("1", 2): ("202101", "202107", "202201", "202207"),
    ("1", 3): ("202102", "202104", "202107", "202107"),
    ("1", 6): ("202105", "202107", "202107", "202107"),
    ("1", 8): ("202107", "202110", "202107", "202107"),
    ("1", 9): ("202108", "202110", "202201", "202207"),
    ("1", 12): ("202111", "202201", "202201", "202207"),
}


def test_surrogate_ids(spark):
    df = spark.createDataFrame([("Meier   ", True, 7), ("+X", True, 1002), (None, False, 3)],
                               "name string, has boolean, seq long")
    got = [r[0] for r in df.select(M.surrogate_case_id(F.col("name"), F.col("has"), F.col("seq"))).collect()]
    assert got == ["19690000M55007", "19690000A55002", "19690000A00003"]


def test_header_and_trailer(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 4),)], "d date")
    head = df.select(D.header_line(F.lit("90209055"), F.lit("DRV-Bund"), F.col("d"), F.lit("11.21"),
                                   F.lit(1), F.lit(1))).first()[0]
    assert head == "VOSZRP 9020905599999999040124DRV-Bund       DBP Rente      ZA11.21   1       001"
    tail = df.select(D.trailer_line(F.lit(3), F.lit(350075), F.lit(1))).first()[0]
    assert tail == "NCSZ 00000003 0000000300000000       350075" + " " * 34 + "001"
    assert len(head) == 80 and len(tail) == 80


def test_running_total_example(spark):
    from tessera.operators.ordering import number_in_order
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 1, 100000), (1, dt.datetime(2024, 1, 1), 2, 0),
                                (1, dt.datetime(2024, 1, 1), 3, 250075)],
                               "delivery_id long, received_at timestamp, line_no long, amount long")
    out = number_in_order(df, ["delivery_id"], ["received_at", "line_no"], amount_col="amount")
    got = [r[0] for r in out.orderBy("seq").select(D.checked_total(F.col("total"))).collect()]
    assert got == ["00000100000", "00000100000", "00000350075"]


def test_overflowing_total_fails(spark):
    df = spark.createDataFrame([(100_000_000_000,)], "t long")
    with pytest.raises(Exception):
        df.select(D.checked_total(F.col("t"))).collect()
