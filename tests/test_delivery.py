"""Conversion and delivery files: properties and a byte-level round trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tessera.operators.delivery import compare_files, delivery_file_lines, trailers, write_delivery_files
from tessera.session import new_work_dir


def test_changed_missing_and_extra_lines_are_found(spark):
    # Made-up file contents: one line differs, one is missing, one follows the last line end.
    stored = spark.createDataFrame(
        [(1, b"a\r\nB\r\n"), (2, b"a\r\n"), (3, b"a\r\nb\r\nx"), (4, b"\x9f\r\n\r\n")], "delivery_id long, content binary")
    lines = spark.createDataFrame(
        [(d, i, t) for d in (1, 2, 3) for i, t in enumerate("ab")] + [(4, 0, "\u0178"), (4, 1, "")],
        "delivery_id long, line_no long, line string")
    got = {r.delivery_id: (r.lines, r.bytes, r.differing_lines) for r in compare_files(stored, lines).collect()}
    assert got == {1: (2, 6, 1), 2: (1, 3, 1), 3: (3, 7, 1), 4: (2, 5, 0)}


def test_each_file_is_split_into_lines_once(spark):
    stored = spark.createDataFrame([(1, b"a\r\nb\r\n")], "delivery_id long, content binary")
    lines = spark.createDataFrame([(1, 0, "a"), (1, 1, "b")], "delivery_id long, line_no long, line string")
    plan = compare_files(stored, lines)._jdf.queryExecution().optimizedPlan().toString()
    # What stands above the generator runs for each line, so it must not split the file.
    assert "split(" not in plan.split("Generate posexplode")[0] and "split(" in plan


def test_a_delivery_has_one_file_however_its_lines_were_dealt(spark):
    records = spark.range(400_000).select(
        (F.col("id") % 40).alias("delivery_id"), F.floor(F.col("id") / 40).alias("seq"), F.lit(1).alias("amount"),
        F.lit(1).alias("delivery_no"), F.rpad(F.col("id").cast("string"), 200, "x").alias("line")).checkpoint()
    per_delivery = records.groupBy("delivery_id")
    headers = per_delivery.agg(F.min("line").alias("header")).join(per_delivery.count(), "delivery_id")
    lines = delivery_file_lines(records, headers, trailers(records)).where("has_header")
    files = write_delivery_files(lines, new_work_dir(spark, "test-files")).collect()
    assert sorted(f.delivery_id for f in files) == list(range(40))
