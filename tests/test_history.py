"""Payment terms over time: the order in which files are loaded doesn't matter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.operators import history as H
from tessera.plans import queries as Q
from tessera.plans.inputs import Inputs


def test_files_loaded_one_by_one_in_any_order_give_the_same_history(spark, sf_mid):
    inp = Inputs(spark, sf_mid)
    files = [r.file_name for r in inp.lines.select("file_name").distinct().orderBy(F.xxhash64("file_name")).collect()]
    table = H.create_history(spark)
    # The last file comes twice, as after an interrupted load.
    for name in [*files, files[-1]]:
        H.add_to_history(inp.wide.where(F.col("file_name") == name), table)
    one_by_one = sorted(map(tuple, H.periods(spark.table(table)).collect()), key=repr)
    assert len(files) > 2 and one_by_one == sorted(map(tuple, Q.payment_history(spark, sf_mid).collect()), key=repr)


def test_periods_of_a_case(spark):
    def seen(day, amount, received=1, zlzr="1", case="a"):
        return case, dt.date(2024, 1, day), dt.datetime(2024, 2, received), f"f{day}", 1, ("21", "100", amount, zlzr, None)

    # Made up for the test: a change there and back, a date corrected later, a gap and missing terms.
    rows = [seen(1, 5), seen(2, 5), seen(3, 7), seen(4, 9, received=1), seen(4, 5, received=2), seen(9, 5),
            seen(10, 5, zlzr=None), seen(11, 5, zlzr=None), seen(3, 1, case="b")]
    history = spark.createDataFrame(rows, "prnr string, file_date date, received_at timestamp, file_name string, "
                                    f"line_no bigint, terms {H.TERMS_TYPE}")
    found = sorted((r.prnr, r.valid_from.day, r.valid_to and r.valid_to.day, r.amount, r.zlzr)
                   for r in H.periods(history).collect())
    assert found == [("a", 1, 3, 5, "1"), ("a", 3, 4, 7, "1"), ("a", 4, 10, 5, "1"), ("a", 10, None, 5, None),
                     ("b", 3, None, 1, "1")]
    assert H.periods(history.limit(0)).count() == 0


def test_reading_a_history_needs_no_shuffle(spark, sf_small):
    plan = Q.payment_history(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
