"""Distributed numbering, running totals and batching against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from tessera.operators.ordering import dense_ids, number_in_order


def _records(seed, groups=3, max_n=300):
    rnd = random.Random(seed)
    rows = []
    for d in range(1, groups + 1):
        arrivals = [dt.datetime(2024, 1, 1 + i) for i in range(rnd.randint(1, 3))]
        for a in arrivals:
            line_no = 0
            for _ in range(rnd.randint(0, max_n)):
                line_no += rnd.randint(1, 3)
                rows.append((d, a, line_no, rnd.choice([0, 0, 5, 17, 60, 99])))
    return rows


SCHEMA = "delivery_id long, received_at timestamp, line_no long, amount long"


@pytest.mark.parametrize("bucket", [2, 7, 65536])
def test_number_in_order(spark, bucket):
    rows = _records(1)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {(r.delivery_id, r.received_at, r.line_no): (r.seq, r.total)
           for r in number_in_order(df, ["delivery_id"], ["received_at", "line_no"], "amount",
                                    bucket_size=bucket).collect()}
    exp = {}
    for d in {r[0] for r in rows}:
        seq = total = 0
        for r in sorted((r for r in rows if r[0] == d), key=lambda r: (r[1], r[2])):
            seq += 1
            total += r[3]
            exp[(d, r[1], r[2])] = (seq, total)
    assert got == exp


def test_dense_ids(spark):
    df = spark.createDataFrame([(f"f{i % 37}", i % 5) for i in range(500)], "a string, b long").distinct()
    ids = [r.run_id for r in dense_ids(df, ["a", "b"], "run_id", first_id=100, buckets=8).collect()]
    assert sorted(ids) == list(range(100, 100 + df.count()))


def _brute_batches(rows, max_records, max_total):
    out = []
    for d in sorted({r[0] for r in rows}):
        recs = sorted((r for r in rows if r[0] == d), key=lambda r: (r[1], r[2]))
        b = cnt = tot = 0
        first = 1
        for pos, r in enumerate(recs, 1):
            if cnt + 1 > max_records or tot + r[3] > max_total:
                b += 1
                out.append((d, b, first, pos - 1, cnt, tot))
                cnt = tot = 0
                first = pos
            cnt += 1
            tot += r[3]
        if recs:
            b += 1
            out.append((d, b, first, len(recs), cnt, tot))
    return sorted(out)
