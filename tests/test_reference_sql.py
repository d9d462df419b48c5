"""Jobs compared with independent SQL statements of their results."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from helpers import duck
from tessera.plans import queries as Q
from tessera.plans.reference_sql import ORACLES


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    df = getattr(Q, name)(spark, root)
    got = _bag(df.collect())
    con = duck(root)
    res = con.execute(ORACLES[name])
    cols = [d[0] for d in res.description]
    exp = _bag(res.fetchall())
    assert cols == df.columns
    assert got == exp
