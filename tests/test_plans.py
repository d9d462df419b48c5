"""Plan checks: no Python in the hot path, pruning and join strategies."""

from __future__ import annotations

from tessera.plans import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_numbering_windows_are_bucketed(spark, sf_small):
    plan = _plan(Q.sequence_number(spark, sf_small))
    assert "_bucket" in plan


def test_lead_fields_need_no_segment_walk(spark, sf_small):
    assert "regexp_extract_all" not in _plan(Q.carrier_month_profile(spark, sf_small))


def _exchanges(node) -> list[int]:
    """Columns that cross the network in each exchange of a physical plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return _exchanges(node.executedPlan())
    own = [node.output().size()] if node.nodeName() in ("Exchange", "BroadcastExchange") else []
    children = node.children()
    return own + [n for i in range(children.size()) for n in _exchanges(children.apply(i))]
