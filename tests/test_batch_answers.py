"""Batch jobs over logged refreshes and questions agree with answering each one on its own."""

from __future__ import annotations

import pytest

from ledgerlens.model import DIMENSION_NAMES, METRIC_NAMES
from ledgerlens.operators import governed as gv
from ledgerlens.plans import dashboard
from ledgerlens.sources.tables import read_table, revenue_lines


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def _series(fact, metric, dimension):
    rows = gv.metric_by_dimension(fact, metric, dimension).collect()
    return {r["member"]: r["value"] for r in rows}


def test_dashboard_refresh_matches_single_panels(spark, folder):
    fact = revenue_lines(spark, folder)
    got = {}
    for r in dashboard.dashboard_refresh(spark, folder).collect():
        got.setdefault((r["refresh_id"], r["slot"]), {})[r["member"]] = (r["metric"], r["value"], r["share"])
    cache = {}
    expected_keys = set()
    for r in read_table(spark, folder, "dashboard_refreshes").collect():
        m1, m2, dim = r["metric_1"] or "revenue", r["metric_2"] or "cost", r["dimension"] or "region"
        if m1 not in METRIC_NAMES or m2 not in METRIC_NAMES or dim not in DIMENSION_NAMES:
            assert (r["refresh_id"], 1) not in got and (r["refresh_id"], 2) not in got
            continue
        for slot, m in ((1, m1), (2, m2)):
            series = cache.setdefault((m, dim), _series(fact, m, dim))
            denom = sum(abs(v) for v in series.values() if v is not None)
            panel = got[(r["refresh_id"], slot)]
            expected_keys.add((r["refresh_id"], slot))
            assert set(panel) == set(series)
            for member, v in series.items():
                metric, value, share = panel[member]
                assert metric == m and value == pytest.approx(v)
                if v is None or denom == 0:
                    assert share is None
                else:
                    assert share == pytest.approx(abs(v) / denom)
    assert set(got) == expected_keys and expected_keys


def test_refresh_tiles_match_summed_members(spark, folder):
    fact = revenue_lines(spark, folder)
    got = {(r["refresh_id"], r["metric"]): r["tile_sum"]
           for r in dashboard.dashboard_refresh_tiles(spark, folder).collect()}
    cache = {}
    n = 0
    for r in read_table(spark, folder, "dashboard_refreshes").collect():
        dim = r["dimension"] or "region"
        if dim not in DIMENSION_NAMES:
            assert not any(k[0] == r["refresh_id"] for k in got)
            continue
        for m in ("revenue", "cost", "profit", "margin_pct", "churn_rate"):
            series = cache.setdefault((m, dim), _series(fact, m, dim))
            assert got[(r["refresh_id"], m)] == pytest.approx(sum(v or 0.0 for v in series.values()))
            n += 1
    assert n == len(got)
