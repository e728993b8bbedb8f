"""Reports renewed only where a load changed rows equal reports built in full."""

from __future__ import annotations

from collections import Counter

import pytest

from furrow import jobs
from furrow.plans import gold_refresh, reports, silver
from furrow.plans.day_load import TABLES, stored
from furrow.session import fresh_dir
from furrow.sources.files import write_replace
from tests.compare import norm


def by_key(df, key) -> dict:
    rows = df.collect()
    out = {tuple(r[c] for c in key): tuple(norm(r[c]) for c in df.columns) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_refreshed_reports_equal_full_ones(spark, request, which):
    folder = request.getfixturevalue(which)
    first, second = jobs._load_two_days(spark, folder, TABLES)
    lookups = {"metropolitan_cities": jobs._metro(spark, folder), "state_capitals": jobs._capitals(spark, folder)}
    gold_refresh.build_reports(spark, first, lookups)
    changes = {r.report: r for r in gold_refresh.refresh_reports(spark, second, jobs.NEXT_DAY, first, lookups).collect()}
    assert set(changes) == set(gold_refresh.REPORTS)
    tables = gold_refresh._silver(spark, second) | lookups
    for name, report in gold_refresh.REPORTS.items():
        before, after = (by_key(stored(spark, root, f"gold/{name}"), report.key) for root in (first, second))
        assert after == by_key(report.build(tables), report.key), name
        kinds = Counter("added" if k not in before else "removed" if k not in after
                        else "unchanged" if before[k] == after[k] else "changed" for k in before.keys() | after.keys())
        assert [changes[name][f"{kind}_rows"] for kind in ("added", "removed", "changed", "unchanged")] == [
            kinds[kind] for kind in ("added", "removed", "changed", "unchanged")], name
    assert sum(r.unchanged_rows for r in changes.values()) and sum(r.changed_rows for r in changes.values())


def test_reports_share_orders_joined_to_their_addresses(spark, small):
    """Orders joined to their addresses once give the rows that each report finds with a join of its own."""
    s = silver.load_silver(spark, small)
    tables = {"addresses": s.addresses, "store_orders": s.orders, "customers": s.customers,
              "metropolitan_cities": jobs._metro(spark, small), "state_capitals": jobs._capitals(spark, small)}
    placed = write_replace(reports.place_orders(s.addresses, s.orders), fresh_dir(spark, "placed-orders"))
    shared = [r for r in gold_refresh.REPORTS.values() if r.placed]
    assert len(shared) == 9
    for report in shared:
        assert by_key(report.built(tables | {"placed_orders": placed}), report.key) == by_key(report.build(tables), report.key)
