"""Order-history rollups, health reports, the tree walk and price timelines."""

import datetime as dt
from collections import defaultdict

import pytest

from tests.compare import assert_matches_sql, spark_rows
from tests.conftest import data_dir
from vitrine import load_catalog
from vitrine.operators import hierarchy, history, quality, sales, timeline

AS_OF = "2026-07-01 00:00:00"
TS = f"TIMESTAMP '{AS_OF}'"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def setup(request, spark, duck_small, duck_odd):
    con = duck_small if request.param == "sf0.001" else duck_odd
    return load_catalog(spark, data_dir(request.param)), con


PLAIN = {
    "daily_units_by_product": history.daily_units_by_product,
    "category_weekly_units": history.category_weekly_units,
    "promotion_units": history.promotion_units,
    "stockout_report": quality.stockout_report,
    "referential_integrity_report": quality.referential_integrity_report,
    "duplicate_rows_report": quality.duplicate_rows_report,
    "category_breadcrumbs": hierarchy.category_breadcrumbs,
    "category_subtree_product_counts": hierarchy.category_subtree_product_counts,
}


@pytest.mark.parametrize("name", sorted(PLAIN))
def test_plain(setup, name):
    cat, con = setup
    assert_matches_sql(PLAIN[name](cat), con, name, as_of=TS)


@pytest.mark.parametrize("as_of", [AS_OF, "2026-01-06 08:17:15"])
def test_promotion_conflicts(setup, as_of):
    cat, con = setup
    assert_matches_sql(quality.promotion_conflicts(cat, as_of), con, "promotion_conflicts",
                       as_of=f"TIMESTAMP '{as_of}'")


@pytest.mark.parametrize("first,last,n", [("2026-03-01", "2026-03-20", 8),
                                          ("2025-12-28", "2026-01-09", 3)])
def test_weekly_best_history(setup, first, last, n):
    cat, con = setup
    df = history.weekly_best_history(cat, dt.date.fromisoformat(first),
                                     dt.date.fromisoformat(last), n)
    assert_matches_sql(df, con, "weekly_best_history", first_day=f"DATE '{first}'",
                       last_day=f"DATE '{last}'", n=n)


def test_weekly_best_history_matches_point_rankings(setup):
    cat, _ = setup
    day = dt.date(2026, 5, 9)
    hist = history.weekly_best_history(cat, day, day, 8).drop("as_of_day")
    point = sales.top_sellers_corrected(cat, dt.datetime(2026, 5, 9), 8)
    assert sorted(spark_rows(hist), key=str) == sorted(spark_rows(point), key=str)


def test_top_sellers_approx_is_within_bounds(setup):
    cat, _ = setup
    exact = {r["productId"]: r["units"]
             for r in sales.week_units(cat, AS_OF, corrected=True).collect()}
    total = sum(exact.values())
    got = history.top_sellers_approx(cat, AS_OF, 8).collect()
    top = sales.top_sellers_corrected(cat, AS_OF, 8).collect()
    assert len(got) == min(8, len(exact))
    assert len({r["productId"] for r in got}) == len(got)
    nth = top[-1]["units"] if top else 0
    for r in got:
        assert abs(r["units_estimate"] - exact[r["productId"]]) <= 0.001 * total
        assert exact[r["productId"]] >= nth - 0.002 * total


def test_distinct_products_sold_within_five_percent(setup):
    cat, con = setup
    exact = dict(con.execute(
        "SELECT CAST(rc.timeOrder AS DATE), count(DISTINCT dr.productId) FROM detailreceipt dr "
        "JOIN receipt rc ON rc.id = dr.receiptId WHERE rc.timeOrder IS NOT NULL "
        "AND dr.productId IS NOT NULL GROUP BY 1").fetchall())
    got = {r["order_day"]: r["products_estimate"]
           for r in history.distinct_products_sold_approx(cat).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def _best_at(con, t):
    rows = con.execute(
        "SELECT ps.productId, max(sp.discount) FROM productsales ps JOIN salespromotion sp "
        "ON sp.id = ps.salesId WHERE sp.discount IS NOT NULL AND sp.timeStart <= ? "
        "AND sp.timeEnd >= ? GROUP BY 1", [t, t]).fetchall()
    return dict(rows)


def test_sale_price_timeline_against_point_lookups(setup):
    cat, con = setup
    start, end = dt.datetime(2026, 3, 1), dt.datetime(2026, 8, 1)
    rows = timeline.sale_price_timeline(cat, start, end).collect()
    by_product = defaultdict(list)
    for r in rows:
        by_product[r["productId"]].append(r)
    qualifying = {r[0] for r in con.execute(
        "SELECT DISTINCT p.id FROM product p JOIN productsales ps ON ps.productId = p.id "
        "JOIN salespromotion sp ON sp.id = ps.salesId").fetchall()}
    assert set(by_product) == qualifying
    edges = con.execute(
        "SELECT timeStart FROM salespromotion UNION SELECT timeEnd FROM salespromotion "
        "UNION SELECT timeEnd + INTERVAL 1 MICROSECOND FROM salespromotion").fetchall()
    probes = sorted({r["valid_from"] for r in rows}
                    | {e[0] for e in edges if e[0] is not None and start <= e[0] < end})
    best = {t: _best_at(con, t) for t in probes}
    for pid, spans in by_product.items():
        spans.sort(key=lambda r: r["valid_from"])
        assert spans[0]["valid_from"] == start and spans[-1]["valid_to"] == end
        for a, b in zip(spans, spans[1:]):
            assert a["valid_to"] == b["valid_from"] and a["discount"] != b["discount"]
        for s in spans:
            assert best[s["valid_from"]].get(pid) == s["discount"]
        for t in probes:
            inside = [s for s in spans if s["valid_from"] <= t < s["valid_to"]]
            assert len(inside) == 1 and inside[0]["discount"] == best[t].get(pid)


@pytest.mark.parametrize("first,last", [("2026-01-01", "2026-12-31"), ("2026-05-10", "2026-05-12")])
def test_promotion_overlap_calendar(setup, first, last):
    cat, con = setup
    df = quality.promotion_overlap_calendar(cat, dt.date.fromisoformat(first),
                                            dt.date.fromisoformat(last))
    assert_matches_sql(df, con, "promotion_overlap_calendar", first_day=f"DATE '{first}'",
                       last_day=f"DATE '{last}'")


def test_overlap_calendar_agrees_with_conflicts_at_midnight(setup):
    cat, _ = setup
    day = dt.date(2026, 6, 1)
    row = quality.promotion_overlap_calendar(cat, day, day).first()
    conflicts = quality.promotion_conflicts(cat, dt.datetime(2026, 6, 1)).collect()
    assert row["split_products"] == sum(1 for r in conflicts if r["active_discounts"] >= 2)
