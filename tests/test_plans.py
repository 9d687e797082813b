"""Physical plans stay JVM-side and never pair rows in nested loops.

No operator may run Python row by row, and a broadcast nested-loop join is
allowed only against a side of at most one row (a global aggregate).
"""

import datetime as dt

import pytest

from tests.conftest import data_dir
from vitrine import load_catalog
from vitrine.operators import (cards, documents, facets, history, listings, navigation,
                               quality, sales, timeline)

AS_OF = "2026-07-01 00:00:00"

OPERATORS = {
    "product_cards": lambda c: cards.product_cards(c, AS_OF),
    "filter_products": lambda c: listings.filter_products(c, AS_OF, 1, [1, 2], [38], "desc"),
    "new_products": lambda c: listings.new_products(c, AS_OF),
    "search_products_corrected": lambda c: listings.search_products_corrected(c, AS_OF, "a"),
    "collection_page": lambda c: listings.collection_page(c, AS_OF, 0),
    "promotion_page": lambda c: listings.promotion_page(c, AS_OF, start=0),
    "category_pages": lambda c: listings.category_pages(c, AS_OF),
    "weekly_best": lambda c: sales.weekly_best(c, AS_OF),
    "weekly_best_corrected": lambda c: sales.weekly_best_corrected(c, AS_OF),
    "product_details": lambda c: documents.product_details(c, AS_OF),
    "menu": lambda c: navigation.menu(c, AS_OF),
    "category_color_facet": facets.category_color_facet,
    "price_quantiles_approx": facets.price_quantiles_approx,
    "weekly_best_history": lambda c: history.weekly_best_history(
        c, dt.date(2026, 3, 1), dt.date(2026, 3, 9)),
    "promotion_units": history.promotion_units,
    "referential_integrity_report": quality.referential_integrity_report,
    "duplicate_rows_report": quality.duplicate_rows_report,
    "promotion_overlap_calendar": lambda c: quality.promotion_overlap_calendar(
        c, dt.date(2026, 1, 1), dt.date(2026, 3, 1)),
    "sale_price_timeline": lambda c: timeline.sale_price_timeline(
        c, "2026-01-01 00:00:00", "2026-12-31 00:00:00"),
}


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _walk(node):
    yield node
    name = node.nodeName()
    if name in ("AdaptiveSparkPlan",):
        yield from _walk(node.executedPlan())
        return
    for child in _children(node):
        yield from _walk(child)


def _max_rows(node):
    link = node.logicalLink()
    if link.isDefined():
        rows = link.get().maxRows()
        return rows.get() if rows.isDefined() else None
    kids = _children(node)
    return _max_rows(kids[0]) if len(kids) == 1 else None


@pytest.fixture(scope="module")
def cat(spark):
    return load_catalog(spark, data_dir("sf0.001"))


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_plan_is_jvm_side_without_pairing(cat, name):
    plan = OPERATORS[name](cat)._jdf.queryExecution().executedPlan()
    nodes = list(_walk(plan))
    names = {n.nodeName() for n in nodes}
    assert not names & {"BatchEvalPython", "ArrowEvalPython", "CartesianProduct"}, names
    for node in nodes:
        if node.nodeName() == "BroadcastNestedLoopJoin":
            side = node.buildSide().toString()
            build = node.right() if "Right" in side else node.left()
            assert _max_rows(build) == 1, (name, build.toString())


def test_walker_sees_the_one_row_pairings(cat):
    plan = OPERATORS["filter_products"](cat)._jdf.queryExecution().executedPlan()
    joins = [n for n in _walk(plan) if n.nodeName() == "BroadcastNestedLoopJoin"]
    assert joins
