"""Product listings: filtered pages, newest products, search, collections,
promotions and whole category listings.

Single-request forms narrow the products (scope, price, name) before the
card joins, so the narrowing reaches the product scan. All-ids forms turn the
request id (scope, collection, promotion, pattern) into a grouping key and
answer every id in one job; their full positions come from
:func:`~vitrine.functions.ranking.number_rows`, which spreads a hot group
(one collection holds a third of all links) over many tasks, and their pages
from a bounded top-n per group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.dims import dimension
from vitrine.functions.pricing import running_promotions, sale_price
from vitrine.functions.ranking import (MAX_POSITION, materialize_small, newest_first, number_rows,
                                       number_small_groups, price_order, top_n, top_n_per_group)
from vitrine.functions.scope import in_scope, node_members, scope_ids, with_scopes
from vitrine.functions.text import contains_pattern, match_names
from vitrine.operators.cards import card_products, cards, link_offers, priced, product_stock
from vitrine.sources.catalog import Catalog
from vitrine.sources.schemas import CARD_COLUMNS, CARD_TYPE

PAGE_SIZE = 8
# Cards of one category that a task compares with the lists asked for.
CARD_BLOCK = 200_000
CARD_ARRAY = T.ArrayType(CARD_TYPE)


def check_paging(start: int | None, limit: int | None = None):
    if start is not None and start < 0:
        raise ValueError("start must be >= 0")
    if limit is not None and limit < 0:
        raise ValueError("limit must be >= 0")


def card_struct() -> Column:
    return F.struct(*[F.col(c) for c in CARD_COLUMNS])


def empty_cards() -> Column:
    return F.array().cast(CARD_ARRAY)


def _ordered_cards(position: str = "position") -> Column:
    """Cards of a group collected into an array in position order."""
    items = F.sort_array(F.collect_list(F.struct(F.col(position).alias("_p"),
                                                 card_struct().alias("_c"))))
    return F.transform(items, lambda x: x.getField("_c"))


def price_bounded(products: DataFrame, price_min, price_max) -> DataFrame:
    if price_min is not None:
        products = products.where(F.col("price") >= F.lit(price_min))
    if price_max is not None:
        products = products.where(F.col("price") <= F.lit(price_max))
    return products


def filter_products(cat: Catalog, as_of, cateId: int, colors: Sequence[int] = (),
                    sizes: Sequence[int] = (), sort: str | None = None, price_min=None,
                    price_max=None, start: int = 0, limit: int = 8, *,
                    corrected: bool = False) -> DataFrame:
    """One row: ``total`` matching cards and ``products``, the requested page.

    Cards of products listed in scope ``cateId`` whose list price meets the
    given bounds. ``colors`` narrows the stock to variants of those colours.
    ``sizes`` multiplies each variant's stock by its number of listed size
    rows (at least 1), as the shop's filter page does; with ``corrected`` it
    keeps only listed size rows and gives one card per product.
    """
    check_paging(start, limit)
    products = in_scope(card_products(cat, "categoryId"), cat.category, cateId)
    products = price_bounded(products, price_min, price_max).drop("categoryId")
    listed = cards(cat, as_of, corrected=corrected, products=products, colors=list(colors),
                   sizes=list(sizes))
    return page_with_total(listed, sort, start, limit)


def page_with_total(listed: DataFrame, sort: str | None, start: int, limit: int) -> DataFrame:
    """One row: the number of cards and the ``limit`` cards from ``start`` on, by price."""
    total = listed.agg(F.count(F.lit(1)).cast("bigint").alias("total"))
    page = top_n(listed, price_order(sort), limit, offset=start)
    products_col = page.agg(_ordered_cards().alias("products"))
    return total.crossJoin(products_col).select(
        "total", F.coalesce("products", empty_cards()).alias("products"))


def filter_products_corrected(cat: Catalog, as_of, cateId: int, colors: Sequence[int] = (),
                              sizes: Sequence[int] = (), sort: str | None = None,
                              price_min=None, price_max=None, start: int = 0,
                              limit: int = 8) -> DataFrame:
    """Filtered page of one-per-product cards where ``sizes`` restricts stock."""
    return filter_products(cat, as_of, cateId, colors, sizes, sort, price_min, price_max,
                           start, limit, corrected=True)


def scoped_cards(cat: Catalog, as_of, *, corrected: bool = False) -> DataFrame:
    """Every card once per category scope it lists in, with ``scope_id``."""
    priced = cards(cat, as_of, corrected=corrected, products=card_products(cat, "categoryId"),
                   keep=["categoryId"])
    return with_scopes(priced, cat.category).drop("categoryId")


def new_products(cat: Catalog, as_of, n: int = 10, *, corrected: bool = False) -> DataFrame:
    """Newest ``n`` cards (highest product id) of every category scope."""
    ranked = top_n_per_group(scoped_cards(cat, as_of, corrected=corrected), ["scope_id"],
                             newest_first(), n)
    return ranked.select("scope_id", "position", *CARD_COLUMNS)


def new_products_corrected(cat: Catalog, as_of, n: int = 10) -> DataFrame:
    return new_products(cat, as_of, n, corrected=True)


def category_listings(cat: Catalog, as_of, sort: str | None = None) -> DataFrame:
    """Every scope's full price-sorted listing, numbered from 1 per scope."""
    numbered = number_rows(scoped_cards(cat, as_of), ["scope_id"], price_order(sort), by_price=True)
    return numbered.select("scope_id", "position", *CARD_COLUMNS)


def search_products(cat: Catalog, as_of, pattern: str, n: int = 10, *,
                    corrected: bool = False) -> DataFrame:
    """Cards whose product name contains ``pattern``, newest first.

    The shop caps the list at ``n`` only for an empty pattern; ``corrected``
    always caps it.
    """
    check_paging(None, n)
    products = card_products(cat).where(contains_pattern(F.col("name"), pattern))
    return found_cards(cards(cat, as_of, corrected=corrected, products=products), pattern, n, corrected)


def found_cards(matched: DataFrame, pattern: str, n: int, corrected: bool) -> DataFrame:
    """Cards of one search with their positions, capped where the search box caps them."""
    if corrected or pattern == "":
        ranked = top_n(matched, newest_first(), n)
    else:
        ranked = number_rows(matched.withColumn("_all", F.lit(0)), ["_all"], newest_first())
    return ranked.select("position", *CARD_COLUMNS)


def search_products_corrected(cat: Catalog, as_of, pattern: str, n: int = 10) -> DataFrame:
    return search_products(cat, as_of, pattern, n, corrected=True)


def search_products_batch(cat: Catalog, as_of, patterns: DataFrame, n: int = 10) -> DataFrame:
    """Every search of ``patterns`` (column ``pattern``) answered in one job."""
    check_paging(None, n)
    matches = match_names(cat.product.select("id", "name"), patterns).select("pattern", "id")
    products = card_products(cat).join(matches.select("id").distinct(), "id", "left_semi")
    priced = cards(cat, as_of, products=products).join(matches, "id", "inner")
    numbered = number_rows(priced, ["pattern"], newest_first())
    capped = numbered.where((F.col("pattern") != F.lit("")) | (F.col("position") <= F.lit(n)))
    return capped.select("pattern", "position", *CARD_COLUMNS)


def _collection_links(cat: Catalog) -> DataFrame:
    return (cat.productcollection
            .where(F.col("collectionId").isNotNull() & F.col("productId").isNotNull())
            .groupBy(F.col("collectionId").alias("collection_id"), F.col("productId").alias("id"))
            .agg(F.count(F.lit(1)).alias("_links")))


def collection_cards(cat: Catalog, as_of, *, corrected: bool = False) -> DataFrame:
    """Cards of every collection's linked products, with ``collection_id``.

    The shop multiplies stock by the number of repeated links; ``corrected``
    ignores repeats.
    """
    links = _collection_links(cat)
    products = card_products(cat).join(links.select("id").distinct(), "id", "left_semi")
    priced = cards(cat, as_of, corrected=corrected, products=products).join(links, "id")
    if not corrected:
        priced = priced.withColumn("qty", (F.col("qty") * F.col("_links")).cast("bigint"))
    return priced.drop("_links")


def collection_products(cat: Catalog, as_of, *, corrected: bool = False) -> DataFrame:
    """Every collection's cards, newest first, numbered from 1 per collection."""
    numbered = number_rows(collection_cards(cat, as_of, corrected=corrected),
                           ["collection_id"], newest_first())
    return numbered.select("collection_id", "position", *CARD_COLUMNS)


def collection_products_corrected(cat: Catalog, as_of) -> DataFrame:
    return collection_products(cat, as_of, corrected=True)


def _page(rows: DataFrame, key: str, start: int | None, order: Sequence[Column]) -> DataFrame:
    """Per ``key``: ``total`` rows and ``products``, the page of 8 from ``start``
    (every row, in order, when ``start`` is None)."""
    total = rows.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("total"))
    if start is None:
        numbered = number_rows(rows, [key], order)
    else:
        numbered = (top_n_per_group(rows, [key], order, start + PAGE_SIZE)
                    .where(F.col("position") > F.lit(start)))
    page = numbered.groupBy(key).agg(_ordered_cards().alias("products"))
    return total.join(page, key, "left")


def collection_page(cat: Catalog, as_of, start: int = 0) -> DataFrame:
    """Per collection: header when visible, one page of 8 cards and the total."""
    check_paging(start)
    ids = (cat.collections.select(F.col("id").alias("collection_id"))
           .unionByName(cat.productcollection.where(F.col("collectionId").isNotNull())
                        .select(F.col("collectionId").alias("collection_id")))
           .distinct())
    header = (cat.collections.where(F.col("visible") == 1)
              .select(F.col("id").alias("collection_id"), "name", "mobileBanner", "pcBanner"))
    pages = _page(collection_cards(cat, as_of), "collection_id", start, newest_first())
    return (ids.join(header, "collection_id", "left").join(pages, "collection_id", "left")
            .select("collection_id", "name", "mobileBanner", "pcBanner",
                    F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
                    F.coalesce("products", empty_cards()).alias("products")))


def promotion_cards(cat: Catalog, as_of, size: int | None = None,
                    cateId: int | None = None) -> DataFrame:
    """Cards of every promotion's linked products, priced by that promotion alone.

    ``qty`` is the stock (of ``size`` only, when given) times the number of
    repeated links; ``cateId`` narrows to a category scope.
    """
    links = (cat.productsales.where(F.col("salesId").isNotNull() & F.col("productId").isNotNull())
             .groupBy(F.col("salesId"), F.col("productId").alias("id"))
             .agg(F.count(F.lit(1)).alias("_links")))
    offers = links.join(dimension(running_promotions(cat.salespromotion, as_of)), "salesId",
                        "left")
    products = in_scope(card_products(cat, "categoryId"), cat.category, cateId).drop("categoryId")
    products = products.join(links.select("id").distinct(), "id", "left_semi")
    listed = products.join(product_stock(cat, size=size), "id", "inner").join(offers, "id")
    return listed.select(
        F.col("salesId").alias("sales_id"), "id", "name", "price", "img_url",
        (F.col("qty") * F.col("_links")).cast("bigint").alias("qty"),
        F.col("color").cast("bigint").alias("color"),
        F.col("discount").isNotNull().alias("promoted"),
        F.coalesce("discount", F.lit(0)).cast("int").alias("discount"),
        sale_price(F.col("discount"), F.col("price")).alias("salePrice"))


def promotion_products(cat: Catalog, as_of, size: int | None = None,
                       cateId: int | None = None) -> DataFrame:
    """Every promotion's cards by id descending, numbered from 1 per promotion."""
    numbered = number_rows(promotion_cards(cat, as_of, size, cateId), ["sales_id"],
                           [F.desc("id")])
    return numbered.select("sales_id", "position", *CARD_COLUMNS)


def promotion_page(cat: Catalog, as_of, size: int | None = None, cateId: int | None = None,
                   start: int | None = None) -> DataFrame:
    """Per promotion: the unpaged total and its cards (a page of 8 from ``start``,
    or all of them when ``start`` is None)."""
    check_paging(start)
    ids = (cat.salespromotion.select(F.col("id").alias("sales_id"))
           .unionByName(cat.productsales.where(F.col("salesId").isNotNull())
                        .select(F.col("salesId").alias("sales_id")))
           .distinct())
    pages = _page(promotion_cards(cat, as_of, size, cateId), "sales_id", start, [F.desc("id")])
    return (ids.join(pages, "sales_id", "left")
            .select("sales_id", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
                    F.coalesce("products", empty_cards()).alias("products")))


def _variant_profiles(cat: Catalog) -> DataFrame:
    """Per variant of an existing product row: product, colour, stock rows,
    stock and a histogram of its size labels (a handful of entries)."""
    per_size = (cat.size_stock.where(F.col("variantId").isNotNull()).repartition("variantId")
                .groupBy("variantId", "size")
                .agg(F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_q")))
    stock = per_size.groupBy("variantId").agg(
        F.sum("_n").alias("vrows"), F.sum("_q").alias("vqty"),
        F.collect_list(F.struct(F.col("size"), F.col("_n").alias("n"))).alias("hist"))
    return (cat.variation.where(F.col("productId").isNotNull())
            .select(F.col("id").alias("variantId"), F.col("productId").alias("id"), "colorId")
            .join(stock, "variantId", "left"))


def _placed_cards(cat: Catalog, as_of) -> DataFrame:
    """What decides where a card stands in a filter's list: category, price in cents, colours
    in stock and, for the cards of one product, their ``turn``."""
    stocked = cat.size_stock.where(F.col("variantId").isNotNull()).select("variantId").distinct()
    colors = (cat.variation.where(F.col("productId").isNotNull())
              .select(F.col("id").alias("variantId"), F.col("productId").alias("id"), "colorId")
              .join(stocked, "variantId", "left_semi").groupBy("id").agg(F.collect_set("colorId").alias("colors")))
    # as newest_first() has it: highest discount first, then the sale price, then promoted cards
    turn = -2 * F.coalesce("d", F.lit(0)) + F.when(F.col("d").isNull(), 0).when(F.col("price") < 0, 1).otherwise(-1)
    return (cat.product.where(F.col("categoryId").isNotNull()).select("id", "categoryId", "price")
            .join(colors, "id").join(link_offers(cat, as_of), "id", "left")
            .select("id", "categoryId", (F.col("price") * 100).cast("bigint").alias("cents"), "colors",
                    turn.cast("bigint").alias("turn"), F.col("d").cast("int").alias("d"), "links"))


def _matching(cards: pa.Table, filters: pa.Table) -> Iterator[np.ndarray]:
    """For each filter, the numbers of the ``cards`` it lists, in its order."""
    no_price = np.iinfo(np.int64).min
    cents = cards["cents"].fill_null(no_price).to_numpy()
    ids, turn = cards["id"].to_numpy(), cards["turn"].to_numpy()
    colors = cards["colors"].combine_chunks()
    color, holder = colors.flatten().to_numpy(), np.repeat(np.arange(len(cards)), colors.value_lengths())
    orders = []
    for falling in (False, True):
        keys = np.where(cents == no_price, no_price, -cents) if falling else cents
        order = np.lexsort((turn, -ids, keys))
        orders.append((order, keys[order], {}))
    columns = [filters[c].to_pylist() for c in ("falling", "low", "high", "colors")]
    for falling, low, high, wanted in zip(*columns):
        order, keys, having = orders[falling]
        if falling:
            low, high = None if high is None else -high, None if low is None else -low
        # cards without a price come first, and meet no bound
        start = 0 if low is None and high is None else np.searchsorted(keys, no_price + 1 if low is None else low)
        end = len(keys) if high is None else np.searchsorted(keys, high, "right")
        found = order[start:end]
        if wanted:
            any_color = np.zeros(len(found), bool)
            for c in wanted:
                if c is not None and c not in having:
                    has = np.zeros(len(cards), bool)
                    has[holder[color == c]] = True
                    having[c] = has[order]
                if c is not None:
                    any_color |= having[c][start:end]
            found = found[any_color]
        yield found


def _count_cards(cards: pa.Table, filters: pa.Table) -> pa.Table:
    counts = [len(found) for found in _matching(cards, filters)] if len(cards) else [0] * len(filters)
    return pa.table({"list": filters["list"], "n": pa.array(counts, pa.int64())})


def _first_cards(cards: pa.Table, filters: pa.Table) -> pa.Table:
    """The cards that can stand at a filter's positions up to ``page_end``."""
    first = [np.empty(0, np.int64)]
    if len(cards):
        first = [found[:end] for found, end in zip(_matching(cards, filters), filters["page_end"].to_pylist())] or first
    of = np.repeat(np.arange(len(first)), [len(f) for f in first])
    rows = cards.select(["id", "cents", "turn", "d", "links"]).take(pa.array(np.concatenate(first)))
    return rows.add_column(0, "list", filters["list"].take(pa.array(of)))


def filter_requests_batch(cat: Catalog, as_of, requests: DataFrame) -> DataFrame:
    """Answer a table of filter-page requests in one job, as :func:`filter_products`
    would answer each.

    ``requests`` holds request_id, cateId, colors, sizes, sort, price_min, price_max,
    start and limit (NULL or empty lists mean no list). Requests with a negative or
    NULL start or limit are rejected and get no row.

    Requests that differ only in sizes and page share one list of cards. Lists and
    cards meet by category, where a list sends on its count and no more cards than its
    furthest page can show: all cards of all lists would grow with the requests times
    the catalogue. Stock is summed for the cards on a page only.
    """
    listed = lambda c, kind: F.array_sort(F.array_distinct(F.coalesce(c, F.array().cast(kind))))
    terms = ["cateId", "colors", "falling", "low", "high"]
    asked = requests.where((F.col("start") >= 0) & (F.col("limit") >= 0)).select(
        "request_id", "cateId", listed("colors", "array<bigint>").alias("colors"),
        listed("sizes", "array<int>").alias("sizes"),
        F.coalesce(F.col("sort") == F.lit("desc"), F.lit(False)).alias("falling"),
        F.ceil(F.col("price_min") * 100).cast("bigint").alias("low"), F.floor(F.col("price_max") * 100).cast("bigint").alias("high"),
        F.least(F.col("start"), F.lit(MAX_POSITION)).cast("bigint").alias("start"),
        F.least(F.col("limit"), F.lit(MAX_POSITION)).cast("bigint").alias("limit")).withColumn(
        "list", F.unhex(F.md5(F.to_json(F.struct(*terms)).cast("binary"))))
    placed = materialize_small(_placed_cards(cat, as_of))

    # a category of many cards is cut into blocks, and its lists meet each of them
    blocks = placed.groupBy("categoryId").agg(F.ceil(F.count(F.lit(1)) / CARD_BLOCK).cast("int").alias("blocks"))
    block = placed.join(F.broadcast(blocks), "categoryId").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    members = node_members(cat.category).join(blocks, "categoryId").select(
        F.col("scope_id").alias("cateId"), "categoryId", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))

    def met(lists: DataFrame, answer, schema: str) -> DataFrame:
        asks = lists.join(F.broadcast(members), "cateId")
        return (block.groupBy("categoryId", "block").cogroup(asks.groupBy("categoryId", "block"))
                .applyInArrow(answer, f"list binary, {schema}"))

    total = materialize_small(met(asked.select("list", *terms).distinct(), _count_cards, "n bigint")
                              .groupBy("list").agg(F.sum("n").alias("total")))
    shown = asked.join(total, "list").where((F.col("start") < F.col("total")) & (F.col("limit") > 0))
    lists = shown.groupBy("list", *terms).agg(F.max(F.col("start") + F.col("limit")).alias("page_end"))
    first = met(lists, _first_cards, "id bigint, cents bigint, turn bigint, d int, links bigint")
    price_key = F.when(F.col("falling"), -F.col("cents")).otherwise(F.col("cents"))
    ranked = number_small_groups(first.join(lists.select("list", "falling"), "list"), ["list"],
                                 [price_key.asc_nulls_first(), F.desc("id"), F.asc("turn")])
    on_page = (ranked.select("list", "position", "id", "d", "links")
               .join(shown.select("request_id", "list", "colors", "sizes", "start", "limit"), "list")
               .where((F.col("position") > F.col("start")) & (F.col("position") <= F.col("start") + F.col("limit"))))
    pages = (_with_stock(cat, on_page).join(card_products(cat), "id")
             .transform(lambda rows: priced(rows, F.col("qty") * F.coalesce("links", F.lit(1)), ["request_id", "position"]))
             .groupBy("request_id").agg(_ordered_cards().alias("products")))
    return (asked.select("request_id", "list").join(total, "list", "left")
            .join(pages, "request_id", "left")
            .select("request_id", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
                    F.coalesce("products", empty_cards()).alias("products")))


def _with_stock(cat: Catalog, rows: DataFrame) -> DataFrame:
    """``rows`` (``id``, ``colors``, ``sizes``) with ``color``, the product's variants, and ``qty``, the
    stock of those in ``colors``, each multiplied by its number of rows in ``sizes``, at least 1."""
    variants = _variant_profiles(cat).groupBy("id").agg(F.collect_list(F.struct("colorId", "vqty", "hist")).alias("variants"))

    def stock(v: Column) -> Column:
        matches = F.aggregate(F.filter(v["hist"], lambda h: F.array_contains("sizes", h["size"])),
                              F.lit(0).cast("bigint"), lambda n, h: n + h["n"])
        return v["vqty"] * F.greatest(F.lit(1).cast("bigint"), matches)

    picked = F.filter("variants", lambda v: v["vqty"].isNotNull() & (
        (F.size("colors") == 0) | F.coalesce(F.array_contains("colors", v["colorId"]), F.lit(False))))
    qty = F.when(F.size(picked) > 0, F.aggregate(picked, F.lit(0).cast("bigint"), lambda n, v: n + stock(v)))
    return rows.join(variants, "id").withColumn("color", F.size("variants")).withColumn("qty", qty).drop("variants", "colors", "sizes")


def cards_per_group(rows: DataFrame, key: str = "scope_id") -> DataFrame:
    """Numbered cards (with ``position``) collected per ``key`` in position order."""
    return rows.groupBy(key).agg(_ordered_cards().alias("products"))


def category_pages(cat: Catalog, as_of, start: int = 0, sort: str | None = "asc") -> DataFrame:
    """Per scope: the category header, the card total and one page of 8 by price.

    The page is what the filter page shows for the scope before any filter is
    set; scope 0 has no header.
    """
    check_paging(start)
    pages = _page(scoped_cards(cat, as_of), "scope_id", start, price_order(sort))
    header = cat.category.select(F.col("id").alias("scope_id"), "name", "text")
    return (scope_ids(cat.category).join(header, "scope_id", "left")
            .join(pages, "scope_id", "left")
            .select("scope_id", "name", "text",
                    F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
                    F.coalesce("products", empty_cards()).alias("products")))
