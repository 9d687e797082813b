"""Products stored with all that the filter page needs, clustered by category and price.

A filter request sums the stock of one category's products. From the catalogue's own
tables that takes a pass over all variants, stock rows and promotion links. Here each
listable product is stored once with its variants, their stock and its links in the row,
in a folder per category whose files follow each other in price. A request then reads
the files of its category that hold its prices, and joins nothing. An index of name
fragments finds the products that a search matches.

Write both again when products, variants, stock or links change. Promotions and
categories are read at request time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from vitrine.functions.pricing import SALE_PRICE_TYPE, running_promotions
from vitrine.functions.ranking import price_order
from vitrine.functions.scope import node_members
from vitrine.functions.text import GRAM, contains_pattern, name_grams
from vitrine.operators.cards import card_products, priced
from vitrine.operators.listings import check_paging, found_cards, page_with_total, price_bounded
from vitrine.sources.catalog import Catalog
from vitrine.sources.schemas import CARD_COLUMNS

#: Folders that the fragments of names are spread over.
_FOLDERS = 64
#: What orders cards of one price, each descending.
_CARD_ORDER = {"id": "bigint", "discount": "int", "salePrice": SALE_PRICE_TYPE, "promoted": "boolean"}
_STOCK = "array<struct<size:int,quantity:bigint>>"


def shelves(cat: Catalog) -> DataFrame:
    """Every product with a stock row: card columns, ``categoryId``, ``variants`` and promotion ``links``."""
    stock = (cat.size_stock.where(F.col("variantId").isNotNull()).groupBy(F.col("variantId").alias("v"))
             .agg(F.collect_list(F.struct("size", "quantity")).alias("stock")))
    variants = (cat.variation.where(F.col("productId").isNotNull()).join(stock, F.col("id") == F.col("v"), "left")
                .groupBy(F.col("productId").alias("id"))
                .agg(F.collect_list(F.struct("colorId", F.coalesce("stock", F.array().cast(_STOCK)).alias("stock"))).alias("variants"))
                .where(F.exists("variants", lambda v: F.size(v.stock) > 0)))
    links = (cat.productsales.where(F.col("productId").isNotNull()).groupBy(F.col("productId").alias("id"))
             .agg(F.collect_list(F.struct("salesId")).alias("links")))
    return card_products(cat, "categoryId").join(variants, "id").join(links, "id", "left")


def write_shelves(cat: Catalog, path: str) -> DataFrame:
    """Write :func:`shelves` to ``path``, in place of what is there."""
    (shelves(cat).repartitionByRange("categoryId", "price", "id").sortWithinPartitions("categoryId", "price")
     .write.mode("overwrite").partitionBy("categoryId").parquet(path))
    return read_shelves(cat, path)


def read_shelves(cat: Catalog, path: str) -> DataFrame:
    return cat.spark.read.schema(
        "id bigint, name string, price decimal(12,2), img_url string, "
        f"variants array<struct<colorId:bigint,stock:{_STOCK}>>, links array<struct<salesId:bigint>>, categoryId bigint").parquet(path)


def _sum(values: Column) -> Column:
    """Sum of an array's values other than NULL; NULL if there is none."""
    return F.aggregate(values, F.lit(None).cast("bigint"), lambda total, x: F.coalesce(total + x, total, x))


def _stock_of(variants: Column, colors: Sequence[int], sizes: Sequence[int], corrected: bool) -> tuple[Column, Column]:
    """Variants that count, and their stock: listed ``sizes`` weigh it or, ``corrected``, restrict it."""
    if colors:
        variants = F.filter(variants, lambda v: F.coalesce(v.colorId.isin(list(colors)), F.lit(False)))
    listed = lambda rows: F.filter(rows, lambda r: F.coalesce(r.size.isin(list(sizes)), F.lit(False)))
    own = (lambda v: listed(v.stock)) if sizes and corrected else (lambda v: v.stock)
    weight = (lambda v: F.greatest(F.lit(1), F.size(listed(v.stock)))) if sizes and not corrected else (lambda v: F.lit(1))
    counted = F.filter(variants, lambda v: F.size(own(v)) > 0)
    return counted, _sum(F.transform(counted, lambda v: _sum(own(v)["quantity"]) * weight(v)))


def shelf_cards(cat: Catalog, products: DataFrame, as_of, colors: Sequence[int] = (), sizes: Sequence[int] = (), *,
                corrected: bool = False) -> DataFrame:
    """Priced cards of rows of the shelves, as ``cards.cards`` gives them for the same products."""
    running = running_promotions(cat.salespromotion, as_of).select("salesId", "discount").collect()
    counted, qty = _stock_of(F.col("variants"), colors, sizes, corrected)
    listed = products.where(F.size(counted) > 0).withColumn("qty", qty).withColumn("color", F.size("variants"))
    none = F.lit(None).cast("int")
    discount = F.create_map(*[F.lit(x) for r in running for x in (r.salesId, r.discount)]).cast("map<bigint,int>") if running else None
    offers = F.transform(F.coalesce("links", F.array(F.struct(F.lit(None).cast("bigint").alias("salesId")))),
                         lambda x: none if discount is None else F.try_element_at(discount, x.salesId))
    if corrected:
        return priced(listed.withColumn("d", F.array_max(offers)), F.col("qty"))
    each = listed.withColumn("offers", offers).withColumn("d", F.explode(F.array_distinct("offers")))
    return priced(each, F.col("qty") * F.size(F.filter("offers", lambda x: x.eqNullSafe(F.col("d")))))


def _listed_under(cat: Catalog, stored: DataFrame, cateId: int) -> DataFrame:
    """Stored products that list under a node, read from the folders of its categories alone."""
    members = node_members(cat.category).where(F.col("scope_id") == F.lit(cateId)).select("categoryId").collect()
    return stored.where(F.col("categoryId").isin([r[0] for r in members]))


def filter_shelves(cat: Catalog, stored: DataFrame, as_of, cateId: int, colors: Sequence[int] = (), sizes: Sequence[int] = (),
                   sort: str | None = None, price_min=None, price_max=None, start: int = 0, limit: int = 8, *,
                   corrected: bool = False) -> DataFrame:
    """The result of ``listings.filter_products`` for the same request, from ``stored`` shelves.

    The node's categories and the running promotions, two small tables of fixed size,
    are looked up first, so that Spark can skip the folders of all other categories.
    """
    check_paging(start, limit)
    products = price_bounded(_listed_under(cat, stored, cateId), price_min, price_max)
    return page_with_total(shelf_cards(cat, products, as_of, colors, sizes, corrected=corrected), sort, start, limit)


def _folder(fragment: Column) -> Column:
    return F.pmod(F.xxhash64(fragment), F.lit(_FOLDERS)).cast("int")


def write_name_index(stored: DataFrame, path: str) -> None:
    """Index the names of ``stored`` shelves by their fragments of three characters.

    A name is stored with each of its fragments, sorted by fragment in folders, along with
    the number of names that each fragment has. ``path`` must be new.
    """
    names = stored.where(F.col("name").isNotNull()).select("id", "categoryId", "name", F.explode(
        name_grams(F.lower("name"), GRAM)).alias("fragment")).withColumn("folder", _folder(F.col("fragment")))
    (names.repartitionByRange("folder", "fragment", "id").sortWithinPartitions("folder", "fragment")
     .write.partitionBy("folder").parquet(f"{path}/names"))
    (names.groupBy("folder", "fragment").agg(F.count("*").alias("names")).repartitionByRange("folder", "fragment")
     .sortWithinPartitions("folder", "fragment").write.parquet(f"{path}/counts"))


def matching_names(cat: Catalog, index_dir: str, pattern: str) -> DataFrame | None:
    """``id`` and ``categoryId`` of the indexed names that contain ``pattern``; None without a fragment to look up.

    Whatever the pattern has between wildcards must occur in a matching name, so only the
    names of its rarest fragment are read.
    """
    runs = F.split(F.lower(F.lit(pattern)), "[%_]")
    fragments = [r[0] for r in cat.spark.range(1).select(F.explode(F.array_distinct(F.flatten(
        F.transform(runs, lambda r: name_grams(r, GRAM)))))).collect()]
    if not fragments:
        return None
    counts = cat.spark.read.parquet(f"{index_dir}/counts").where(F.col("fragment").isin(fragments))
    known = {r.fragment: (r.names, r.fragment, r.folder) for r in counts.collect()}
    _, rarest, folder = min((known.get(f, (0, f, -1)) for f in fragments))  # a fragment no name has: no folder
    names = cat.spark.read.schema("id bigint, categoryId bigint, name string, fragment string, folder int").parquet(f"{index_dir}/names")
    return (names.where((F.col("folder") == folder) & (F.col("fragment") == rarest))
            .where(contains_pattern(F.col("name"), pattern)).select("id", "categoryId"))


def search_shelves(cat: Catalog, stored: DataFrame, index_dir: str, as_of, pattern: str, n: int = 10, *,
                   corrected: bool = False) -> DataFrame:
    """The result of ``listings.search_products`` for the same search, by way of the name index.

    A pattern without three characters in a row is compared with all names on the shelves.
    """
    check_paging(None, n)
    matches = matching_names(cat, index_dir, pattern)
    if matches is None:
        products = stored.where(contains_pattern(F.col("name"), pattern))
    else:
        own = matches.select(F.col("id").alias("i"), F.col("categoryId").alias("c"))
        # the category lets Spark skip the folders without a match
        products = stored.join(own, F.col("categoryId").eqNullSafe(F.col("c")) & (F.col("id") == F.col("i")), "left_semi")
    return found_cards(shelf_cards(cat, products, as_of, corrected=corrected), pattern, n, corrected)


def next_cards(cat: Catalog, stored: DataFrame, as_of, cateId: int, after: Row | None = None, colors: Sequence[int] = (),
               sizes: Sequence[int] = (), sort: str | None = None, price_min=None, price_max=None, limit: int = 8, *,
               corrected: bool = False) -> DataFrame:
    """The ``limit`` cards that follow the card ``after`` in the filter page's order, the first ones without it.

    Give the last row of one page as ``after`` of the next. Instead of sorting and skipping
    all cards before it, a page starts at that card's price in files sorted by price, so the thousandth page
    costs no more than the first. The rows hold the card and ``promoted``, the last part of their order.
    """
    check_paging(0, limit)
    products = price_bounded(_listed_under(cat, stored, cateId), price_min, price_max)
    if after is not None:
        price = F.col("price")
        if after["price"] is None:  # NULL prices come first
            same, beyond = price.isNull(), price.isNotNull()
        else:
            same = price == F.lit(after["price"])
            beyond = price < F.lit(after["price"]) if sort == "desc" else price > F.lit(after["price"])
        products = products.where(beyond | (same & (F.col("id") <= F.lit(after["id"]))))
    listed = shelf_cards(cat, products, as_of, colors, sizes, corrected=corrected)
    if after is not None:  # a product's later cards have smaller values
        last = F.struct(*[F.lit(after[c]).cast(kind).alias(c) for c, kind in _CARD_ORDER.items()])
        listed = listed.where(beyond | (same & (F.struct(*_CARD_ORDER) < last)))
    return listed.select(*CARD_COLUMNS, "promoted").orderBy(*price_order(sort)).limit(limit)
