"""Declared schemas of the twelve catalogue and order tables.

Column names keep the shop's camelCase. Timestamps are wall-clock times
without a zone, money is DECIMAL(12,2) and discounts are whole percents.
"""

from pyspark.sql import types as T

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()
_MONEY = T.DecimalType(12, 2)
_TS = T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "category": _schema(("id", _L), ("parentsId", _L), ("name", _S), ("text", _S),
                        ("img", _S), ("visible", _I)),
    "color": _schema(("id", _L), ("name", _S)),
    "salespromotion": _schema(("id", _L), ("name", _S), ("discount", _I), ("visible", _I),
                              ("timeStart", _TS), ("timeEnd", _TS),
                              ("mobileBanner", _S), ("pcBanner", _S)),
    "collections": _schema(("id", _L), ("name", _S), ("visible", _I),
                           ("mobileBanner", _S), ("pcBanner", _S)),
    "product": _schema(("id", _L), ("name", _S), ("price", _MONEY), ("img", _S),
                       ("description", _S), ("categoryId", _L)),
    "variation": _schema(("id", _L), ("productId", _L), ("colorId", _L), ("thumbnail", _S)),
    "size_stock": _schema(("variantId", _L), ("size", _I), ("quantity", _L)),
    "variant_image": _schema(("id", _L), ("variantId", _L), ("url", _S)),
    "productsales": _schema(("productId", _L), ("salesId", _L)),
    "productcollection": _schema(("collectionId", _L), ("productId", _L)),
    "receipt": _schema(("id", _L), ("timeOrder", _TS)),
    "detailreceipt": _schema(("receiptId", _L), ("productId", _L), ("quantity", _L)),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Logs of the shop's pages and the live feed of order lines, stored beside the tables.
LOG_SCHEMAS: dict[str, T.StructType] = {
    "filter_log": _schema(("request_id", _L), ("cateId", _L), ("colors", T.ArrayType(_L)),
                          ("sizes", T.ArrayType(_I)), ("sort", _S), ("price_min", _MONEY),
                          ("price_max", _MONEY), ("start", _L), ("limit", _L)),
    "search_log": _schema(("id", _L), ("searchStr", _S), ("timeSearch", _TS)),
    "orderline_feed": _schema(("lineId", _L), ("receiptId", _L), ("timeOrder", _TS),
                              ("productId", _L), ("quantity", _L), ("timeArrived", _TS)),
}

# Tables whose first column is a unique, never-null row id.
ID_KEYED: tuple[str, ...] = ("category", "color", "salespromotion", "collections", "product",
                             "variation", "variant_image", "receipt")

# Natural key of every table, used to size repeated rows.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    **{name: ("id",) for name in ID_KEYED},
    "size_stock": ("variantId", "size"),
    "productsales": ("productId", "salesId"),
    "productcollection": ("collectionId", "productId"),
    "detailreceipt": ("receiptId", "productId"),
}

CARD_TYPE = T.StructType([
    T.StructField("id", _L), T.StructField("name", _S), T.StructField("price", _MONEY),
    T.StructField("img_url", _S), T.StructField("qty", _L), T.StructField("color", _L),
    T.StructField("promoted", T.BooleanType()), T.StructField("discount", _I),
    T.StructField("salePrice", T.DecimalType(16, 4)),
])

CARD_COLUMNS: tuple[str, ...] = tuple(f.name for f in CARD_TYPE.fields)
