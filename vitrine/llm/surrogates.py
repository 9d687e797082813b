"""Keyed surrogates for personal data in texts.

E-mail and network addresses, phone, card and account numbers, and names after a
title are replaced. The same entity gets the same surrogate in every document, in
whatever format it is written; two entities never share one, and no surrogate is an
entity of the corpus. Without the key, surrogates cannot be traced back.

Every word of a name has a surrogate of its own, so that a short form is part of the
full one, and is also replaced where it stands without a title in the same document.
Of a phone number, the last nine digits are replaced, which it has with and without
its country code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import row_key, stored

# Titles before a name, by the gender they tell.
MALE = "Mr|Sir|Herr|Monsieur|Señor|Sr|Господин"
FEMALE = "Mrs|Ms|Miss|Madam|Frau|Madame|Mme|Señora|Sra|Госпожа"
NEUTRAL = "Dr|Doctor|Prof|Professor|Доктор|Профессор"
TITLES = f"{MALE}|{FEMALE}|{NEUTRAL}"
# Words that may follow a title in a heading, and are no names where they stand alone.
COMMON = ("a an and as at but by for from he her his i if in is it my no not of on or our she so that the their "
          "they this to was we what when who with you your der die das und la le les el los et и в на не").split()

# Possessive and of limited length, so that a long unbroken run is read once.
EMAIL = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@"
         r"[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,20}+")
ADDRESS = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)"
# Digits that are no phone, card or account number: dates, years in a row, book numbers.
_YEAR = r"(?:1[5-9]|20)\d\d"
_PLAIN_DIGITS = (rf"\d{{4}}([-./])\d\d?\1\d\d?(?!\d)|\d\d?([-./])\d\d?\2{_YEAR}(?!\d)|{_YEAR}[ -]{{1,3}}{_YEAR}(?!\d)"
                 r"|97[89](?:[- ]?\d){10}(?!\w)")
NUMBER = (rf"(?<![\w.]|\d[-/]|ISBN[ :]{{1,2}})(?!{_PLAIN_DIGITS})"
          r"\+?\(?\d(?:[ ().-]{0,2}\d){8,18}(?!\w)")
_WORD = rf"(?!(?:{TITLES})\b)\p{{Lu}}[\p{{L}}'-]*\p{{L}}(?<!'s)"
_INITIALS = r"(?:\p{Lu}\. ?){0,3}"  # stay as they are
NAME = rf"\b(?:(?:{TITLES})\b\.? )+{_INITIALS}{_WORD}(?: {_WORD}){{0,2}}"
ENTITY = f"(?U)(?:{EMAIL}|{ADDRESS}|{NUMBER}|{NAME})"
_TITLE = rf"(?U)^(?:(?:{TITLES})\b\.? )+{_INITIALS}"

_HEX = "0123456789abcdef"
_LATIN, _CYRILLIC = "abdefghijklmnoprstuvz", "абдефгхийклмнопрстувз"


def describe(entity: Column) -> Column:
    """What kind of entity a text is, and its form without format: ``kind``, ``plain``.

    The plain form of a phone number is its last nine digits."""
    digits = F.regexp_replace(entity, "[^0-9]", "")
    name = F.regexp_replace(entity, _TITLE, "")
    script = F.when(name.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    titles = F.regexp_extract(entity, _TITLE, 0)
    gender = (F.when(titles.rlike(rf"(?U)\b(?:{FEMALE})\b"), "female")
              .when(titles.rlike(rf"(?U)\b(?:{MALE})\b"), "male").otherwise("neutral"))
    phone = (F.length(digits) < 13) | entity.rlike(r"^(?:\+|\(?00)")
    found = lambda kind, plain: F.struct(kind.alias("kind"), plain.alias("plain"))
    return (F.when(entity.contains("@"), found(F.lit("email"), F.lower(entity)))
            .when(entity.rlike(f"^{ADDRESS}$"), found(F.lit("address"), entity))
            .when(entity.rlike("^[+(0-9]") & phone, found(F.lit("phone"), F.substring(digits, -9, 9)))
            .when(entity.rlike("^[+(0-9]"), found(F.lit("number"), digits))
            .otherwise(found(F.concat_ws(" ", script, gender), F.lower(name))))


def _luhn(digits: Column) -> Column:
    """Sum of the digits, every second one from the right doubled; a card number's ends in 0."""
    return F.aggregate(F.split(F.reverse(digits), ""), F.struct(F.lit(0).alias("sum"), F.lit(0).alias("i")), lambda s, x: F.struct(
        (s["sum"] + F.when(s["i"] % 2 == 0, F.coalesce(x.try_cast("int"), F.lit(0)))
         .otherwise(F.coalesce((x.try_cast("int") * 2) % 10 + F.floor(x.try_cast("int") / 5).cast("int"), F.lit(0)))).alias("sum"),
        (s["i"] + 1).alias("i")))["sum"]


def surrogate(kind: Column, plain: Column, key: str, attempt: int) -> Column:
    """The keyed replacement of a plain form, of the same kind and plain itself."""
    draw = lambda text: F.sha2(F.concat(F.lit(f"{key}:{attempt}:"), kind, F.lit(":"), text), 256)
    code = draw(plain)
    digits, letters = F.translate(code, "abcdef", "012345"), F.translate(code, _HEX, "ghijklmnopqrstuv")
    # numbers keep their first digit, which tells the card's brand
    n = F.length(plain)
    number = F.concat(F.substring(plain, 1, 1), F.substring(digits, F.lit(2), n - 1))
    body = F.substring(number, F.lit(1), n - 1)
    check = F.pmod(F.lit(10) - _luhn(F.concat(body, F.lit("0"))) % 10, F.lit(10)).cast("string")
    number = F.when((n >= 13) & (_luhn(plain) % 10 == 0), F.concat(body, check)).otherwise(number)
    octets = [F.pmod(F.conv(F.substring(code, 2 * i + 1, 2), 16, 10).cast("int"), F.lit(254)) + 1 for i in range(4)]
    user = F.array_join(F.transform(F.split(F.substring_index(plain, "@", 1), ""), lambda c, i: F.when(
        c.rlike("[a-z]"), F.substring(letters, i % 64 + 1, F.lit(1))).when(
        c.rlike("[0-9]"), F.substring(digits, i % 64 + 1, F.lit(1))).otherwise(c)), "")
    longer = F.substring(letters, 1, 4 * attempt) if attempt else F.lit("")  # short names run out
    host = F.translate(F.substring(F.sha2(F.concat(F.lit(f"{key}:"), F.substring_index(plain, "@", -1)), 256), 1, 10),
                       _HEX, "ghijklmnopqrstuv")
    consonants = F.translate(code, _HEX, "bdfgklmnprstvzhj")
    vowels = F.translate(F.reverse(code), _HEX, "aeiouaeiouaeioua")
    part = lambda at: F.concat(*[F.substring(s, at + j, 1) for j in range(3 + attempt) for s in (consonants, vowels)],
                               F.when(kind.endswith("female"), "na").when(kind.endswith("neutral"), "r").otherwise("n"))
    name = F.when(kind.startswith("cyrillic"), F.translate(part(1), _LATIN, _CYRILLIC)).otherwise(part(1))
    return (F.when(kind == "email", F.concat(user, longer, F.lit("@"), host, F.lit(".example")))
            .when(kind == "address", F.concat_ws(".", *octets)).when(kind == "number", number)
            .when(kind == "phone", F.substring(digits, 1, 9)).otherwise(name))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``plain`` and ``surrogate`` of distinct entities, each with one of its own.

    Of the entities that draw one surrogate, the first keeps it; the others, and those
    that draw an entity of the corpus, draw again.
    """
    entities = rest = stored(entities.select("kind", "plain").distinct())
    taken, attempt = None, 0
    while not rest.isEmpty():
        drawn = rest.withColumn("surrogate", surrogate(F.col("kind"), F.col("plain"), key, attempt))
        free = drawn.join(entities.select("kind", F.col("plain").alias("surrogate")), ["kind", "surrogate"], "left_anti")
        if taken is not None:
            free = free.join(taken.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        won = free.groupBy("kind", "surrogate").agg(F.min("plain").alias("plain")).select("kind", "plain", "surrogate")
        taken = stored(won if taken is None else taken.unionByName(won))
        rest = stored(rest.join(taken, ["kind", "plain"], "left_anti"))
        attempt += 1
    return entities.withColumn("surrogate", F.lit("")) if taken is None else taken


def _written(entity: Column, kind: Column, plain: Column) -> Column:
    """A plain surrogate in the format of the entity that it replaces."""
    digits = F.regexp_replace(entity, "[^0-9]", "")
    plain = F.when(kind == "phone", F.concat(F.substring(digits, F.lit(1), F.length(digits) - 9), plain)).otherwise(plain)
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("i"))
    laid = F.aggregate(F.split(entity, ""), start, lambda s, c: F.when(c.rlike("^[0-9]$"), F.struct(
        F.concat(s["out"], F.substring(plain, s["i"], F.lit(1))).alias("out"), (s["i"] + 1).alias("i"))).otherwise(
        F.struct(F.concat(s["out"], c).alias("out"), s["i"].alias("i"))))["out"]
    capitals = entity == F.upper(entity)
    named = F.concat(F.regexp_extract(entity, _TITLE, 0), F.initcap(plain))
    return (F.when(kind.isin("number", "phone"), laid).when(kind == "address", plain)
            .when(kind == "email", F.when(capitals, F.upper(plain)).otherwise(plain)).otherwise(named))


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates for the entities in ``text``, and ``n_replaced``.

    Other columns and the text around entities stay as they are. Null and empty texts
    stay; repeated rows stay alike. The same ``key`` gives an entity the same
    surrogate in any run unless it had to draw again.
    """
    keyed = docs.select(row_key("doc_id", "text").alias("key"), F.struct(*docs.columns).alias("row"))
    found = F.regexp_extract_all("row.text", F.lit(ENTITY), F.lit(0))
    named = F.col("kind").rlike("male$|neutral$")
    words = F.split(F.regexp_replace("entity", _TITLE, ""), " ")
    # a title without a gender takes the one that the document gives the name elsewhere
    usual = F.min("kind").over(Window.partitionBy("key", "plain"))
    mentions = stored(keyed.where(F.col("row.text").rlike(f"[0-9@]|{TITLES}"))
                      .select("key", F.explode(F.array_distinct(found)).alias("entity"))
                      .select("key", "entity", describe(F.col("entity")).alias("d")).select("key", "entity", "d.*").distinct()
                      .select("key", "entity", "kind", F.posexplode(F.split("plain", " ")).alias("part", "plain"))
                      .withColumn("usual", usual)
                      .withColumn("kind", F.when(F.col("kind").endswith("neutral"), F.col("usual")).otherwise(F.col("kind")))
                      .withColumn("word", F.when(named, F.get(words, F.col("part")))))
    given = stored(mentions.join(assign_surrogates(mentions, key), ["kind", "plain"]))
    whole = F.array_join(F.sort_array(F.collect_list(F.struct("part", "surrogate")))["surrogate"], " ")
    titled = (given.groupBy("key", "entity").agg(F.min("kind").alias("kind"), whole.alias("surrogate"))
              .select("key", "entity", _written(F.col("entity"), F.col("kind"), F.col("surrogate")).alias("new"), F.lit(False).alias("alone")))
    alone = (given.where(named & (F.col("kind") == F.col("usual")) & ~F.col("plain").isin(COMMON))
             .select("key", "surrogate", F.explode(F.array("word", F.upper("word"))).alias("entity"))
             .select("key", "entity", F.when(F.col("entity") == F.upper("entity"), F.upper("surrogate"))
                     .otherwise(F.initcap("surrogate")).alias("new"))
             # two names can have the same capitals
             .groupBy("key", "entity").agg(F.min("new").alias("new"), F.lit(True).alias("alone")))
    written = titled.union(alone).groupBy("key").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "new"))).alias("written"),
        F.sort_array(F.collect_list(F.when(F.col("alone"), F.col("entity"))), asc=False).alias("names"))
    pattern = F.when(F.size("names") > 0, F.concat(F.lit(ENTITY[:-1] + r"|\b(?:"), F.array_join("names", "|"), F.lit(r")\b)"))
                     ).otherwise(F.lit(ENTITY))
    found = F.regexp_extract_all("row.text", pattern, F.lit(0))
    around = F.split("row.text", pattern, -1)
    text = F.array_join(F.transform(around, lambda s, i: F.concat(
        s, F.coalesce(F.col("written")[F.get(found, i)], F.lit("")))), "")
    some = F.col("written").isNotNull()
    # a row per text with entities is too much for a broadcast, whatever its estimated size
    return keyed.join(written.hint("merge"), "key", "left").select(
        *[F.when(some, text).otherwise(F.col("row.text")).alias(c) if c == "text" else F.col(f"row.`{c}`")
          for c in docs.columns], F.when(some, F.size(found)).otherwise(0).alias("n_replaced"))
