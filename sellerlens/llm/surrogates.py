"""Replaces personal data in texts by made-up data of the same kind.

E-mail addresses, telephone, card, bank account and social security numbers,
IP addresses and names after a title or a well-known given name are found by
pattern; the names are then replaced wherever else the same text has them. A replacement is drawn
from a keyed hash of the original, so the same person or number gets the same
replacement in every document and spelling (letter case, separators, with or
without a first name), while only the holder of the key can repeat the draw.

It keeps the form: separators, letter case, country codes, leading zeros of
telephone numbers and top-level domains stay; digits become digits and letters become letters of the same
script; names keep their title, gender, particles (van, de la) and script, and initials
become other initials. Replacements are checked
over the whole corpus: where two originals would share one, or one would be a
real value from the texts, it is drawn again. Each further draw has more room:
names get longer at once, other values by one character every eighth draw, so
however many originals there are, each finds a replacement.

Everything runs as column expressions and joins. A null text stays null, and
repeated rows are treated alike.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.llm import spans
from sellerlens.llm.staging import store

TITLES = {
    "m": ("Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "Don", "г-н", "господин"),
    "f": ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Mlle", "Señora", "Sra", "Doña", "г-жа", "госпожа", "Dra", "Doctora", "Profesora", "Professorin"),
    "n": ("Dr", "Prof", "Doctor", "Doktor", "Docteur", "Professor", "Professeur", "Profesor", "доктор", "профессор"),
}
GIVEN = {
    "m-latin": "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leon Martin Nils Oscar Paul Robert Simon Tom Victor",
    "f-latin": "Anna Berta Clara Diana Emma Flora Greta Helen Irene Julia Karin Laura Maria Nina Olga Paula Rosa Sofia Tessa Vera",
    "n-latin": "Alex Andrea Charlie Chris Dominique Eden Jean Kim Luca Maxime Nico Noa Robin Sam Sascha Toni",
    "m-cyrillic": "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Максим Павел Роман Степан",
    "f-cyrillic": "Анна Вера Галина Дарья Елена Зоя Ирина Ксения Мария Нина Ольга Полина",
    "n-cyrillic": "Валя Женя Мика Саша Слава Шура",
}
# Surnames are made of beginnings, middles and endings.
SURNAME = {
    "latin": ("Bar Cor Dal Fen Gar Hol Kel Lan Mor Nor Pel Ros San Tar Var Wel", "a e i o u an en in on er ar il", "berg ley man ner ros sen ton vik well den"),
    "cyrillic": ("Бар Вол Гор Дан Зар Кор Лаб Мор Нор Пал Рос Сав", "а е и о ан ен ин ар", "ков лев нин ров син шин"),
}
_TITLE = "|".join(t for titles in TITLES.values() for t in sorted(titles, key=len, reverse=True))
# "Herr Prof. Dr. " and the like.
_TITLES = rf"(?:{_TITLE})\.? (?:(?:{'|'.join(TITLES['n'])})\.? )*+"
# Where a title or given name can begin; this spares most places the long lists.
_START = r"(?=[\p{Lu}гдп])(?<!\p{L})"
_GIVEN = "|".join(sorted(" ".join(GIVEN.values()).split(), key=len, reverse=True))
# The 's of "Smith's" is no part of the name.
_NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}\p{L}*(?:['’-](?!s(?!\p{L}))\p{L}+)*"
_CAPITALS = r"(?:\p{Lu}['’])?\p{Lu}{2,}"
# Initials and particles, as in "J. R. van der Berg".
_BEFORE = r"(?:\p{Lu}\. ?)*+(?:(?:van|von|vom|zu|der|den|ten|ter|de|del|della|di|da|do|dos|du|la|le|el|al|bin) )*+"
_IP = r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
# A digit of a telephone number with what may stand before it; an IP address is no part of the number.
_DIGIT = rf"\)?(?:[ -](?!{_IP})|\.)?\(?\d"
# How many digits follow the country code, where all numbers of a country (or all its mobile numbers) have the same.
_LENGTHS = {
    9: r"31|33|34|41|48|56|351|375|380",
    10: r"1|7|44|52|57|58|49(?=\D{0,2}1[67])",
    11: r"49(?=\D{0,2}15)",
}
# Complete forms come first, so that a number ends before the next one.
_ABROAD = "|".join(
    [rf"(?:{codes})(?: ?\(0\))?(?:{_DIGIT}){{{n}}}(?!\d)" for n, codes in _LENGTHS.items()]
    + [
        r"\d{8,15}(?!\d)",
        r"\d{1,3}(?: ?\(0\))?[ .-]?\(?\d{1,5}\)?[ .-]\d{6,9}(?:-\d{1,4})?(?!\d)",
        rf"\d{{1,3}}(?:{_DIGIT}){{10}}(?!\d)",
        rf"\d{{1,3}}(?:(?:[ -](?!{_IP})|\.)?\(?\d{{1,4}}\)?){{2,5}}(?!\d)",
    ]
)
# Numbers as dialled within a country: after a leading 0, or nine digits from 6 on. The latter also
# look like amounts, which have a currency, decimals or a group more or less beside them.
_INLAND = "|".join(
    [
        r"0[1-9](?:[ .-]\d\d){4}(?!\d)",
        r"0[1-9]\d\)?[ -]\d{4}[ -]\d{4}(?!\d)",
        r"0[1-9]\d\d\)?[ -]\d{3}[ -]\d{3,4}(?!\d)",
        r"0[1-9]\d{1,3}\)?(?: ?[/-] ?| )(?:\d{5,8}(?:-\d{1,4})?|\d{3}[ -]\d\d[ -]\d\d|\d\d(?:[ -]\d\d){2,3})(?!\d)",
        r"[6-9]\d\d(?: \d\d){3}(?!\d)",
        r"(?<![$€£] ?)(?<!(?<!\d[ -]?)\d{1,3} )[6-9]\d\d(?: \d{3} \d{3}|-\d{3}-\d{3})(?![.,]?\d| \d{3}(?! ?\d)| ?(?:[$€£%]|EUR|USD|[Ee]uro|[Dd][oó]l))",
    ]
)
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+){1,126}",
    "name": rf"{_START}(?:{_TITLES}(?:{_BEFORE}{_NAME}(?: {_BEFORE}{_NAME})?|{_BEFORE}{_CAPITALS}(?: {_BEFORE}{_CAPITALS})?)|(?:{_GIVEN}) {_BEFORE}{_NAME})(?!\p{{L}})",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d)",
    # Only some issuers have cards of more than 16 digits.
    "card": r"(?<![\p{L}\p{N}])(?:\d{13,19}|(?:5[0678]|6[237])\d\d(?:[ -]\d{4}){3}[ -]\d{1,3}|\d{4}(?:[ -]?\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?![\p{L}\p{N}])",
    "ssn": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}])",
    "phone": rf"(?<![\p{{L}}\p{{N}}])(?:\+(?:{_ABROAD})|\(\d{{3}}\) ?\d{{3}}[ .-]\d{{4}}|\d{{3}}[ .-]\d{{3}}[ .-]\d{{4}}|(?<!\d[.,:/-])(?:{_INLAND}))(?!\d)",
}
# Card numbers in any other groups, as long as no group begins a value of its own.
_OWN = "|".join(PATTERNS[kind] for kind in ("ip", "card", "ssn", "phone"))
PATTERNS["card, grouped"] = rf"(?<![\p{{L}}\p{{N}}])\d(?:(?:[ -](?!{_OWN}))?\d){{12,18}}(?![\p{{L}}\p{{N}}])"
ANY = "|".join(PATTERNS.values())
# A cheap test that every text with a match passes.
HINT = rf"[0-9@]|{_START}(?:{_TITLE}|{_GIVEN})"
INITIALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZАБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"


def _pick(words: str, number: Column) -> Column:
    words = words.split()
    return F.element_at(F.array(*map(F.lit, words)), (number % len(words) + 1).cast("int"))


def _other_initials(key: str) -> str:
    """``INITIALS`` in an order fixed by the key, each script on its own."""
    return "".join(sorted(INITIALS, key=lambda c: (c > "Z", hashlib.sha256(f"{key}\n{c}".encode()).digest())))


def _draw(key: str, attempt: Column) -> Column:
    """64 numbers from 0 to 255, fixed by key, kind, original and attempt."""
    digest = F.sha2(F.concat_ws("\n", F.lit(key), "kind", "stem", "body", attempt), 512)
    return F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.conv(F.substr(digest, i * 2 + 1, F.lit(2)), 16, 10).cast("int"))


def _replacement(key: str, attempt: Column) -> Column:
    """What stands for ``body``, by kind."""
    n = F.col("drawn")

    def letter(c: Column, i: Column) -> Column:
        v = F.get(n, i % 64)
        return (
            F.when(c.rlike("[0-9]"), (v % 10).cast("string"))
            .when(c.rlike(r"\p{IsCyrillic}"), F.substr(F.lit("абвгдежзиклмнопрстуфхцчшэюя"), v % 27 + 1, F.lit(1)))
            .when(c.rlike(r"\p{L}"), F.char(v % 26 + 97))
            .otherwise(c)
        )

    longer = F.slice(n, F.lit(33), F.floor(attempt / 8).cast("int"))
    more = F.transform(longer, lambda v: F.when(F.col("kind") == "email", F.char(v % 26 + 97)).otherwise((v % 10).cast("string")))
    masked = F.array_join(F.concat(F.transform(F.split("body", ""), letter), more), "")
    octets = F.array_join(F.transform(F.slice(n, 1, 4), lambda v: (v % 254 + 1).cast("string")), ".")
    out = F.when(F.col("kind") == "ip", octets)
    for group, names in GIVEN.items():
        # A second draw joins two names, a third one three.
        joined = F.array_join(F.transform(F.slice(n, F.lit(1), attempt + 1), lambda v: _pick(names, v)), "-")
        out = out.when(F.col("kind") == f"given-{group}", F.lower(joined))
    for script, (heads, middles, ends) in SURNAME.items():
        middle = F.array_join(F.transform(F.slice(n, F.lit(2), attempt + 1), lambda v: _pick(middles, v)), "")
        out = out.when(F.col("kind") == f"surname-{script}", F.lower(F.concat(_pick(heads, n[0]), middle, _pick(ends, n[63]))))
    return out.otherwise(masked)


def entity_parts(entities: DataFrame) -> DataFrame:
    """(entity, place, kind, before, stem, body, tail, shown): the parts of each entity that are replaced.

    ``stem`` and ``tail`` stay; ``shown`` is the spelling between them and
    ``body`` its letters and digits in lower case. ``before`` holds the
    initials and particles before a name. Russian surnames have the form for
    men as their body and the ending for women as their tail, so that a couple
    still shares its name.
    """
    e = F.col("entity")
    kind = F.coalesce(*(F.when(e.rlike(rf"^(?:{p})$"), F.lit(k.split(",")[0])) for k, p in PATTERNS.items()), F.lit("other"))
    stem = F.when(F.col("type") == "phone", F.regexp_extract(e, r"^(?:\+\d{1,3}(?=\D)|0)", 0)).when(F.col("type") == "iban", F.substr(e, F.lit(1), F.lit(2))).otherwise("")
    tail = F.when(F.col("type") == "email", F.regexp_extract(e, r"\.[^.]*$", 0)).otherwise("")
    script = F.when(e.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    gender = F.lit("m")
    for g in ("n", "f"):
        given = " ".join(names for group, names in GIVEN.items() if group.startswith(g)).split()
        gender = F.when(e.rlike(rf"^(?:{'|'.join([*TITLES[g], *given])})(?!\p{{L}})"), g).otherwise(gender)
    called = F.regexp_replace(e, f"^{_TITLES}", "")
    each = rf"({_BEFORE})({_NAME}|{_CAPITALS})"
    before, words = (F.regexp_extract_all(called, F.lit(each), F.lit(group)) for group in (1, 2))

    def part(kind: Column, stem: Column, shown: Column, tail: Column, before: Column, base: Column | None = None) -> Column:
        body = F.when(kind == "ip", shown).otherwise(F.lower(F.regexp_replace(shown if base is None else base, r"[^\p{L}\p{N}]", "")))
        return F.struct(
            kind.alias("kind"), before.alias("before"), stem.alias("stem"), body.alias("body"), tail.alias("tail"), shown.alias("shown")
        )

    none = F.lit("")
    last = F.try_element_at(words, F.lit(-1))
    of_woman = (script == "cyrillic") & ((gender == "f") | last.rlike("(?iu)(?:[оеё]в|[иы]н)а$|ская$"))
    base = F.when(script == "cyrillic", F.regexp_replace(last, "(?iu)(?<=[оеё]в|[иы]н)а$|(?<=ск)(?:ая|ий|ой)$", "")).otherwise(last)
    surname = part(F.concat(F.lit("surname-"), script), none, last, F.when(of_woman, "а").otherwise(""), F.try_element_at(before, F.lit(-1)), base)
    given = part(F.concat_ws("-", F.lit("given"), gender, script), none, F.get(words, F.lit(0)), none, F.get(before, F.lit(0)))
    middle = F.substr(e, F.length(stem) + 1, F.length(e) - F.length(stem) - F.length(tail))
    parts = F.when(F.col("type") == "name", F.when(F.size(words) > 1, F.array(given, surname)).otherwise(F.array(surname)))
    parts = parts.otherwise(F.array(part(F.col("type"), stem, middle, tail, none)))
    parts = entities.withColumn("type", kind).select("entity", F.posexplode(parts).alias("place", "part")).select("entity", "place", "part.*")
    # A given name after a neutral title has the gender that it has after others.
    known = parts.where(F.col("kind").rlike("^given-[mf]")).groupBy("body").agg(F.min("kind").alias("known"))
    kind = F.when(F.col("kind").startswith("given-n"), F.coalesce("known", "kind")).otherwise(F.col("kind"))
    return parts.join(known, "body", "left").select("entity", "place", kind.alias("kind"), "before", "stem", "body", "tail", "shown")


def distinct_replacements(parts: DataFrame, key: str) -> DataFrame:
    """(kind, stem, body, new) with a ``new`` for every body that no other body of its kind has or gets."""
    bodies = store(parts.select("kind", "stem", "body").distinct(), "bodies")
    state = bodies.withColumn("attempt", F.lit(0))
    first = Window.partitionBy("kind", "stem", "new").orderBy("attempt", "body")
    real = bodies.select("kind", "stem", F.col("body").alias("new"), F.lit(True).alias("real"))
    while True:
        drawn = state.withColumn("drawn", _draw(key, F.col("attempt"))).withColumn("new", _replacement(key, F.col("attempt"))).drop("drawn")
        clash = (F.row_number().over(first) > 1) | F.coalesce("real", F.lit(False))
        checked = store(drawn.join(real, ["kind", "stem", "new"], "left").withColumn("clash", clash).drop("real"), "drawn")
        if checked.where("clash").isEmpty():
            return checked.select("kind", "stem", "body", "new")
        state = checked.select("kind", "stem", "body", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def _shown_again(shown: Column, new: Column) -> Column:
    """``new`` in the spelling of ``shown``: its separators and its capitals; what is longer follows at the end."""
    chars = F.split(shown, "")

    def place(c: Column, i: Column) -> Column:
        at = F.length(F.regexp_replace(F.substr(shown, F.lit(1), i + 1), r"[^\p{L}\p{N}]", ""))
        fresh = F.substr(new, at, F.lit(1))
        return F.when(~c.rlike(r"[\p{L}\p{N}]"), c).when(c.rlike(r"\p{Lu}"), F.upper(fresh)).otherwise(fresh)

    extra = F.substr(new, F.length(F.regexp_replace(shown, r"[^\p{L}\p{N}]", "")) + 1)
    return F.concat(F.array_join(F.transform(chars, place), ""), extra)


def _as_name(shown: Column, new: Column) -> Column:
    """``new`` with capitals as in ``shown``."""
    return F.when(shown.rlike(r"^\p{Lu}{2,}$"), F.upper(new)).otherwise(F.initcap(new))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with made-up personal data in ``text``, plus ``n_replaced``, the number of places.

    ``key`` is the secret that fixes the replacements. Only documents that hold
    personal data are written and joined to their replacements; all others go
    by unmoved. Other columns may have any names; an ``n_replaced`` is replaced.
    """
    docs = docs.drop("n_replaced")
    concerned = F.coalesce(F.col("text").rlike(HINT) & F.col("text").rlike(ANY), F.lit(False))
    # Read back from files, the last join can split the rows of a text with very many copies.
    holding = store(docs.where(concerned).select(F.xxhash64("text").alias("row"), F.struct("*").alias("doc")), "holding")
    found, gaps = spans.pieces(F.col("doc.text"), ANY)
    held = store(holding.select("row", F.explode(F.array_distinct(found)).alias("entity")).distinct(), "entities")
    parts = store(entity_parts(held.select("entity").distinct()), "parts")
    name = F.col("kind").rlike("^(given|surname)")
    new_name = F.concat("new", "tail")
    shown = F.when(name, _as_name(F.col("shown"), new_name)).when(F.col("kind") == "ip", F.col("new")).otherwise(
        F.concat("stem", _shown_again(F.col("shown"), F.col("new")), "tail")
    )
    title = F.when(name, F.regexp_extract("entity", f"^{_TITLES}", 0)).otherwise("")
    called = F.when(name, F.struct(F.lower("shown").alias("word"), "kind", new_name.alias("new")))
    before = F.translate("before", INITIALS, _other_initials(key))
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "text"))), lambda p: p["text"]), " ")
    made = (
        parts.join(distinct_replacements(parts, key), ["kind", "stem", "body"])
        .select("entity", "place", F.concat(before, shown).alias("text"), title.alias("title"), called.alias("called"))
        .groupBy("entity")
        .agg(F.concat(F.first("title"), whole).alias("made"), F.collect_list("called").alias("called"))
    )
    by_row = held.join(made, "entity").groupBy("row").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "made"))).alias("made"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("called")))).alias("called"),
    )
    by_row = store(by_row, "replacements")
    # A word that is both a given name and a surname in a text counts as the surname, which sorts last.
    last = F.filter("called", lambda c, i: ~c["word"].eqNullSafe(F.get("called", i + 1)["word"]))
    by_row = by_row.select("row", "made", F.map_from_entries(F.transform(last, lambda c: F.struct(c["word"], c["new"]))).alias("names"))
    # Replacements grow with the corpus, so they are never broadcast.
    changing = holding.join(by_row.hint("merge"), "row", "left")
    # The names found are also replaced where they stand alone, longer ones first.
    words = F.array_join(F.sort_array(F.map_keys("names"), asc=False), "|")
    alone = F.when(F.size("names") > 0, F.concat(F.lit(r"|(?<![\p{L}\p{N}])(?=\p{Lu})(?iu:"), words, F.lit(r")(?![\p{L}\p{N}])"))).otherwise("")
    found, gaps = spans.pieces(F.col("doc.text"), F.concat(F.lit(ANY), alone))

    def made_up(f: Column) -> Column:
        return F.coalesce(F.try_element_at("made", f), _as_name(f, F.try_element_at("names", F.lower(f))), f)

    changed = F.array_join(F.zip_with(gaps, found, lambda g, f: F.concat(g, made_up(f))), "")
    read = F.aggregate(F.zip_with(gaps, found, lambda g, f: F.length(g) + F.length(f)), F.lit(0), lambda s, x: s + x)
    text = F.coalesce(F.concat(changed, F.substr("doc.text", read + 1)), "doc.text")
    changing = changing.select(
        *((text if c.lower() == "text" else F.col("doc")[c]).alias(c) for c in docs.columns), F.size(found).cast("long").alias("n_replaced")
    )
    return changing.union(docs.where(~concerned).withColumn("n_replaced", F.lit(0).cast("long")))
