"""Field rules over flattened cards and listing texts, as native Spark columns.

Regular expressions carry ``(?iU)`` where they must ignore case: Java's
``UNICODE_CHARACTER_CLASS`` makes ``\\s``, ``\\d`` and case folding Unicode-aware
(so ``Ă`` matches ``ă`` and NBSP counts as white space).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from listing_lake.profile import DEFAULT_PROFILE, SiteProfile

# Room-count enum words of the embedded JSON and their values.
ROOMS_ENUM = {
    "ONE": 1, "TWO": 2, "THREE": 3, "FOUR": 4, "FIVE": 5,
    "SIX": 6, "SEVEN": 7, "EIGHT": 8, "NINE": 9, "TEN": 10,
}

MISSING = "N/A"
SCRAPED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Silver number grammar, matched against the whole text after NBSP and narrow
# NBSP became spaces: group 1 is the integer part with optional thousands
# separators, group 2 the fraction.
NUMBER_GRAMMAR = r"^([0-9]{1,3}(?:[ .][0-9]{3})+|[0-9]+)(?:[,.]([0-9]{1,2}))? ?{unit}\z"

SILVER_ROOMS = r"^([0-9]+) camere\z"
SILVER_STUDIO = "1 camera"


def ci(pattern: str) -> str:
    """Case-insensitive, Unicode-aware form of a pattern."""
    return "(?iU)" + pattern


def rooms_enum_map() -> Column:
    items = []
    for word, value in ROOMS_ENUM.items():
        items += [F.lit(word), F.lit(value)]
    return F.create_map(*items)


def rooms_from_enum(word: Column) -> Column:
    """ONE..TEN -> 1..10, case-sensitive; anything else is NULL."""
    return F.try_element_at(rooms_enum_map(), word)


def rooms_from_text(text: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Room count text from free text, by the profile's patterns in priority order, then its studio words.

    '-' becomes a space first. The digits are copied, so "03" stays "03".
    """
    t = F.regexp_replace(text, "-", " ")

    def digits(pattern):
        found = F.nullif(F.regexp_extract(t, ci(pattern), 1), F.lit(""))
        return F.concat(found, F.lit(" camere"))

    return F.coalesce(
        *map(digits, profile.rooms_patterns),
        F.when(t.rlike(ci(profile.studio_pattern)), F.lit("1 camera")),
    )


def _first(array: Column, predicate) -> Column:
    return F.get(F.filter(array, predicate), 0)


def span_text(texts: Column, start: Column, length: Column) -> Column:
    """Text of an element: its nodes joined with no separator; NULL span -> NULL."""
    return F.when(
        start.isNotNull(), F.array_join(F.slice(texts, start, length), "")
    )


def node_parent_text(nodes: Column, node: Column) -> Column:
    return span_text(nodes["text"], node["p_start"], node["p_len"])


def title_link(anchors: Column) -> Column:
    """The first link with visible text: struct(href, text)."""
    return _first(anchors, lambda a: a["text"] != "")


def absolute_url(href: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Root-relative links get the site origin; others stay as they are."""
    return F.when(href.startswith("/"), F.concat(F.lit(profile.origin), href)).otherwise(href)


def listing_id(url: Column) -> Column:
    """Lowercase hex MD5 of the UTF-8 url; a missing url is not hashed."""
    return F.when(url.isNull() | (url == MISSING), F.lit(MISSING)).otherwise(F.md5(url))


def price_text(nodes: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Parent text of the first node holding the currency mark, NBSP -> space."""
    node = _first(nodes, lambda n: n["text"].contains(profile.currency_mark))
    return F.translate(node_parent_text(nodes, node), "\u00a0", " ")


def area_text(nodes: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Parent text of the first node holding the area mark but not the currency."""
    node = _first(
        nodes,
        lambda n: n["text"].contains(profile.area_mark) & ~n["text"].contains(profile.currency_mark),
    )
    return node_parent_text(nodes, node)


def location_text(nodes: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Parent text of the first node naming the city, city removed, ' ,-' trimmed."""
    node = _first(nodes, lambda n: n["text"].rlike(ci(profile.city_pattern)))
    raw = node_parent_text(nodes, node)
    return F.btrim(F.regexp_replace(raw, ci(profile.city_pattern), ""), F.lit(" ,-"))


def rooms_from_label(nodes: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Digits next to the first room-count label: parent's sibling, else grandparent's."""
    node = _first(nodes, lambda n: n["text"].rlike(ci(profile.rooms_label)))
    texts = nodes["text"]
    sibling = span_text(texts, node["s_start"], node["s_len"])
    uncle = span_text(texts, node["u_start"], node["u_len"])
    digits = r"(?U)^\d+$"
    return F.coalesce(
        F.when(sibling.rlike(digits), F.concat(sibling, F.lit(" camere"))),
        F.when(uncle.rlike(digits), F.concat(uncle, F.lit(" camere"))),
    )


def card_text(nodes: Column) -> Column:
    """The card's visible text nodes joined with one space."""
    return F.array_join(nodes["text"], " ")


def normalize_missing(value: Column) -> Column:
    """'N/A' and '' become NULL; every other value stays."""
    return F.when(~value.isin(MISSING, ""), value)


def utc_text(ts: Column, session_tz: str) -> Column:
    """An instant as UTC wall-clock text yyyy-MM-dd'T'HH:mm:ss.SSSSSS."""
    return F.date_format(F.to_utc_timestamp(ts, session_tz), SCRAPED_AT_FORMAT)


def read_utc(text: Column) -> Column:
    """ISO local date-time text read as a UTC instant; unparseable -> NULL."""
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def parse_amount(text: Column, unit: str) -> Column:
    """Silver number grammar for a display text ending in unit -> DECIMAL(14,2)."""
    t = F.translate(text, "\u00a0\u202f", "  ")
    pattern = NUMBER_GRAMMAR.replace("{unit}", unit)
    matched = t.rlike(pattern)
    whole = F.regexp_replace(F.regexp_extract(t, pattern, 1), "[ .]", "")
    frac = F.regexp_extract(t, pattern, 2)
    number = F.concat(whole, F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")))
    return F.when(matched, number.try_cast("decimal(14,2)"))


def price_eur(text: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    return parse_amount(text, profile.currency_mark)


def area_sqm(text: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    return parse_amount(text, profile.area_mark)


def rooms_number(text: Column) -> Column:
    """'<n> camere' or '1 camera' -> n, else NULL."""
    return F.when(text == SILVER_STUDIO, F.lit(1)).otherwise(
        F.when(text.rlike(SILVER_ROOMS), F.regexp_extract(text, SILVER_ROOMS, 1).try_cast("int"))
    )


# ---------------------------------------------------------------- reference SQL

# Unicode white space for RE2, whose \s is ASCII only (Java's (?U)\s is Unicode).
_RE2_SPACE = r"\s\pZ\x{85}\x{0B}"


def re2_pattern(pattern: str) -> str:
    """A pattern of this module in DuckDB's RE2 dialect, Unicode \\s and \\d kept."""
    inside = re.sub(r"\[([^\]]*)\]", lambda m: "[" + m.group(1).replace(r"\s", _RE2_SPACE) + "]", pattern)
    parts = re.split(r"(\[[^\]]*\])", inside)
    out = [p if p.startswith("[") else p.replace(r"\s", f"[{_RE2_SPACE}]") for p in parts]
    return "".join(out).replace(r"\d", r"\p{Nd}")


def _sql_digits(pattern: str) -> str:
    return f"nullif(regexp_extract(s, '(?i){re2_pattern(pattern)}', 1), '') || ' camere'"


# DuckDB statement of rooms_from_text over the distinct titles of listing_snapshot.
ROOMS_FROM_TEXT_SQL = f"""
WITH t AS (SELECT DISTINCT title, replace(title, '-', ' ') AS s FROM listing_snapshot WHERE title IS NOT NULL)
SELECT title, coalesce(
  {", ".join(map(_sql_digits, DEFAULT_PROFILE.rooms_patterns))},
  CASE WHEN regexp_matches(s, '(?i){re2_pattern(DEFAULT_PROFILE.studio_pattern)}') THEN '1 camera' END
) AS rooms
FROM t
"""
