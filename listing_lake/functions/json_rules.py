"""Rules over the JSON embedded in pages, evaluated with Spark's VARIANT type.

``try_parse_json`` turns a script body into a VARIANT; malformed JSON gives
NULL. Paths that do not exist, or values of the wrong shape, give NULL too, so
one bad element never fails a task: it is skipped and the next source is tried.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from listing_lake.functions.text_rules import rooms_enum_map
from listing_lake.profile import DEFAULT_PROFILE, SiteProfile

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# Script elements and comments in document order. A script mentioned inside a
# comment or inside another script's body is part of that match, never a match
# of its own, exactly as an HTML tokenizer sees it.
_MARKUP_TOKENS = (
    r"(?is)<!--.*?(?:--\s*>|\z)"
    r"|<script(?=[\s/>])[^>]*>.*?(?:</\s*script\s*>|\z)"
    r"|<style(?=[\s/>])[^>]*>.*?(?:</\s*style\s*>|\z)"
)
_SCRIPT_BODY = r"(?is)^<script[^>]*>(.*?)(?:</\s*script\s*>)?$"
_NEXT_DATA_TAG = r"""(?is)^<script\b[^>]*\sid\s*=\s*(?-i:"__NEXT_DATA__"|'__NEXT_DATA__'|__NEXT_DATA__(?=[\s/>]))"""
_LD_JSON_TAG = r"""(?is)^<script\b[^>]*\stype\s*=\s*(?:"application/ld\+json"|'application/ld\+json'|application/ld\+json(?=[\s/>]))"""


def _first_script(html: Column, tag_pattern: str) -> Column:
    tokens = F.regexp_extract_all(html, F.lit(_MARKUP_TOKENS), 0)
    first = F.get(F.filter(tokens, lambda t: t.rlike(tag_pattern)), 0)
    return F.nullif(F.regexp_extract(first, _SCRIPT_BODY, 1), F.lit(""))


def next_data_script(html: Column) -> Column:
    """Raw body of the first <script id="__NEXT_DATA__">, NULL if absent or empty."""
    return _first_script(html, _NEXT_DATA_TAG)


def ld_json_script(html: Column) -> Column:
    """Raw body of the first <script type="application/ld+json">, NULL if absent or empty."""
    return _first_script(html, _LD_JSON_TAG)


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _vstring(v: Column) -> Column:
    """The value of a VARIANT that holds a JSON string, else NULL."""
    return F.when(_vtype(v) == "STRING", F.try_variant_get(v, "$", "string"))


def search_rooms_lookup(next_data: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """A search page's url -> rooms lookup as array<struct<url, rooms>>.

    Reads props.pageProps.data.searchAds.items; keeps object items with a
    non-empty string slug and a roomsNumber among ONE..TEN. When a url repeats,
    the last kept item wins. Each url occurs once in the result.
    """
    doc = F.try_parse_json(next_data)
    items = F.try_variant_get(doc, "$.props.pageProps.data.searchAds.items", "array<variant>")
    enum = rooms_enum_map()
    entries = F.transform(
        items,
        lambda item, i: F.struct(
            F.concat(
                F.lit(profile.offer_prefix), _vstring(F.try_variant_get(item, "$.slug", "variant"))
            ).alias("url"),
            (-i).alias("neg_pos"),
            F.try_element_at(enum, _vstring(F.try_variant_get(item, "$.roomsNumber", "variant"))).alias(
                "rooms"
            ),
        ),
    )
    valid = F.filter(
        entries,
        lambda e: e["url"].isNotNull() & (e["url"] != F.lit(profile.offer_prefix)) & e["rooms"].isNotNull(),
    )
    ordered = F.array_sort(valid)  # by url, then the latest item first
    last_per_url = F.filter(
        ordered, lambda e, i: (i == 0) | (e["url"] != F.get(ordered, i - 1)["url"])
    )
    return F.transform(last_per_url, lambda e: F.struct(e["url"].alias("url"), e["rooms"].alias("rooms")))


def _digit_value(v: Column) -> Column:
    """A characteristics value accepted as a room count: its text, else NULL.

    Integers other than 0 and digit strings (including "0") pass; decimals,
    padded strings, booleans and containers do not.
    """
    t = _vtype(v)
    s = F.try_variant_get(v, "$", "string")
    is_digits = s.rlike(r"(?U)^\d+\z")
    accepted = (t == "STRING") | (t.isin(*INTEGER_TYPES) & (s != "0"))
    return F.when(t.isin("STRING", *INTEGER_TYPES) & is_digits & accepted, s)


def detail_rooms_next_data(next_data: Column) -> Column:
    """Room count text from a detail page's __NEXT_DATA__ props.pageProps.ad.

    The roomsNumber enum first, else the first characteristics object whose
    key is "rooms_num" with an accepted value. Gives '<n> camere' or NULL.
    """
    ad = F.try_variant_get(F.try_parse_json(next_data), "$.props.pageProps.ad", "variant")
    enum_value = F.try_element_at(
        rooms_enum_map(), _vstring(F.try_variant_get(ad, "$.roomsNumber", "variant"))
    )
    chars = F.try_variant_get(ad, "$.characteristics", "array<variant>")
    values = F.transform(
        F.filter(chars, lambda c: F.try_variant_get(c, "$.key", "string") == "rooms_num"),
        lambda c: _digit_value(F.try_variant_get(c, "$.value", "variant")),
    )
    char_value = F.get(F.filter(values, lambda x: x.isNotNull()), 0)
    found = F.coalesce(enum_value.cast("string"), char_value)
    return F.concat(found, F.lit(" camere"))


def _python_int_text(v: Column) -> Column:
    """Decimal text of int(value) for a JSON value, or '!' when int() rejects it.

    Integers stay, decimals and doubles truncate toward zero, booleans are 1/0,
    strings must be an optionally signed integer with optional white space
    around it; anything else is rejected.
    """
    t = _vtype(v)
    s = F.try_variant_get(v, "$", "string")
    whole = F.regexp_extract(s, r"^(-?[0-9]+)", 1)
    d = F.try_variant_get(v, "$", "double")
    truncated = F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))
    stripped = F.regexp_replace(s, r"(?U)^\s+|\s+$", "")
    int_string = stripped.rlike(r"^[+-]?[0-9]+(?:_[0-9]+)*$")
    as_int = F.regexp_replace(stripped, "_", "").try_cast("decimal(38,0)").cast("string")
    return (
        F.when(t.isin(*INTEGER_TYPES), s)
        .when(t == "BOOLEAN", F.when(s == "true", F.lit("1")).otherwise(F.lit("0")))
        .when(t.startswith("DECIMAL"), whole.try_cast("decimal(38,0)").cast("string"))
        .when(t.isin("DOUBLE", "FLOAT") & (F.abs(d) < 9.0e18), truncated.cast("string"))
        .when((t == "STRING") & int_string, F.coalesce(as_int, F.lit("!")))
        .otherwise(F.lit("!"))
    )


def detail_rooms_json_ld(ld_json: Column) -> Column:
    """Room count text from a detail page's JSON-LD @graph nodes.

    For each node in order: int(numberOfRooms) when present (a value int()
    rejects abandons the whole scan), else the first additionalProperty whose
    lower-cased name contains "camere" and whose stripped string value is all
    digits. The first node with an answer decides. Gives '<n> camere' or NULL.
    """
    graph = F.try_variant_get(F.try_parse_json(ld_json), "$['@graph']", "array<variant>")

    def node_answer(node):
        n = F.try_variant_get(node, "$.numberOfRooms", "variant")
        has_n = n.isNotNull() & (_vtype(n) != "VOID")
        props = F.try_variant_get(node, "$.additionalProperty", "array<variant>")
        prop_values = F.transform(
            props,
            lambda p: F.when(
                F.lower(_vstring(F.try_variant_get(p, "$.name", "variant"))).contains("camere"),
                F.regexp_replace(
                    _vstring(F.try_variant_get(p, "$.value", "variant")), r"(?U)^\s+|\s+$", ""
                ),
            ),
        )
        prop = F.get(F.filter(prop_values, lambda x: x.rlike(r"(?U)^\d+$")), 0)
        is_object = _vtype(node).startswith("OBJECT")
        return F.when(is_object & has_n, _python_int_text(n)).when(is_object, prop)

    answers = F.transform(graph, node_answer)
    first = F.get(F.filter(answers, lambda a: a.isNotNull()), 0)
    return F.when(first != "!", F.concat(first, F.lit(" camere")))


def _amount(v: Column) -> Column:
    """A JSON number above 0 that fits DECIMAL(14,2) when rounded half up, else NULL."""
    t = _vtype(v)
    numeric = t.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    number = F.when(numeric, F.try_variant_get(v, "$", "string")).try_cast("decimal(14,2)")
    return F.when(number > 0, number)


def listing_values(ld_json: Column) -> tuple[Column, Column]:
    """Price and area of a detail page's JSON-LD @graph: the first usable ``price`` and ``floorSize.value``.

    Malformed JSON gives NULL, and elements without a usable value are skipped.
    """
    graph = F.try_variant_get(F.try_parse_json(ld_json), "$['@graph']", "array<variant>")

    def first(path: str) -> Column:
        values = F.transform(graph, lambda node: _amount(F.try_variant_get(node, path, "variant")))
        return F.get(F.filter(values, lambda value: value.isNotNull()), 0)

    return first("$.price"), first("$.floorSize.value")


def is_http_error(status: Column) -> Column:
    return status.between(400, 599)


def fetch_state(status: Column) -> Column:
    return (
        F.when(status.isNull(), F.lit("transport_error"))
        .when(is_http_error(status), F.lit("http_error"))
        .otherwise(F.lit("ok"))
    )


def is_ok(status: Column) -> Column:
    return status.isNotNull() & ~is_http_error(status)
