"""Site profile: the constants that tie the rules to one listing site."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SiteProfile:
    """Where listings live and how their texts look.

    origin        prefix added to root-relative links
    offer_prefix  link prefix of a listing, followed by its slug
    source        value of the ``source`` column
    currency_mark a price node contains this text
    area_mark     an area node contains this text
    city_pattern  regular expression of the city name removed from addresses
    rooms_patterns room-count patterns tried in this order, group 1 holding the digits
    studio_pattern regular expression of the one-room ("studio") words
    rooms_label   regular expression of the label beside a card's room count
    """

    origin: str = "https://www.casa-demo.test"
    offer_prefix: str = "https://www.casa-demo.test/ro/oferta/"
    source: str = "casa-demo.test"
    currency_mark: str = "€"
    area_mark: str = "m²"
    city_pattern: str = "Bucure[sș]ti"
    rooms_patterns: tuple[str, ...] = (
        r"num[aă]r(?:ul)?\s+de\s+camere\s*:?\s*(\d+)",
        r"(\d+)[-\s]*cam[ae]r[eaă]?",
        r"(\d+)[-\s]*cam[.\s]",
    )
    studio_pattern: str = "gars[io]{1,2}ner[aă]"
    rooms_label: str = r"num[aă]r(?:ul)?\s+de\s+camere"


DEFAULT_PROFILE = SiteProfile()

#: The second site, in English.
PARTNER_PROFILE = SiteProfile(
    origin="https://www.homes-demo.test",
    offer_prefix="https://www.homes-demo.test/en/offer/",
    source="homes-demo.test",
    currency_mark="EUR",
    area_mark="sqm",
    city_pattern="Bucharest",
    rooms_patterns=(r"number\s+of\s+rooms\s*:?\s*(\d+)", r"(\d+)[-\s]*rooms?", r"(\d+)[-\s]*rm[.\s]"),
    studio_pattern="studio|bedsit",
    rooms_label=r"number\s+of\s+rooms",
)
