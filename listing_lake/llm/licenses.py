"""License statements in text, found by ordered signature rules.

Each rule is a pattern with a keyword that any match must hold. One pass over a
text looks for all keywords at once, and only the rules whose keyword occurs are
tried. Where findings overlap, the rule of higher priority wins, and a finding
inside another one is dropped: "GNU Lesser General Public License" isn't also a
finding of the General Public License.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.llm.common import read_table
from listing_lake.session import small_batches

#: Phrases that always count, wherever their words stand in a row.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: label | SPDX identifiers | keyword | pattern of its name in prose (spaces stand for any white space)
FAMILIES = r"""
lgpl | LGPL-[\d.]+(?:-only|-or-later|\+)? | lesser general | (?:gnu )?lesser general public licen[sc]e(?:,? (?:version|v\.?) ?\d(?:\.\d)?)?
lgpl | LGPL | library general | (?:gnu )?library general public licen[sc]e(?:,? (?:version|v\.?) ?\d(?:\.\d)?)?
agpl | AGPL-[\d.]+(?:-only|-or-later|\+)? | affero | (?:gnu )?affero general public licen[sc]e(?:,? (?:version|v\.?) ?\d(?:\.\d)?)?
gpl | GPL-[\d.]+(?:-only|-or-later|\+)? | general public | (?:gnu )?general public licen[sc]e(?:,? (?:version|v\.?) ?\d(?:\.\d)?)?
gpl | GPL | gpl | (?:gnu )?gplv?[23](?:\.0)?\b
gfdl | GFDL-[\d.]+(?:-only|-or-later)? | free documentation | (?:gnu )?free documentation licen[sc]e(?:,? version \d(?:\.\d)?)?
apache | Apache-[\d.]+ | apache | apache(?: software)? licen[sc]e(?:,? (?:version|v\.?) ?\d(?:\.\d)?)?
mit | MIT(?:-0)? | mit licen | (?:the )?mit licen[sc]e
mit | X11 | permission is hereby granted | permission is hereby granted,? free of charge,? to any person obtaining a copy
isc | ISC | isc licen | (?:the )?isc licen[sc]e
isc | ISC | permission to use | permission to use, copy, modify,? and/or distribute this software for any purpose
bsd | BSD-\d-Clause(?:-[\w-]+)? | bsd | (?:the )?(?:new |simplified |modified |revised |original )?(?:[234]-clause )?bsd(?: [234]-clause)? licen[sc]e
bsd | 0BSD | redistribution | redistribution and use in source and binary forms,? with or without modification
mpl | MPL-[\d.]+(?:-no-copyleft-exception)? | mozilla public | mozilla public licen[sc]e(?:,? (?:version|v\.?) ?\d(?:\.\d)?)?
epl | EPL-[\d.]+ | eclipse public | eclipse public licen[sc]e(?:,? (?:-|version|v\.?) ?\d(?:\.\d)?)?
edl | BSD-3-Clause | eclipse distribution | eclipse distribution licen[sc]e
cddl | CDDL-[\d.]+ | common development | common development and distribution licen[sc]e
cpl | CPL-[\d.]+ | common public | common public licen[sc]e
cpal | CPAL-[\d.]+ | common public attribution | common public attribution licen[sc]e
ipl | IPL-[\d.]+ | ibm public | ibm public licen[sc]e
eupl | EUPL-[\d.]+ | european union public | european union public licen[sc]e
osl | OSL-[\d.]+ | open software | open software licen[sc]e
afl | AFL-[\d.]+ | academic free | academic free licen[sc]e
artistic | Artistic-[\d.]+(?:-Perl|-cl8)? | artistic licen | (?:the )?artistic licen[sc]e(?: \d(?:\.\d)?)?
bsl | BSL-[\d.]+ | boost software | boost software licen[sc]e
busl | BUSL-[\d.]+ | business source | business source licen[sc]e
sspl | SSPL-[\d.]+ | server side public | server side public licen[sc]e
elastic | Elastic-[\d.]+ | elastic licen | elastic licen[sc]e
zlib | Zlib | zlib | zlib(?:/libpng)? licen[sc]e
libpng | libpng-[\d.]+ | libpng | (?:the )?libpng licen[sc]e
openssl | OpenSSL | openssl licen | openssl licen[sc]e
psf | PSF-[\d.]+ | python software | python software foundation licen[sc]e
php | PHP-[\d.]+ | php licen | (?:the )?php licen[sc]e
ruby | Ruby | ruby licen | ruby licen[sc]e
postgresql | PostgreSQL | postgresql licen | (?:the )?postgresql licen[sc]e
ncsa | NCSA | ncsa | (?:university of illinois/)?ncsa open source licen[sc]e
w3c | W3C(?:-\d+)? | w3c | w3c software (?:notice and )?licen[sc]e
unlicense | Unlicense | unlicen | (?:the )?unlicen[sc]e\b
unlicense | Unlicense | free and unencumbered | this is free and unencumbered software released into the public domain
wtfpl | WTFPL | wtfpl | wtfpl\b
beerware | Beerware | beerware | beerware licen[sc]e
mulan | MulanPSL-[\d.]+ | mulan | mulan permissive software licen[sc]e
ms-pl | MS-PL | microsoft public | microsoft public licen[sc]e
ms-rl | MS-RL | microsoft reciprocal | microsoft reciprocal licen[sc]e
apsl | APSL-[\d.]+ | apple public | apple public source licen[sc]e
upl | UPL-[\d.]+ | universal permissive | universal permissive licen[sc]e
ofl | OFL-[\d.]+(?:-RFN|-no-RFN)? | open font | (?:sil )?open font licen[sc]e
lppl | LPPL-[\d.]+ | latex project | latex project public licen[sc]e
cecill | CECILL-[\w.]+ | cecill | cecill(?:-[bc])?(?: free software)? licen[sc]e
odbl | ODbL-[\d.]+ | open database | open database licen[sc]e
odc-by | ODC-By-[\d.]+ | open data commons attribution | open data commons attribution licen[sc]e
pddl | PDDL-[\d.]+ | public domain dedication and | public domain dedication and licen[sc]e
ogl | OGL-UK-[\d.]+ | open government | open government licen[sc]e(?: v?\d(?:\.\d)?)?
rail | OpenRAIL | rail | (?:creativeml |bigscience )?(?:open )?rail(?:\+\+)?(?:-[ms])? licen[sc]e
llama | Llama-[\d.]+ | community licen | llama \d(?:\.\d)? community licen[sc]e
cc0 | CC0-[\d.]+ | cc0 | (?:creative commons )?cc0(?: \d\.\d)?
cc0 | CC0-[\d.]+ | creative commons zero | creative commons zero
cc-by-nc-nd | CC-BY-NC-ND-[\d.]+ | nc-nd | cc[ -]by-nc-nd(?: \d\.\d)?
cc-by-nc-sa | CC-BY-NC-SA-[\d.]+ | nc-sa | cc[ -]by-nc-sa(?: \d\.\d)?
cc-by-nc | CC-BY-NC-[\d.]+ | by-nc | cc[ -]by-nc(?: \d\.\d)?
cc-by-nd | CC-BY-ND-[\d.]+ | by-nd | cc[ -]by-nd(?: \d\.\d)?
cc-by-sa | CC-BY-SA-[\d.]+ | by-sa | cc[ -]by-sa(?: \d\.\d)?
cc-by | CC-BY-[\d.]+ | by | \bcc[ -]by(?: \d\.\d)?\b
cc-by-nc-nd | CC-BY-NC-ND | noncommercial | (?:creative commons )?attribution-noncommercial-noderiv(?:ative)?s(?: \d\.\d)?
cc-by-nc-sa | CC-BY-NC-SA | noncommercial | (?:creative commons )?attribution-noncommercial-sharealike(?: \d\.\d)?
cc-by-nc | CC-BY-NC | noncommercial | (?:creative commons )?attribution-noncommercial(?: \d\.\d)?
cc-by-nd | CC-BY-ND | noderiv | (?:creative commons )?attribution-noderiv(?:ative)?s(?: \d\.\d)?
cc-by-sa | CC-BY-SA | sharealike | (?:creative commons )?attribution-sharealike(?: \d\.\d)?
cc-by | CC-BY | creative commons attribution | creative commons attribution(?: \d\.\d)?
public-domain | LicenseRef-public-domain | public domain | (?:released|dedicated|placed) (?:in)?to the public domain
public-domain | LicenseRef-public-domain | public domain | (?:is|are) in the public domain
proprietary | LicenseRef-proprietary | rights reserved | all rights reserved
proprietary | LicenseRef-proprietary | proprietary | proprietary and confidential
"""

#: label | keyword | address of the license text
ADDRESSES = r"""
apache | apache.org/licenses | apache\.org/licenses/license-\d\.\d
gpl | gnu.org/licenses | gnu\.org/licenses/(?:old-licenses/)?gpl(?:-\d\.\d)?
lgpl | gnu.org/licenses | gnu\.org/licenses/(?:old-licenses/)?lgpl(?:-\d\.\d)?
agpl | gnu.org/licenses | gnu\.org/licenses/agpl(?:-\d\.\d)?
gfdl | gnu.org/licenses | gnu\.org/licenses/fdl(?:-\d\.\d)?
mit | opensource.org/licenses | opensource\.org/licenses?/mit\b
bsd | opensource.org/licenses | opensource\.org/licenses?/bsd-\d-clause
mpl | mozilla.org | mozilla\.org/(?:en-us/)?mpl
epl | eclipse.org/legal | eclipse\.org/legal/epl
bsl | boost.org | boost\.org/license_\d_\d
ofl | scripts.sil.org | scripts\.sil\.org/ofl
cc0 | creativecommons.org | creativecommons\.org/publicdomain/zero
cc-by | creativecommons.org | creativecommons\.org/licenses/by/
cc-by-sa | creativecommons.org | creativecommons\.org/licenses/by-sa/
cc-by-nc | creativecommons.org | creativecommons\.org/licenses/by-nc/
cc-by-nd | creativecommons.org | creativecommons\.org/licenses/by-nd/
cc-by-nc-sa | creativecommons.org | creativecommons\.org/licenses/by-nc-sa/
cc-by-nc-nd | creativecommons.org | creativecommons\.org/licenses/by-nc-nd/
odbl | opendatacommons.org | opendatacommons\.org/licenses/odbl
unlicense | unlicense.org | unlicense\.org\b
"""


class Rule(NamedTuple):
    """``score``: how surely a match states the license of the text; a higher one has priority."""

    label: str
    score: float
    keyword: str
    pattern: str


def rules() -> list[Rule]:
    """All rules, first those of the highest priority: tags, then addresses, then names in prose."""
    families = [re.split(r"\s\|\s", line) for line in FAMILIES.strip().splitlines()]
    addresses = [re.split(r"\s\|\s", line) for line in ADDRESSES.strip().splitlines()]
    prose = lambda pattern: pattern.replace(" ", r"\s+")
    granted = r"(?:licen[sc]ed|released|distributed|available|provided)\s+under\s+(?:the\s+)?(?:terms\s+of\s+the\s+)?"
    tags = dict.fromkeys((label, spdx.lower()) for label, spdx, _, _ in families)
    return [
        *[Rule(label, 1.0, "spdx-license", rf"spdx-license-identifier:\s*\(?{spdx}(?![\w.-])") for label, spdx in tags],
        *[Rule(label, 0.9, keyword, pattern) for label, keyword, pattern in addresses],
        *[Rule(label, 0.9, keyword, granted + prose(pattern)) for label, _, keyword, pattern in families],
        *[Rule(label, 0.7, keyword, prose(pattern)) for label, _, keyword, pattern in families],
    ]


@lru_cache
def prepared() -> tuple[list[Rule], list[re.Pattern], ahocorasick.Automaton]:
    """The rules, their compiled patterns, and the search for words of their keywords."""
    found, by_word = rules(), {}
    for k, rule in enumerate(found):  # white space in a text may differ from that in a keyword: its longest word must do
        by_word.setdefault(max(rule.keyword.split(), key=len), []).append(k)
    search = ahocorasick.Automaton()
    for word, ks in by_word.items():
        search.add_word(word, (word, ks))
    search.make_automaton()
    return found, [re.compile(r.pattern) for r in found], search


def signature_findings(lowered: str) -> list[tuple[str, float, int, int]]:
    """(label, score, start, end) of what remains after overlaps are resolved, by start."""
    found, patterns, search = prepared()
    words = {word: ks for _, (word, ks) in search.iter(lowered)}
    # At equal priority the longer finding wins, then the rule that is listed first.
    matches = sorted(
        (-found[k].score, m.start() - m.end(), k, m.start(), m.end())
        for ks in words.values() for k in ks for m in patterns[k].finditer(lowered)
    )
    taken = np.zeros(len(lowered) if matches else 0, bool)
    kept = []
    for score, _, k, start, end in matches:
        if not taken[start:end].any():
            taken[start:end] = True
            kept.append((found[k].label, -score, start, end))
    return sorted(kept, key=lambda f: f[2])


WORD = "0-9a-z\x80-\xff"  # of UTF-8 bytes in lower case
IS_WORD = np.array([bool(re.match(f"[{WORD}]", chr(b))) for b in range(256)])
PLACES = {
    label: re.compile(rf"(?<![{WORD}]){phrase.replace(' ', f'[^{WORD}]+')}(?![{WORD}])".encode("latin-1"))
    for phrase, label in PHRASES.items()
}


def scan(text: str | None) -> tuple:
    data = (text or "").encode().lower()  # of bytes: only A-Z change
    word = IS_WORD[np.frombuffer(data, np.uint8)]
    begins = word & ~np.concatenate([[False], word[:-1]]) if len(word) else word
    searched = PLACES.items() if b"license" in data else ()
    places = [(label, m.start()) for label, pattern in searched for m in pattern.finditer(data)]
    number = np.cumsum(begins) if places else None
    at = [int(number[start]) - 1 for _, start in places]  # a place begins with a word
    base = sorted({label for label, _ in places})
    found = signature_findings(data.decode())
    labels = sorted({*base, *(f[0] for f in found)})
    score = max([0.7 * bool(base), *(f[1] for f in found)])
    spans = [dict(zip(("label", "score", "start", "end"), f)) for f in found]
    return int(np.count_nonzero(begins)), len(at), min(at, default=None), max(at, default=None), base, labels, score, spans


SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
    "labels array<string>, score double, findings array<struct<label: string, score: double, start: int, end: int>>"
)


def find_licenses(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its license labels, the surest score and the places of all findings.

    A null text counts as empty and has no label and score 0. Repeated rows are
    scanned each; other columns are ignored.
    """

    def batches(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "findings"]
        for frame in frames:
            rows = pd.DataFrame([scan(text) for text in frame["text"]], columns=names, dtype=object)
            yield pd.concat([frame[["doc_id"]].reset_index(drop=True), rows], axis=1)

    return small_batches(docs).select("doc_id", "text").mapInPandas(batches, SCHEMA)


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = find_licenses(read_table(spark, tables_dir, "documents"))
    joined = {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    return found.withColumns(joined).drop("findings")
