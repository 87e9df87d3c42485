"""Personal data in text, also where it is disguised.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found
as they stand. A second pass rewrites the text: look-alike characters become
ASCII, "[at]" and " dot " become their signs, and runs of spelled digits become
digits. The same detectors then read the rewritten text. Every rewritten part
remembers where it came from, so each finding is reported at its place in the
original text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.llm.common import SPANS, read_table, span_text
from listing_lake.session import small_batches

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[str, int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The look-behind lets a long run of digits be tried once, not from each of its digits.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters and signs that look like an ASCII character; full-width forms follow a rule.
LOOK_ALIKES = dict(zip("асеорхуіѕјԁАВЕКМНОРСТХοΑΒΕΖΗΙΚΜΝΟΡΤΥΧ﹫․。‐‑–", "aceopxyisjdABEKMHOPCTXoABEZHIKMNOPTYX@..---"))
LOOK_ALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
TO_ASCII = str.maketrans(LOOK_ALIKES)
LOOK_ALIKE = re.compile(f"[{re.escape(''.join(LOOK_ALIKES))}]")

DIGITS = ["zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"]
DIGIT = f"(?:{'|'.join(DIGITS)}|oh)"
DOT = r"\s?[\[({]\s?(?:dot|\.)\s?[\])}]\s?|\sdot\s"
DISGUISE = re.compile(
    rf"(?P<at>\s?[\[({{]\s?(?:at|@)\s?[\])}}]\s?|\sat\s(?=[a-z0-9-]{{1,63}}(?:{DOT})))|(?P<dot>{DOT})"
    rf"|(?P<digits>\b(?:plus\s)?{DIGIT}(?:[\s-]{DIGIT}){{6,}}+\b)",
    re.IGNORECASE,
)


def emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        if domain := DOMAIN.match(text, at + 1):
            start = at
            while start > end and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                end = domain.end()
                yield start, end
        at = text.find("@", max(at + 1, end))


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def find(text: str) -> list[Span]:
    """The identifiers that stand in ``text``, leftmost first within each kind."""
    spans = [("email", *span) for span in emails(text)]
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


class Rewritten:
    """A text with its disguises undone, and the way back to the source positions."""

    def __init__(self, source: str):
        plain = source.translate(TO_ASCII) if LOOK_ALIKE.search(source) else source
        parts, self.edits, last, at = [], [], 0, 0
        for m in DISGUISE.finditer(plain):
            new = {"at": "@", "dot": "."}.get(m.lastgroup) or self._digits(m[0])
            parts += [plain[last : m.start()], new]
            at += m.start() - last
            self.edits.append((at, at + len(new), m.start(), m.end()))
            at, last = at + len(new), m.end()
        self.text = "".join([*parts, plain[last:]])
        self._starts = [e[0] for e in self.edits]

    @staticmethod
    def _digits(words: str) -> str:
        found = re.findall(DIGIT, words.lower())
        # A spelled number of phone length is read as a phone number even without its plus.
        plus = "+" if words.lower().startswith("plus") or 9 <= len(found) <= 11 else ""
        return plus + "".join("0" if w == "oh" else str(DIGITS.index(w)) for w in found)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        return self._back(start, False), self._back(end, True)

    def _back(self, position: int, is_end: bool) -> int:
        k = bisect_right(self._starts, position - is_end) - 1
        if k < 0:
            return position
        start, end, source_start, source_end = self.edits[k]
        if position - is_end < end:  # inside the rewritten part, which maps back as a whole
            return source_end if is_end else source_start
        return source_end + position - end


def scan(text: str | None) -> tuple[list[Span], list[Span]]:
    """The plain findings and, apart from them, the disguised ones, each by start and kind."""
    text = text or ""
    plain, hidden = set(find(text)), set()
    if DISGUISE.search(text) or (not text.isascii() and LOOK_ALIKE.search(text)):
        rewritten = Rewritten(text)
        for kind, start, end in find(rewritten.text):
            hidden.add((kind, *rewritten.source_span(start, end)))
    return [sorted(s, key=lambda x: (x[1], KINDS.index(x[0]))) for s in (plain, hidden - plain)]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` the plain and the disguised findings, as (kind, start, end) in code points.

    A null text has none. Repeated rows are scanned each; other columns are ignored.
    """

    def batches(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [[[dict(zip(("kind", "start", "end"), s)) for s in part] for part in scan(t)] for t in frame["text"]]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "plain": [f[0] for f in found], "disguised": [f[1] for f in found],
            })

    schema = f"doc_id long, plain {SPANS}, disguised {SPANS}"
    return small_batches(docs).select("doc_id", "text").mapInPandas(batches, schema)


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: findings of each kind, a digest of the plain ones and a list of all."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *[F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(span_text("plain", KINDS), 256).alias("base_sha256"),
        span_text(F.concat("plain", "disguised"), KINDS).alias("spans"),
    )
