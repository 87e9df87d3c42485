"""The reports on whole tables against plain restatements of what each column says.

Texts are put together at random from pieces that the rules are about. All credentials and
personal data among them are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from listing_lake.llm import compression, decontaminate, licenses, personal_data, secrets

PIECES = [
    "password=hunter22", 'Api_Key": "abc/def+1', "TOKEN : 'abcde'", "secret=", "apikey=token=abcdefg", "AKIA" + "Z9" * 9, "AKIA1234", "0123456789abcdef" * 2,
    "a.b@mail.test", "x@y", "me@a.b.c@d.e", "10.0.0.255", "1.2.3.999", "1.2.3.4.5.6", "4111 1111 1111 1111", "4111-1111-1111-1112", "5500005555555559",
    "+40 721 555 123", "+1 (2) 3", "+44 20 7946 0958 1234 5678", "mit license", "The MIT -- License", "apache\nlicense", "GNU General Public License", "licenses",
    "é", "İ", "\U0001f600", " ", "\n", "\n\n", "\t", " ", "#|<>", "one two three four five", "one two three four five", "same line here\nsame line here\n", "word", "x" * 30,
]


def document(k: int) -> str:
    pick = random.Random(k)
    return pick.choice(["", " ", "\n"]).join(pick.choice(PIECES) + pick.choice(["", " ", ",", "\n"]) for _ in range(pick.randrange(1, 60)))


TEXTS: dict[int, str | None] = {0: None, 1: "", 2: " \n"} | {k: document(k) for k in range(3, 300)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(ITEMS.items()), "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


ITEMS = {5: "one two three four five", 40: "word; ONE two three four five word word one two three four", 7: "x", 300: "", 6: None, 100: "same line here same line here same line here same"}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def spans_digest(found: dict[str, list[tuple[int, int]]]) -> str:
    order = list(found)
    spans = sorted((start, order.index(kind), end) for kind, places in found.items() for start, end in places)
    return digest(",".join(f"{order[k]}:{start}:{end}" for start, k, end in spans))


def compare(rows, want: dict[int, tuple], columns: list[str]) -> None:
    got = {r.doc_id: tuple(r[c] for c in columns) for r in rows}
    assert len(rows) == len(want)
    assert [(i, got.get(i), want[i], TEXTS[i]) for i in want if got.get(i) != want[i]] == []


def test_secret_report(spark, folder):
    want = {}
    for i, text in TEXTS.items():
        text = text or ""
        assign = [m.span() for m in re.finditer(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text, re.I | re.A) if len(m[1]) >= 6]
        access = [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        numbers = [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        want[i] = (len(assign), len(access), len(numbers), spans_digest({"assign": assign, "access": access, "hex": numbers}))
    assert min(map(max, zip(*[w[:3] for w in want.values()]))) > 0
    compare(secrets.secret_report(spark, folder).collect(), want, ["n_assign", "n_access", "n_hex", "base_sha256"])


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_report(spark, folder):
    want = {}
    for i, text in TEXTS.items():
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        every = lambda pattern, passes: [m.span() for m in re.finditer(pattern, text or "") if passes(m)]
        found = {
            "email": every(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
            "ip": every(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
            "card": every(r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
            "phone": every(r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
        }
        want[i] = (*map(len, found.values()), spans_digest(found))
    assert min(map(max, zip(*[w[:4] for w in want.values()]))) > 0
    compare(personal_data.personal_data_report(spark, folder).collect(), want, ["n_email", "n_ip", "n_card", "n_phone", "base_sha256"])


def plain_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_license_report(spark, folder):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    want = {}
    for i, text in TEXTS.items():
        words = plain_words(text)
        places = [(k, label) for phrase, label in phrases.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        at = [k for k, _ in places]
        want[i] = (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places})))
    rows = licenses.license_report(spark, folder).collect()
    compare(rows, want, ["n_words", "n_base", "first_word", "last_word", "base_labels"])
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows)


def test_contamination_report(spark, folder):
    windows = {item: {tuple(w[k : k + 10]) for k in range(max(1, len(w) - 9))} for item, text in ITEMS.items() if (w := plain_words(text))}
    want = {}
    for i, text in TEXTS.items():
        words, hit, items = plain_words(text), set(), set()
        for item, parts in windows.items():
            for part in parts:
                for k in range(len(words) - len(part) + 1):
                    if tuple(words[k : k + len(part)]) == part:
                        hit.update(range(k, k + len(part)))
                        items.add(str(item))
        want[i] = (len(words), len(hit), len(items), digest(",".join(sorted(items))), bool(hit))
    compare(decontaminate.contamination_report(spark, folder).collect(), want, ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"])


def test_compression_report(spark, folder):
    want = {}
    for i, text in TEXTS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = Counter(line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {k + j for k, w in enumerate(windows) if w in twice for j in range(5)}
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        want[i] = (len(words), sum(map(len, words)), symbols, sum(n - 1 for n in lines.values()), len(repeated), failed)
    rows = compression.compression_report(spark, folder).collect()
    compare(rows, want, ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"])
    assert not any(r.kept and r.base_failed for r in rows)
