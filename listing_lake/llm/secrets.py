"""Credentials in text, also those whose parts stand apart.

Some secrets give themselves away: an assignment to a name like ``password``, an
access key id, a long hexadecimal string. Others are weak candidates alone: an
opaque string, a user name, an address. Such a part is reported only where a part
that completes it stands within SCOPE characters, as a secret with a login or an
endpoint. The parts are linked by an interval join within cells of each text.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_lake.llm.common import SPANS, read_table, span_text
from listing_lake.session import cut_lineage

SCOPE = 200


class Part(NamedTuple):
    """``secret``: whether it is the secret itself. ``weak``: whether it needs a complement nearby."""

    kind: str
    pattern: str
    secret: bool
    weak: bool
    passes: Callable[[F.Column], F.Column] = lambda match: F.lit(True)


ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LOGIN = r"""(?i)\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
ADDRESS = r"""(?i)\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+"""
PARTS = [
    Part("assign", ASSIGN, True, False, lambda match: F.length(F.regexp_extract(match, ASSIGN, 2)) >= 6),
    Part("access", "AKIA[A-Z0-9]+", False, False, lambda match: F.length(match) >= 20),
    Part("hex", "[0-9a-f]{24,}", True, False),
    Part("opaque", "[A-Za-z0-9+/]{32,}={0,2}", True, True, lambda match: match.rlike("[A-Z]") & match.rlike("[0-9]")),
    Part("login", LOGIN, False, True),
    Part("endpoint", ADDRESS, False, True),
]
KINDS = [part.kind for part in PARTS]


def matches(part: Part) -> F.Column:
    """For each match of a part its length, the length of the text before it, and whether it passes; null without any."""
    found = F.regexp_extract_all("text", F.lit(part.pattern), F.lit(0))
    described = F.transform(found, lambda m: F.struct(F.length(m).alias("n"), part.passes(m).alias("passes")))
    gaps = F.transform(F.split("text", part.pattern, -1), lambda gap: F.length(gap))
    fields = F.struct(F.lit(part.kind).alias("kind"), F.lit(part.secret).alias("secret"), F.lit(part.weak).alias("weak"),
                      F.arrays_zip(described.alias("match"), gaps.alias("gap")).alias("pieces"))
    return F.when(F.col("text").rlike(part.pattern), fields)


def find_parts(scanned: DataFrame) -> DataFrame:
    """(doc_id, version, kind, secret, weak, start, end) of all matches that pass, with their places in the text."""
    in_order = Window.partitionBy("doc_id", "version", "kind").orderBy("pos")
    return (
        scanned.dropDuplicates(["doc_id", "version"]).select("doc_id", "version", F.inline("parts"))
        .select("doc_id", "version", "kind", "secret", "weak", F.posexplode("pieces").alias("pos", "piece"))
        .where("piece.match IS NOT NULL")
        .withColumn("end", F.sum(F.expr("piece.gap + piece.match.n")).over(in_order).cast("int"))
        .where("piece.match.passes")
        .select("doc_id", "version", "kind", "secret", "weak", F.expr("end - piece.match.n").alias("start"), "end")
    )


def completed(parts: DataFrame) -> DataFrame:
    """The weak parts that a secret and its counterpart make whole: one of both within SCOPE characters of the other.

    Both sides are spread over cells of SCOPE characters, so that each part only meets those around it.
    """
    cells = lambda start, end: F.explode(F.expr(f"sequence(({start}) DIV {SCOPE}, ({end}) DIV {SCOPE})"))
    weak = parts.where("weak").withColumn("cell", cells(f"greatest(0, start - {SCOPE})", f"end + {SCOPE}")).alias("w")
    other = parts.withColumn("cell", cells("start", "end")).alias("o")
    near = F.expr(f"""
        w.doc_id <=> o.doc_id AND w.version = o.version AND w.cell = o.cell AND w.secret != o.secret
        AND o.start <= w.end + {SCOPE} AND w.start <= o.end + {SCOPE}
    """)
    return weak.join(other, near, "left_semi").drop("cell").distinct()


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) per row of ``docs``: the places of all credentials and parts of them.

    A null text counts as empty. Equal rows get equal results; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # The texts are read once; what goes on is the lengths of matches and gaps.
    scanned = cut_lineage(
        texts.select("doc_id", F.xxhash64("text").alias("version"), F.array_compact(F.array(*map(matches, PARTS))).alias("parts"))
    )
    parts = cut_lineage(find_parts(scanned.where("size(parts) > 0")))
    spans = (
        parts.where("NOT weak").unionByName(completed(parts)).groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct("kind", "start", "end")).alias("spans"))
    )
    none = F.array().cast(SPANS)
    same = F.expr("t.doc_id <=> s.doc_id AND t.version = s.version")
    return scanned.alias("t").join(spans.alias("s"), same, "left").select("t.doc_id", F.coalesce("spans", none).alias("spans"))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many credentials of each sure kind, a digest of those, and a list of all parts."""
    sure = [part.kind for part in PARTS if not part.weak]
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return find_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in sure],
        F.sha2(span_text(of(*sure), KINDS), 256).alias("base_sha256"),
        span_text("spans", KINDS).alias("spans"),
    )
