"""Secrets in texts: strong patterns alone, weak ones only with their complement.

Three strong kinds are reported wherever they match: ``assign`` (a value
assigned to a password, secret, token or API key), ``access`` (cloud access
key ids) and ``hex`` (long runs of hexadecimal digits).

Three weak kinds would flood a report on their own: ``user`` (mail addresses
and assigned user or client ids), ``mixed`` (long tokens that mix cases and
digits) and ``endpoint`` (URLs, IPv4 addresses, hosts with a port). Each kind
plays a role: identifier, secret or endpoint. Parts of a credential are linked
by an interval join: a weak part is reported only when parts of every
complementary role lie within ``scope`` code points. Identifiers need a
secret, secrets need an identifier, endpoints need both. Strong parts count as
partners, but for runs of decimal digits, which are mostly numbers.

Everything is Spark SQL. Texts are read once; only the places of matches are
shuffled. The join is by stretches of text, and matches of one kind never
overlap, so a part meets a bounded number of partners however long the text.

A missing text counts as empty, rows that repeat an id stay separate rows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.session import materialize

ASSIGN = (r"""(?=[PpSsTtAa])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
USER = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9.-]++"
        r"|(?=[CcUuLlAa])(?i:client_?id|user_?name|user|login|account)\x20?[:=]\x20?[A-Za-z0-9._-]{3,}")
ENDPOINT = (r"""[a-z][a-z0-9+]{1,15}://[^\s"'<>]+"""
            r"|(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?(?![\w])"
            r"|(?<![A-Za-z0-9.-])[A-Za-z0-9-]++\.[A-Za-z0-9.-]++:\d{2,5}")


def _always(match: Column) -> Column:
    return F.lit(True)


class Kind(NamedTuple):
    """``counts`` tells which matches are of the kind, ``links`` which of them can complete a weak part.

    ``hint`` is quickly found in every text that has a match.
    """

    name: str
    role: str
    strong: bool
    hint: str
    pattern: str
    counts: Callable[[Column], Column] = _always
    links: Callable[[Column], Column] = _always


#: The order decides between parts that begin at the same place.
KINDS = [
    Kind("assign", "secret", True, "[:=]", ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 1)) >= 12),
    Kind("access", "identifier", True, "AKIA", r"AKIA[A-Z0-9]+", lambda m: F.length(m) >= 18),
    Kind("hex", "secret", True, "[0-9a-f]{16}", r"[0-9a-f]{16,}", links=lambda m: m.rlike("[a-f]")),
    Kind("user", "identifier", False, "[@:=]", USER),
    Kind("mixed", "secret", False, "[0-9]", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+",
         lambda m: m.rlike("[0-9]") & m.rlike("[a-z]") & m.rlike("[A-Z]")),
    Kind("endpoint", "endpoint", False, r"://|\d\.\d|:\d", ENDPOINT),
]
COMPLEMENTS = {"identifier": ["secret"], "secret": ["identifier"], "endpoint": ["identifier", "secret"]}


def _matches(text: Column, kind: Kind) -> Column:
    """The matches of a kind in order, each with the width of the text since the one before it; null if none."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.split(text, kind.pattern, -1)
    return F.when(text.rlike(kind.hint) & (F.size(found) > 0), F.zip_with(between, found, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.length(match).alias("width"),
        kind.counts(match).alias("counts"), kind.links(match).alias("links"))))


def _per_kind(value: Callable[[Kind], object]) -> Column:
    return F.element_at(F.array(*[F.lit(value(kind)) for kind in KINDS]), F.col("kind") + 1)


def _parts(rows: DataFrame) -> DataFrame:
    """One row per match: ``row``, ``kind`` (place in KINDS), ``start``, ``end``, ``links``."""
    each = (rows.select("row", F.posexplode("kinds").alias("kind", "matches")).where(F.col("matches").isNotNull())
            .select("row", "kind", F.posexplode("matches").alias("nth", "match")).select("row", "kind", "nth", "match.*"))
    end = F.sum(F.col("gap") + F.col("width")).over(Window.partitionBy("row", "kind").orderBy("nth"))
    return (each.where(F.col("width").isNotNull()).withColumn("end", end).where("counts")
            .select("row", "kind", (F.col("end") - F.col("width")).alias("start"), "end", "links"))


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """The weak parts that have a partner of every complementary role within ``scope``."""
    def stretches(low: Column, high: Column) -> Column:
        return F.explode(F.sequence(F.floor(low / scope), F.floor(high / scope)))

    role = _per_kind(lambda kind: kind.role)
    needs = F.element_at(F.create_map(*[x for k, v in COMPLEMENTS.items() for x in (
        F.lit(k), F.array(*map(F.lit, v)))]), role)
    weak = (parts.where(~_per_kind(lambda kind: kind.strong)).select("row", "kind", "start", "end", needs.alias("needs"))
            .select("*", F.explode("needs").alias("role"))
            .select("*", stretches(F.col("start") - scope, F.col("end") + scope).alias("stretch")))
    partners = parts.where("links").select(
        "row", role.alias("role"), F.col("start").alias("from"), F.col("end").alias("to"),
        stretches(F.col("start"), F.col("end")).alias("stretch"))
    near = ((weak["row"] == partners["row"]) & (weak["role"] == partners["role"])
            & (weak["stretch"] == partners["stretch"])
            & (partners["to"] >= weak["start"] - scope) & (partners["from"] <= weak["end"] + scope))
    return (weak.join(partners, near, "left_semi").groupBy("row", "kind", "start", "end")
            .agg(F.count_distinct("role").alias("met"), F.first(F.size("needs")).alias("needed"))
            .where("met = needed").select("row", "kind", "start", "end"))


def find_secrets(docs: DataFrame, scope: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id and ``spans``, an array of (kind, start, end, strong) in order.

    Positions are code points and the end is exclusive. Documents without a
    finding have an empty array.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                                   F.array(*[_matches(text, kind) for kind in KINDS]).alias("kinds")), "secrets")
    parts = materialize(_parts(rows), "secrets")
    reported = parts.where(_per_kind(lambda kind: kind.strong)).select("row", "kind", "start", "end").unionAll(
        _linked(parts, scope))
    spans = reported.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("found"))
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    strong = F.array(*[F.lit(kind.strong) for kind in KINDS])
    named = F.transform(F.coalesce("found", F.array()), lambda x: F.struct(
        F.get(names, x["kind"]).alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
        F.get(strong, x["kind"]).alias("strong")))
    return rows.select("row", "id").join(spans, "row", "left").select(F.col("id").alias(id_col), named.alias("spans"))
