"""Credentials in texts, found through an inverted index of trigrams.

A rule begins with one of its literals. The literals give a Boolean query on
trigrams: all trigrams of one literal, or all of another. The queries are
answered by intersecting the posting lists of the trigrams; only the texts that
remain are matched with the rule. Rules without a literal scan every text.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbuy.llm.spans import in_order, match_spans, no_spans


@dataclasses.dataclass(frozen=True)
class Rule:
    """A kind of secret: one of ``literals`` followed by ``rest``, kept if the match passes ``keep``."""

    kind: str
    literals: tuple[str, ...]
    rest: str
    any_case: bool = False
    keep: Callable[[Column], Column] | None = None

    @property
    def pattern(self) -> str:
        words = "|".join(self.literals)
        return (f"(?:(?i:{words}))" if self.any_case else f"(?:{words})" if words else "") + self.rest

    def trigram_query(self) -> list[list[str]]:
        """Alternatives, each a list of trigrams (in lower case) that a text must hold all of."""
        return [sorted({w.lower()[i : i + 3] for i in range(len(w) - 2)}) for w in self.literals]


_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""

RULES = [
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        _ASSIGNED + "[A-Za-z0-9+/_.=-]+",
        any_case=True,
        keep=lambda m: F.char_length(F.regexp_extract(m, "^[A-Za-z_]+" + _ASSIGNED + "(.+)$", 1)) >= 6,
    ),
    Rule("access", ("AKIA",), "[A-Z0-9]{16,}"),
    Rule("hex", (), "(?<![0-9a-f])[0-9a-f]{24,}"),
    Rule("private_key", ("-----BEGIN ",), "(?:[A-Z]+ ){0,3}PRIVATE KEY-----"),
    Rule("code_host", ("ghp_", "gho_", "ghs_"), "[A-Za-z0-9]{36,}"),
]


def trigram_postings(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """(trigram, row_key): which of the rules' trigrams each text holds, letters in lower case."""
    wanted = sorted({t for r in rules for words in r.trigram_query() for t in words})
    folded = docs.select("row_key", F.lower("text").alias("folded")).filter("folded is not null")
    held = F.array_compact(F.array(*[F.when(F.col("folded").contains(t), F.lit(t)) for t in wanted]))
    return folded.select(F.explode(held).alias("trigram"), "row_key").distinct()


def candidates(postings: DataFrame, rules: list[Rule]) -> DataFrame:
    """(row_key, kinds): texts that answer the trigram query of each kind."""
    terms = [(r.kind, i, t, len(words)) for r in rules for i, words in enumerate(r.trigram_query()) for t in words]
    if not terms:
        return postings.select("row_key", F.array(F.lit("")).alias("kinds")).limit(0)
    query = postings.sparkSession.createDataFrame(terms, "kind string, branch int, trigram string, needed long")
    met = postings.join(F.broadcast(query), "trigram").groupBy("row_key", "kind", "branch", "needed").count().filter("count = needed")
    return met.groupBy("row_key").agg(F.collect_set("kind").alias("kinds"))


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: its spans by start, then in the order of the rules.

    Matches of one rule never overlap each other; those of different rules may.
    A null text counts as empty. Repeated rows each keep their result, and an
    existing column ``secrets`` is replaced.
    """
    indexed = [r for r in rules if r.literals]
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    hits = candidates(trigram_postings(keyed, indexed), indexed).withColumnsRenamed({"row_key": "hit_key", "kinds": "hit_kinds"})
    joined = keyed.join(hits, keyed["row_key"] == hits["hit_key"], "left")
    text = F.coalesce("text", F.lit(""))

    def spans_of(rule: Rule) -> Column:
        spans = match_spans(rule.kind, text, rule.pattern)
        if rule.keep is not None:
            spans = F.filter(spans, lambda s: rule.keep(s["match"]))
        return F.when(F.array_contains("hit_kinds", rule.kind), spans).otherwise(no_spans()) if rule.literals else spans

    found = [spans_of(r) for r in rules]
    secrets = in_order(F.concat(*found), [r.kind for r in rules], kind_first=False)
    return joined.withColumn("secrets", secrets).drop("row_key", "hit_key", "hit_kinds")
