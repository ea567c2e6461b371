"""Column expressions for places in a text: struct(kind, start, end, match), in code points, end exclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind: string, start: int, end: int, match: string>"

#: Matches whose places are summed up together.
RUN = 64


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def match_spans(kind: str, text: Column, pattern: str, only_if: str | None = None) -> Column:
    """All leftmost non-overlapping matches of a pattern that never matches the empty string.

    ``only_if`` is a cheaper pattern that every text with a match of interest contains.
    """
    pieces, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.zip_with(F.slice(pieces, 1, F.size(found)), found, lambda p, m: F.struct(F.char_length(p).alias("before"), m.alias("match")))
    # Each step of a running sum copies its array, so sums run over runs of matches and then inside each.
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(found) - 1) / RUN).cast("int")), lambda k: F.slice(lengths, k * RUN + 1, RUN))
    end_of = lambda at, m: at + m["before"] + F.char_length(m["match"])

    def next_run(so_far: Column, run: Column) -> Column:
        return F.struct(F.aggregate(run, so_far["at"], end_of).alias("at"), F.concat(so_far["starts"], F.array(so_far["at"])).alias("starts"))

    def add(so_far: Column, m: Column) -> Column:
        start = so_far["at"] + m["before"]
        end = start + F.char_length(m["match"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), m["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    starts = F.aggregate(runs, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")), next_run, lambda x: x["starts"])
    placed = F.zip_with(runs, starts, lambda run, at: F.aggregate(run, F.struct(at.alias("at"), no_spans().alias("spans")), add, lambda x: x["spans"]))
    return F.when(text.rlike(only_if or pattern), F.when(F.size(found) > 0, F.flatten(placed)).otherwise(no_spans())).otherwise(no_spans())


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.format_string("%s:%d:%d", s["kind"], s["start"], s["end"])), ",")


def in_order(spans: Column, kinds: list[str], kind_first: bool) -> Column:
    """Sort by start and the place of the kind in ``kinds``, or the other way round."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"])
    key = lambda s: [rank(s), s["start"]] if kind_first else [s["start"], rank(s)]
    keyed = F.transform(spans, lambda s: F.struct(*[c.alias(f"k{i}") for i, c in enumerate(key(s))], s["end"].alias("end"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda x: x["span"])


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by ``[kind]``; overlapping spans merge into the first of them."""

    def replace(so_far: Column, s: Column) -> Column:
        more = F.concat(so_far["out"], F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"]), F.lit("["), s["kind"], F.lit("]"))
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), F.when(s["start"] >= so_far["at"], more).otherwise(so_far["out"]).alias("out"))

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(by_start, start, replace, lambda x: F.concat(x["out"], F.substring(text, x["at"] + 1, F.char_length(text))))
