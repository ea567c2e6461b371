"""Lines that recur across documents, found with a tree of line templates.

A line is parsed by its number of tokens and its first tokens, which lead to a
leaf of fixed depth. Digits count as one variable field. In a leaf, two lines
follow the same template when they agree on at least two thirds of the tokens
that remain, taken as three runs; the third run is the variable field. In a
shorter line, any one token may be the variable field. The fewer tokens agree,
the more documents must share a template before it counts. Each template keeps
its lines in the first document and loses them in all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lines that agree on so many tokens recur from two documents on; each token less asks for twice as many.
SURE_TOKENS = 6
#: Leading tokens that lead to a leaf.
DEPTH = 3
#: From so many tokens on, a run of the line may vary; in shorter lines one token.
LEAST_VARIABLE = 15

_LAST = (1 << 63) - 1
_WORD_BITS = 63


def template_keys(tokens: Column) -> Column:
    """Templates that a line (an array of tokens) may follow: struct(template, agreed), with the number of tokens that agree.

    In lines under ``SURE_TOKENS`` tokens, numbers vary and so don't count as agreed.
    """
    n = F.size(tokens)
    third = F.ceil((n - DEPTH) / 3).cast("int")
    lead = F.slice(tokens, 1, DEPTH)
    runs = [F.slice(tokens, F.lit(DEPTH + 1) + third * i, third) for i in range(3)]
    varied = F.array(*[F.xxhash64(n, lead, F.lit(i), *[r for j, r in enumerate(runs) if j != i]) for i in range(3)])
    named = F.when(n >= SURE_TOKENS, n).otherwise(F.size(F.filter(tokens, lambda t: t != "0")))
    key = lambda template, agreed: F.struct(template.alias("template"), F.least(agreed, F.lit(SURE_TOKENS)).alias("agreed"))
    # The line's hash without one token's is the hash of all others.
    hashes = F.transform(tokens, lambda t, i: F.xxhash64(i, t))
    whole = F.aggregate(hashes, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))
    one_left_out = F.transform(hashes, lambda h, i: key(F.xxhash64(n, i, whole.bitwiseXOR(h)), named - F.when((n < SURE_TOKENS) & (F.get(tokens, i) == "0"), 0).otherwise(1)))
    short = F.concat(F.array(key(F.xxhash64(n, tokens), named)), one_left_out)
    return F.when(n >= LEAST_VARIABLE, F.transform(varied, lambda k: key(k, n))).otherwise(F.filter(short, lambda k: k["agreed"] > 0))


def _lines(docs: DataFrame) -> DataFrame:
    """(row_key, place, line, template, agreed) for every line that is not blank and every template it may follow."""
    fields = F.regexp_replace("text", "[0-9]+", "0")
    lines = docs.select("row_key", "place", F.posexplode(F.split(fields, "\n")).alias("line", "content"))
    parsed = lines.select("row_key", "place", "line", F.array_remove(F.split("content", r"[ \t\r]+"), "").alias("tokens"))
    return parsed.filter(F.size("tokens") > 0).select("row_key", "place", "line", F.inline(template_keys(F.col("tokens"))))


def drop_recurring_lines(docs: DataFrame, most_dropped: float = 1.0) -> DataFrame:
    """``docs`` with the lines that an earlier document already has taken out of ``text``.

    A text that would lose more than ``most_dropped`` of its characters is not a
    text with boilerplate but a copy. It keeps the lines of the document that it shares
    most lines with and loses the others, as that document did, so that a search for
    copies still finds the two alike. By default no text is taken for a copy.

    Documents come in the order of ``doc_id``; rows without one come last and
    count as one document, as do rows that share a ``doc_id``, so they don't
    take lines from each other. ``n_dropped`` counts the dropped lines. Every
    row stays, also one that loses all of its lines; a null text stays null.
    An existing column ``n_dropped`` is replaced.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.coalesce("doc_id", F.lit(_LAST)).alias("place"), "text")
    lines = _lines(keyed)
    # Documents are dealt over 64 bits; the bits that are set are a lower bound of their number that needs no list of them.
    seen = F.bit_count(F.bit_or(F.expr("shiftleft(1L, cast(pmod(xxhash64(place), 64) as int))")))
    shared = lines.groupBy("template").agg(F.min("place").alias("first"), F.max("place").alias("last"), seen.alias("seen"), F.min("agreed").alias("agreed"))
    enough = (F.col("agreed") >= SURE_TOKENS) | (F.col("seen") >= F.expr(f"shiftleft(2, {SURE_TOKENS} - agreed)"))
    first = shared.filter((F.col("first") < F.col("last")) & enough).select("template", "first")
    late = lines.join(first, "template").filter("place > first")

    find_copies = most_dropped < 1
    if find_copies:
        sources = late.groupBy("row_key", "first").agg(F.count("*").alias("n")).groupBy("row_key").agg(F.max_by("first", F.struct("n", -F.col("first"))).alias("original"))
        late = late.join(sources, "row_key").groupBy("row_key", "line").agg(F.bool_or(F.col("first") == F.col("original")).alias("copied"))

    # One bit per dropped line, so that a text of very many lines is still filtered in one pass.
    bit = F.expr(f"shiftleft(1L, line % {_WORD_BITS})")
    bits = {"_dropped": F.bit_or(bit)} | ({"_strange": F.bit_or(F.when(F.col("copied"), 0).otherwise(bit))} if find_copies else {})
    words = late.groupBy("row_key", (F.col("line") / _WORD_BITS).cast("int").alias("word")).agg(*[c.alias(n) for n, c in bits.items()])
    packed = words.groupBy("row_key").agg(*[F.map_from_entries(F.collect_list(F.struct("word", n))).alias(n) for n in bits], F.max("word").alias("most"))
    in_order = lambda n: F.transform(F.sequence(F.lit(0), "most"), lambda w: F.coalesce(F.element_at(n, w), F.lit(0))).alias(n)
    dropped = packed.select(F.col("row_key").alias("_row_key"), *map(in_order, bits))
    joined = docs.drop("n_dropped").withColumn("_key", F.xxhash64("doc_id", "text")).join(dropped, F.col("_key") == F.col("_row_key"), "left")

    def without(lines: str) -> tuple[Column, Column]:
        """The text without the lines whose bits are set, and their number."""
        stays = lambda line, i: F.coalesce(F.getbit(F.get(lines, (i / _WORD_BITS).cast("int")), i % _WORD_BITS), F.lit(0)) == 0
        text = F.when(F.col(lines).isNull(), F.col("text")).otherwise(F.array_join(F.filter(F.split("text", "\n"), stays), "\n"))
        return text, F.aggregate(F.coalesce(lines, F.array().cast("array<long>")), F.lit(0), lambda total, w: total + F.bit_count(w))

    text, n = without("_dropped")
    if find_copies:
        joined = joined.withColumn("_copy", F.char_length(text) < F.char_length("text") * (1 - most_dropped))
        joined = joined.withColumn("_dropped", F.when(F.col("_copy"), F.col("_strange")).otherwise(F.col("_dropped"))).drop("_copy", "_strange")
    cleaned = joined.withColumns({"text": text, "n_dropped": n})
    return cleaned.drop("_key", "_row_key", "_dropped")
