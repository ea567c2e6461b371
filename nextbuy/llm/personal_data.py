"""Personal data in texts, and the words that give it away.

Addresses and numbers are found by pattern. How much a word reveals of one is
estimated from the whole corpus: the pointwise mutual information of the two,
counted over whole documents, as a share of the information that the address
or number itself carries. Words above the threshold are marked for removal
wherever they stand in a text with that entity; words above a lower one are
marked to be generalised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbuy.llm.spans import in_order, match_spans, no_spans
from nextbuy.workspace import cut

KINDS = ["email", "ip", "card", "phone"]
#: Share of an entity's information that a word must give away to be removed or generalised.
REMOVE_SHARE, GENERALISE_SHARE = 0.9, 0.8
#: So many further documents, in which word and entity are independent, are added to those of a word. They damp chance meetings of rare words.
PRIOR_DOCUMENTS = 1

_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_WORD = r"\p{L}{4,}"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def value(digit: Column, i: Column) -> Column:
        v = digit.cast("int") * (1 + i % 2)
        return F.when(v > 9, v - 9).otherwise(v)

    values = F.transform(F.split(F.reverse(digits), "(?<=[0-9])(?=[0-9])"), value)
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def entity_spans(text: Column) -> Column:
    """Spans of e-mail addresses, IPv4 addresses, payment cards and phone numbers, by kind, then start."""
    email = match_spans("email", text, rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", only_if=f"{_LOCAL}@[A-Za-z0-9-]")
    ip = match_spans("ip", text, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
    # A blank or hyphen joins digits only if a digit follows; any other is masked, so that one class covers a number.
    masked = F.regexp_replace(text, r"[\x20-](?![0-9])", "_")
    card = F.when(text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}"), match_spans("card", masked, r"[0-9][0-9\x20-]++"))
    phone = match_spans("phone", text, r"\+[0-9][\x20().0-9-]+[0-9]")
    size = lambda s: F.char_length(_digits(s["match"]))
    return F.concat(
        email,
        F.filter(ip, lambda s: s["match"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        F.coalesce(F.filter(card, lambda s: size(s).between(16, 19) & _passes_luhn(_digits(s["match"]))), F.slice(ip, 1, 0)),
        F.filter(phone, lambda s: size(s).between(8, 15)),
    )


def _words(text: Column) -> Column:
    """The distinct words of a text in lower case."""
    # In lower case, a capital I with a dot leaves a combining dot behind.
    lowered = lambda w: F.translate(F.lower(w), "\u0307", "")
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), lowered))


def _same_documents(found: DataFrame) -> DataFrame:
    """(row_key, group, holders): the entities of each text, those that occur in the same documents as one group.

    Such entities share every figure, so a list of thousands of addresses is
    judged once. ``holders`` counts the documents of the group.
    """
    places = found.select("row_key", F.explode(F.array_distinct(F.transform("entities", lambda s: F.lower(s["match"])))).alias("entity"))
    holders = F.count("*")
    groups = places.groupBy("entity").agg(holders.alias("holders"), F.xxhash64(holders, F.sum(F.col("row_key").cast("decimal(20)"))).alias("group"))
    return places.join(groups, "entity").select("row_key", "group", "holders").distinct()


def telling_words(mentions: DataFrame, docs: DataFrame, total: int) -> DataFrame:
    """(group, word, share): words that give away much of the information of an entity.

    ``mentions`` has a row (group, holders, word) for every document with the
    entity and every word in it. Documents of a word are counted over all of
    ``docs``, which has ``total`` rows.
    """
    used = docs.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("documents"))
    pairs = mentions.groupBy("group", "holders", "word").agg(F.count("*").alias("together"))
    expected = F.col("holders") / F.lit(total)
    given_word = (F.col("together") + PRIOR_DOCUMENTS * expected) / (F.col("documents") + PRIOR_DOCUMENTS)
    # An entity in every document carries no information.
    judged = pairs.filter(F.col("holders") < total).join(used, "word").withColumn("share", F.log(given_word / expected) / -F.log(expected))
    return judged.filter(F.col("share") >= GENERALISE_SHARE).select("group", "word", "share")


def _term_spans(kind: str) -> Column:
    """Spans of the words listed in the column ``kind``, outside the entities."""
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(kind, "|"), F.lit(r")(?!\p{L})"))
    inside = lambda w: F.exists("entities", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"]))
    spans = F.filter(match_spans(kind, F.col("text"), pattern, only_if=_WORD), lambda w: ~inside(w))
    lowered = F.transform(spans, lambda w: F.struct(w["kind"].alias("kind"), w["start"].alias("start"), w["end"].alias("end"), F.lower(w["match"]).alias("match")))
    return F.when(F.size(kind) > 0, lowered).otherwise(no_spans())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, entities, terms) per row of ``docs`` (doc_id, text).

    ``entities`` are the spans found by pattern. ``terms`` are spans of kind
    ``remove`` or ``generalise``: words that reveal an entity of their text,
    wherever they stand in it. A null text counts as empty; repeated rows each
    keep their result.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), text.alias("text"), entity_spans(text).alias("entities"))
    found = cut(scanned.withColumn("text", F.when(F.size("entities") > 0, F.col("text"))))
    mentions = found.filter("text is not null").join(_same_documents(found), "row_key").select("row_key", "group", "holders", F.explode(_words(F.col("text"))).alias("word"))
    telling = telling_words(mentions, docs, found.count())
    marked = mentions.join(telling, ["group", "word"]).groupBy("row_key", "word").agg(F.max("share").alias("share"))
    listed = lambda when: F.sort_array(F.collect_list(F.when(when, F.col("word"))))
    words = marked.groupBy("row_key").agg(listed(F.col("share") >= REMOVE_SHARE).alias("remove"), listed(F.col("share") < REMOVE_SHARE).alias("generalise"))
    terms = F.array_sort(F.concat(_term_spans("remove"), _term_spans("generalise")))
    return found.join(words, "row_key", "left").select("doc_id", in_order(F.col("entities"), KINDS, kind_first=True).alias("entities"), F.coalesce(terms, no_spans()).alias("terms"))
