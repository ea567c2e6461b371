"""Chats with tool calls, formatted for training.

Calls and results are linked by identifier, put in an order in which every call
of a turn follows the results it uses, checked against the schemas of their tools, and
written as canonical JSON: keys in order, no blanks. A conversation is never
gathered in one place; each of its events is a row with its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.workspace import cut

#: How an argument names the result of another call of its conversation.
RESULT_OF = "$result:"

_NUMBER = r"^(BIGINT|DECIMAL.*|DOUBLE|FLOAT)$"
_TYPES = {"string": "^STRING$", "integer": "^BIGINT$", "number": _NUMBER, "boolean": "^BOOLEAN$", "array": "^ARRAY<", "object": "^OBJECT<"}


def _json(**fields: Column) -> Column:
    """A JSON object with its keys in order; fields that are null are left out."""
    return F.to_json(F.struct(*[fields[k].alias(k) for k in sorted(fields)]))


def _answered(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Results with ``call_turn``, the turn of the latest call with their identifier up to them, and their ``place`` among its results.

    Both are null for a result that no call comes before. A conversation may number
    its calls anew in each turn.
    """
    asked = calls.select("conv_id", "call_id", "turn", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("content")).distinct()
    events = asked.union(results.select("conv_id", "call_id", "turn", F.lit(1).alias("kind"), "content"))
    upto = Window.partitionBy("conv_id", "call_id").orderBy("turn", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.when((F.col("kind") == 0) & F.col("conv_id").isNotNull() & F.col("call_id").isNotNull(), F.struct("turn"))
    met = events.withColumn("call", F.last(known, ignorenulls=True).over(upto)).filter("kind = 1").drop("kind")
    place = F.row_number().over(Window.partitionBy("conv_id", "call_id", "call").orderBy("turn", "content"))
    return met.select("conv_id", "call_id", "turn", "content", F.col("call.turn").alias("call_turn"), F.when(F.col("call").isNotNull(), place).alias("place"))


def call_levels(calls: DataFrame) -> DataFrame:
    """(conv_id, turn, call_id, level, misuse): a topological order of the calls within each turn.

    Results of earlier turns are there when a turn begins, so only calls that
    use each other within a turn need an order: ``level`` is one more than the
    highest level used, or 0. A used identifier means its latest call up to the
    turn. ``misuse`` lists results that come from a later turn or from no call.
    Calls that wait for each other, or for such calls, have no row. Each round
    settles one level of all turns.
    """
    node = ["conv_id", "turn", "call_id"]
    used = F.regexp_extract_all("arguments", F.lit(r'"\Q' + RESULT_OF + r'\E([^"]+)"'), F.lit(1))
    uses = calls.select(*node, F.explode(F.array_distinct(used)).alias("used")).distinct()
    known = calls.select("conv_id", F.col("call_id").alias("used"), "turn", F.lit(None).cast("string").alias("call_id")).distinct()
    by_name = Window.partitionBy("conv_id", "used").orderBy("turn")
    upto = by_name.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    called = F.when(F.col("call_id").isNull(), F.col("turn"))
    placed = known.unionByName(uses).withColumns({"used_turn": F.max(called).over(upto), "any_turn": F.max(called).over(Window.partitionBy("conv_id", "used"))})
    uses = cut(placed.filter("call_id is not null"))
    wrong = F.when(F.col("any_turn").isNull(), F.concat(F.lit("unknown result "), "used")).when(F.col("used_turn").isNull(), F.concat(F.lit("later result "), "used"))
    misuse = uses.groupBy(*node).agg(F.array_sort(F.collect_set(wrong)).alias("misuse"))
    waiting = cut(uses.filter("used_turn = turn").select(*node, "used"))
    settled = cut(calls.select(*node).distinct().join(waiting, node, "left_anti").withColumn("level", F.lit(0)))
    while not waiting.isEmpty():
        met = settled.withColumnRenamed("call_id", "used")
        state = waiting.join(met, ["conv_id", "turn", "used"], "left").groupBy(*node).agg((F.max("level") + 1).alias("level"), F.bool_and(F.col("level").isNotNull()).alias("ready"))
        ready = cut(state.filter("ready").drop("ready"))
        if ready.isEmpty():
            break
        settled = settled.union(ready)
        waiting = cut(waiting.join(ready, node, "left_anti"))
    return settled.join(misuse, node, "left")


def with_argument_errors(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """Add ``errors``: what a call's arguments break in the schema of their tool; empty if nothing.

    ``schemas`` has a row (tool, field, type, required) per argument; types are
    those of JSON schema. An argument that names a result fits any type.
    """
    parsed = calls.withColumn("parsed", F.try_parse_json("arguments"))
    is_object = F.schema_of_variant("parsed").startswith("OBJECT<")
    fields = schemas.filter("tool is not null and field is not null").groupBy("tool", "field").agg(F.min("type").alias("type"), F.bool_or("required").alias("required"))
    tools = fields.groupBy("tool").agg(F.map_from_entries(F.collect_list(F.struct("field", F.struct("type", F.coalesce("required", F.lit(False)).alias("required"))))).alias("fields"))
    given = F.from_json(F.to_json(F.when(is_object, F.col("parsed"))), "map<string, variant>")
    known = parsed.join(tools, "tool", "left").withColumn("given", given)

    def check(name: Column, value: Column) -> Column:
        kind = F.schema_of_variant(value)
        wanted = F.element_at("fields", name)["type"]
        fits = F.lit(False)
        for t, pattern in _TYPES.items():
            fits = fits | ((wanted == t) & kind.rlike(pattern))
        reference = F.coalesce(F.try_variant_get(value, "$", "string").startswith(RESULT_OF), F.lit(False))
        return F.when(wanted.isNull(), F.concat(F.lit("unknown "), name)).when(~(fits | reference), F.concat(F.lit("type "), name))

    missing = F.filter(F.map_keys("fields"), lambda f: F.element_at("fields", f)["required"] & ~F.map_contains_key("given", f))
    wrong = F.map_values(F.transform_values("given", check))
    errors = (
        F.when(F.col("fields").isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("given").isNull(), F.array(F.lit("not an object")))
        .otherwise(F.array_sort(F.concat(F.array_compact(wrong), F.transform(missing, lambda f: F.concat(F.lit("missing "), f)))))
    )
    return known.select(*calls.columns, errors.alias("errors"))


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """(conv_id, turn, level, call_id, part, message, errors): the events of all chats as canonical JSON.

    ``messages`` has (conv_id, turn, role, text), ``calls`` (conv_id, turn,
    call_id, tool, arguments) and ``results`` (conv_id, turn, call_id, content).
    Sorted by the five leading columns, nulls first, each conversation reads in
    order: a turn's message, then its calls, each followed by its result.
    ``errors`` of a call lists what its arguments break, results it can't use,
    ``no result``, ``circular`` and ``no identifier``; that of a result is ``no
    call`` or ``repeated result`` if it belongs to none. It is empty for everything else.

    A result belongs to the latest call up to it with its identifier, and the first
    such result stands beside the call. All other results stay in their own turn,
    behind its calls. Calls and results without conversation or identifier are linked to
    nothing. Rows that repeat a call in every column count as one; of different
    calls with one identifier in a turn, the first by tool and arguments gets the
    result. Messages and results all stay, repeated ones and those with nulls too;
    null fields are left out of the JSON.
    """
    node = ["conv_id", "turn", "call_id"]
    whole = calls.select(*node, "tool", "arguments").distinct()
    once = cut(with_argument_errors(whole.withColumn("place", F.row_number().over(Window.partitionBy(*node).orderBy("tool", "arguments"))), schemas))
    named = once.filter("conv_id is not null and turn is not null and call_id is not null")
    answers = cut(_answered(once, results))
    beside = answers.filter("place = 1").select("conv_id", F.col("call_turn").alias("turn"), "call_id", "content", "place", F.lit(True).alias("has_result"))
    ordered = once.join(call_levels(named), node, "left").join(beside, [*node, "place"], "left")

    no_errors = F.array().cast("array<string>")
    is_named = F.col("conv_id").isNotNull() & F.col("turn").isNotNull() & F.col("call_id").isNotNull()
    other = F.array_compact(F.array(
        F.when(F.col("has_result").isNull(), F.lit("no result")), F.when(is_named & F.col("level").isNull(), F.lit("circular")), F.when(~is_named, F.lit("no identifier"))
    ))
    arguments = F.coalesce(F.to_json(F.try_parse_json("arguments")), F.col("arguments"))
    call = _json(role=F.lit("assistant"), tool_call_id=F.col("call_id"), name=F.col("tool"), arguments=arguments)
    result = _json(role=F.lit("tool"), tool_call_id=F.col("call_id"), content=F.col("content"))
    parts = F.array(
        F.struct(F.lit(1).alias("part"), call.alias("message"), F.concat("errors", F.coalesce("misuse", no_errors), other).alias("errors")),
        F.struct(F.lit(2).alias("part"), F.when(F.col("has_result"), result).alias("message"), no_errors.alias("errors")),
    )
    last = F.lit((1 << 31) - 1)
    events = ordered.select("conv_id", "turn", F.coalesce("level", last).alias("level"), "call_id", F.inline(parts)).filter("message is not null")
    reason = F.when(F.col("place").isNull(), F.lit("no call")).otherwise(F.lit("repeated result"))
    stray = answers.filter("place is null or place > 1").select("conv_id", "turn", last.alias("level"), "call_id", F.lit(2).alias("part"), result.alias("message"), F.array(reason).alias("errors"))
    said = messages.select(
        "conv_id", "turn", F.lit(None).cast("int").alias("level"), F.lit(None).cast("string").alias("call_id"), F.lit(0).alias("part"),
        _json(role=F.col("role"), content=F.col("text")).alias("message"), no_errors.alias("errors"),
    )
    return said.union(events).union(stray)
