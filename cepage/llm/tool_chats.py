"""Chats with tool calls as training rows: linked, checked, ordered and serialised.

Results find their calls by identifier in a hash join.  Arguments are checked
against the tools' parameters, and every message becomes canonical JSON: keys in
order, no spaces.  A message never comes before one that it needs: a result
follows its call, and a call follows the results that its arguments name as
``@result:<call id>``.  Everything runs as built-in column functions, and a
message stays a row of its own, so a chat may have any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepage.session import discard, store

REFERENCE = r"@result:([A-Za-z0-9_.-]+)"


def check_arguments(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Add ``problem`` to calls: null, or why the arguments do not fit.

    ``tools`` has one row per parameter: ``tool``, ``parameter``, ``type`` (as
    Spark names the type of a JSON value: string, bigint, double, boolean,
    array, object) and ``required``.  A tool without parameters has one row with
    a null ``parameter``.
    """
    known = tools.select("tool").distinct().withColumn("known", F.lit(True))
    parsed = calls.withColumn("value", F.try_parse_json("arguments"))
    given = (parsed.where(F.schema_of_variant("value").startswith("OBJECT"))
             .select("conv_id", "call_id", "tool", F.explode(F.map_entries(
                 F.col("value").cast("map<string,variant>"))).alias("entry"))
             .select("conv_id", "call_id", "tool", F.col("entry.key").alias("parameter"),
                     F.lower(F.regexp_extract(F.schema_of_variant("entry.value"), r"^\w+", 0)).alias("found")))
    expected = calls.select("conv_id", "call_id", "tool").join(tools.where("parameter is not null"), "tool")
    misfits = (expected.join(given, ["conv_id", "call_id", "tool", "parameter"], "full")
               .withColumn("misfit", F.when(F.col("type").isNull(), F.concat(F.lit("unexpected "), "parameter"))
                           .when(F.col("found").isNull() & F.col("required"), F.concat(F.lit("missing "), "parameter"))
                           .when((F.col("found") != F.lower("type")) & (F.col("found") != "void"),
                                 F.concat(F.lit("wrong type of "), "parameter"))
                           .when((F.col("found") == "void") & F.col("required"), F.concat(F.lit("missing "), "parameter")))
               .groupBy("conv_id", "call_id").agg(F.min("misfit").alias("misfit")))
    return (parsed.join(known, "tool", "left").join(misfits, ["conv_id", "call_id"], "left")
            .withColumn("problem", F.when(F.col("known").isNull(), "unknown tool")
                        .when(F.coalesce(~F.schema_of_variant("value").startswith("OBJECT"), F.lit(True)),
                              "arguments are not a JSON object")
                        .otherwise(F.col("misfit")))
            .withColumn("canonical", F.coalesce(F.to_json("value"), "arguments"))
            .drop("value", "known", "misfit"))


def order_calls(calls: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``call_id``, ``place``, ``done`` and ``depth`` of every call that can be ordered.

    ``answered`` is the turn of a call's last result, and ``done`` its place.
    Sorting by place and depth puts each call after those whose results it uses.
    Calls are settled in turns, first those that need nothing; calls that wait
    for each other are left out.  References to unknown calls are ignored.
    """
    needs = (calls.select("conv_id", "call_id", F.explode(F.array_distinct(
        F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1)))).alias("needed"))
        .join(calls.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"]))
    needs = store(needs)
    own = calls.select("conv_id", "call_id", "turn", F.coalesce("answered", "turn").alias("answered"))
    settled = store(own.join(needs, ["conv_id", "call_id"], "left_anti")
                    .select("conv_id", "call_id", F.col("turn").alias("place"),
                            F.greatest("turn", "answered").alias("done"), F.lit(0).alias("depth")))
    while True:
        ready = (needs.join(settled.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"], "left")
                 .groupBy("conv_id", "call_id")
                 .agg(F.max("done").alias("place"), F.max("depth").alias("depth"),
                      F.bool_and(F.col("place").isNotNull()).alias("ready"))
                 .where("ready").join(settled.select("conv_id", "call_id"), ["conv_id", "call_id"], "left_anti")
                 .join(own, ["conv_id", "call_id"])
                 # A call and its result take two steps.
                 .select("conv_id", "call_id", F.greatest("place", "turn").alias("place"),
                         F.greatest("place", "turn", "answered").alias("done"), (F.col("depth") + 2).alias("depth")))
        ready = store(ready)
        if ready.isEmpty():
            discard(ready)
            discard(needs)
            return settled
        grown = store(settled.unionByName(ready))
        discard(settled)
        discard(ready)
        settled = grown


def format_tool_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per message with its order in the chat, its state and its JSON.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``call_id``,
    ``tool`` and ``arguments``; a call has a tool, a result has the role
    ``tool``.  Sort a chat by ``place``, ``depth``, ``turn`` and ``json``.
    ``problem`` is null for a sound message; otherwise it says what is wrong with
    the arguments, or that a result has no call, a call has no result, or calls
    wait for each other.  A call that is delivered again counts once, with its
    first turn; other repeated rows stay.  Null texts stay null in the JSON.
    """
    messages = messages.select("conv_id", "turn", "role", "text", "call_id", "tool", "arguments")
    is_call = F.col("tool").isNotNull() & F.col("call_id").isNotNull()
    is_result = F.coalesce(~is_call, F.lit(True)) & F.col("role").eqNullSafe("tool")
    results = messages.where(is_result)
    answers = results.groupBy("conv_id", "call_id").agg(F.max("turn").alias("answered"))
    calls = store(messages.where(is_call).groupBy("conv_id", "call_id")
                  .agg(F.min(F.struct("turn", "role", "text", "tool", "arguments")).alias("first"))
                  .select("conv_id", "call_id", "first.*").join(answers, ["conv_id", "call_id"], "left"))
    linked = store(check_arguments(calls, tools).join(order_calls(calls), ["conv_id", "call_id"], "left")
                   .withColumn("problem", F.coalesce("problem", F.when(F.col("place").isNull(), "calls wait for each other")
                                                     .when(F.col("answered").isNull(), "no result"))))
    made = linked.select(
        "conv_id", F.coalesce("place", "turn").alias("place"), F.coalesce("depth", F.lit(0)).alias("depth"), "turn",
        "role", "call_id", "problem",
        F.concat(F.lit('{"call":{"arguments":'), F.when(F.try_parse_json("canonical").isNotNull(), F.col("canonical"))
                 .otherwise(_quoted("arguments")), F.lit(',"id":'), _quoted("call_id"), F.lit(',"tool":'), _quoted("tool"),
                 F.lit('},"content":'), _quoted("text"), F.lit(',"role":'), _quoted("role"), F.lit("}")).alias("json"))
    place = linked.select("conv_id", "call_id", F.coalesce("place", "turn").alias("place"),
                          F.coalesce("depth", F.lit(0)).alias("depth"))
    found = (results.join(place, ["conv_id", "call_id"], "left")
             .select("conv_id", F.greatest("place", "turn").alias("place"), (F.coalesce("depth", F.lit(0)) + 1).alias("depth"),
                     "turn", "role", "call_id", F.when(F.col("place").isNull(), "no call").alias("problem"),
                     F.concat(F.lit('{"call_id":'), _quoted("call_id"), F.lit(',"content":'), _quoted("text"),
                              F.lit(',"role":"tool"}')).alias("json")))
    plain = (messages.where(F.coalesce(~is_call, F.lit(True)) & ~F.col("role").eqNullSafe("tool"))
             .select("conv_id", F.col("turn").alias("place"), F.lit(0).alias("depth"), "turn", "role", "call_id",
                     F.lit(None).cast("string").alias("problem"),
                     F.concat(F.lit('{"content":'), _quoted("text"), F.lit(',"role":'), _quoted("role"), F.lit("}"))
                     .alias("json")))
    return made.unionByName(found).unionByName(plain)


def _quoted(column: str):
    """A string column as a JSON string; null as ``null``."""
    listed = F.to_json(F.array(F.col(column)))
    return F.substring(listed, F.lit(2), F.length(listed) - 2)
