"""Repair the structure of conversations: an optional system turn, then turns of user and assistant in turn.

Each turn becomes one symbol, for its role and its fault. The cheapest edits follow from a table of costs over the four
places a conversation can be in (start, after system, after user, after assistant), filled from the last turn to the
first. Equal symbols in a row are taken together: the step of one symbol is a small matrix in which costs add and the
least one wins, and its powers of two are kept, so a run of any length takes a few products. Then the edits are read off
from the first turn to the last.

A conversation may be longer than a task can hold. Turns are therefore sorted into slices, and a slice sends one symbol
for each turn to the place where the edits are chosen. Texts stay in their slices.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finloom.llm.frames import saved, written

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3  # costs; keeping a turn is free
WHITE_SPACE = " \t\n\x0b\x0c\r"
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
NEEDED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}  # the role that an inserted or changed turn takes
AT_END = (0, 2 * INSERT, INSERT, 0)
Costs = tuple[int, ...]


def options(symbol: str) -> list[list[tuple[str, int, int]]]:
    """What can be done with a turn in each place: ``(edit, cost, next place)``. Symbol ``x`` must go; capitals are truncated."""
    extra = TRUNCATED if symbol.isupper() else 0
    out = []
    for place, follows in NEXT.items():
        edits = [("D", DELETE, place)]
        if symbol != "x":
            needed = NEEDED[place]
            edits += [("K", extra, follows[symbol.lower()])] if symbol.lower() in follows else []
            edits.append((needed.upper(), REROLE + extra, follows[needed]))
        out.append(edits)
    return out


def with_inserts(costs: list[int]) -> Costs:
    """Allow turns to be inserted first. Two suffice: a third would only lead back to a place seen before."""
    for _ in range(2):
        costs = [min(costs[p], INSERT + costs[NEXT[p][NEEDED[p]]]) for p in NEXT]
    return tuple(costs)


@cache
def power(symbol: str, exponent: int) -> tuple[Costs, ...]:
    """Costs from every place to every place over ``2 ** exponent`` turns of one symbol."""
    far = 1 << 60
    if exponent:
        half = power(symbol, exponent - 1)
        return tuple(tuple(min(a + half[mid][to] for mid, a in enumerate(row)) for to in NEXT) for row in half)
    columns = []
    for to in NEXT:
        direct = [min([cost for _, cost, after in edits if after == to], default=far) for edits in options(symbol)]
        columns.append(with_inserts(direct))
    return tuple(zip(*columns))


def advance(symbol: str, length: int, after: Costs) -> Costs:
    """Least costs before ``length`` turns of one symbol, given those after them."""
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in power(symbol, exponent))
    return after


def choose_edits(symbols: str) -> tuple[int, list[str]]:
    """The least cost and an edit for each turn, then one for the end.

    K keeps and D deletes a turn; U and A change its role to user or assistant; u or a before that, or at the end, inserts
    a turn. Of equally cheap edits the first in the order delete, insert, keep, change is taken, turn by turn.
    """
    runs = [(symbol, len(list(same))) for symbol, same in groupby(symbols)]
    ends = [AT_END]
    for symbol, length in reversed(runs):
        ends.append(advance(symbol, length, ends[-1]))
    place, edits = START, []
    for (symbol, length), after in zip(runs, reversed(ends[:-1])):
        inside = [after]
        for _ in range(length):
            inside.append(advance(symbol, 1, inside[-1]))
        choices = options(symbol)
        for here, then in zip(reversed(inside[1:]), reversed(inside[:-1])):
            edit = ""
            while True:
                fits = {name: to for name, cost, to in choices[place] if cost + then[to] == here[place]}
                inserted = NEXT[place][NEEDED[place]]
                if "D" not in fits and INSERT + here[inserted] == here[place]:
                    edit += NEEDED[place]
                    place = inserted
                    continue
                name = min(fits, key="DKUA".index)
                edit, place = edit + name, fits[name]
                break
            edits.append(edit)
    last = ""
    while AT_END[place]:
        last, place = last + NEEDED[place], NEXT[place][NEEDED[place]]
    return ends[-1][START], [*edits, last]


_short = lru_cache(maxsize=65536)(choose_edits)


def _plan(slices: pd.Series) -> pd.DataFrame:
    """Edits for conversations given as the symbols of their slices."""
    out = []
    for parts in slices:
        symbols = "".join(parts)
        cost, edits = (_short if len(symbols) <= 64 else choose_edits)(symbols)
        begins = [0]
        for part in parts:
            begins.append(begins[-1] + len(part))
        out.append((cost, [edits[a:b] for a, b in zip(begins, begins[1:])], edits[-1]))
    return pd.DataFrame(out, columns=["cost", "edits", "last"])


def sorted_turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """All turns in order, written once: ``row`` ascends within a conversation, whose turns may lie in several slices."""
    text = F.coalesce(text_col, F.lit(" ")).alias("text")
    rows = turns.select(F.struct(F.col(conv_col).alias("id")).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit(" ")).alias("role"), text)
    order = ["conv", "turn", "role", F.left("text", F.lit(40)), F.xxhash64("text")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return written(rows.withColumn("row", F.monotonically_increasing_id()).withColumn("slice", F.spark_partition_id()))


def find_faults(rows: DataFrame) -> DataFrame:
    """``conv``, ``slice``, ``row``, ``initial`` of the role (o if it is none of s, u, a) and the first ``fault`` of each turn, if any."""
    initial, seen = F.substring("role", 1, 1), F.struct("conv", "role", F.unhex(F.sha2("text", 256)).alias("digest"))
    ending = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    marks = saved(rows.select("conv", "slice", "row", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"), ending.alias("ending"), seen.alias("seen")))
    repeated = marks.groupBy("seen").agg(F.min("row").alias("first_row"), F.count("*").alias("times")).filter("times > 1").drop("times")
    fault = (F.when(F.col("ending") == "", "blank").when(F.col("row") > F.col("first_row"), "duplicate")
             .when(~F.col("ending").isin(".", "!", "?"), "truncated"))
    return marks.join(repeated, "seen", "left").select("conv", "slice", "row", "initial", fault.alias("fault"))


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find the faults of every conversation and the cheapest edits that leave an optional system turn followed by
    pairs of user and assistant, or nothing.

    Returns a report and the repaired turns. The report has a row per conversation: ``id``; ``gaps``, the numbers missing
    between the first and last turn; the turns that are ``blank``, ``duplicate`` (role and text came before) or
    ``truncated`` (no closing mark), each counted under its first fault; ``illegal`` pairs of neighbouring roles; ``cost``
    and ``audit``, a letter for each edit (Keep, Rerole, Delete, Insert). The repaired turns have ``id``, ``slice``,
    ``row``, ``step`` (these order them), ``role`` and ``text``.

    Turns without a number come first; turns with the same number are ordered by role and text. Null roles and texts
    count as a space, so null texts are blank. Null ids form a conversation. An empty table gives two empty ones.
    """
    rows = sorted_turns(turns, conv_col, turn_col, role_col, text_col)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    parts = find_faults(rows).groupBy("conv", "slice").agg(
        F.array_sort(F.collect_list(F.struct("row", symbol.alias("symbol"), "initial"))).alias("line"),  # at most a slice
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")))

    def letters(name: str) -> F.Column:
        return F.array_join(F.transform("line", lambda x: x[name]), "")

    part = F.struct("slice", F.get("line", F.lit(0))["row"].alias("first"), letters("symbol").alias("symbols"), letters("initial").alias("initials"))
    whole = parts.groupBy("conv").agg(F.array_sort(F.collect_list(part)).alias("parts"), *(F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")))
    plan = F.pandas_udf(_plan, "cost long, edits array<array<string>>, last string")
    plans = written(whole.withColumn("plan", plan(F.transform("parts", lambda x: x["symbols"]))).select("*", "plan.*").drop("plan"))

    initials = F.array_join(F.transform("parts", lambda x: x["initials"]), "")
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = rows.groupBy("conv").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))
    report = plans.join(gaps, "conv").select(
        F.col("conv.id").alias("id"), "gaps", "blank", "duplicate", "truncated",
        (F.length(initials) - 1 - F.regexp_count(initials, F.lit("(?=su|ua|au)"))).cast("long").alias("illegal"), "cost",
        F.translate(F.concat(F.array_join(F.flatten("edits"), ""), "last"), "uaUA", "IIRR").alias("audit"))

    edits = plans.select("conv", "last", F.element_at("parts", -1)["slice"].alias("last_slice"), F.explode(F.arrays_zip("parts", "edits")).alias("part"))
    edits = edits.select("conv", F.col("part.parts.slice").alias("slice"), F.col("part.parts.first").alias("first"), "part.edits",
                         F.when(F.col("part.parts.slice") == F.col("last_slice"), F.col("last")).otherwise("").alias("last"))
    at = (F.col("row") - F.col("first")).cast("int")
    rows = rows.join(edits, ["conv", "slice"]).select("conv", "slice", "row", "role", "text", F.get("edits", at).alias("edit"),
                                                      F.when(at == F.size("edits") - 1, F.col("last")).otherwise("").alias("last"))
    return report, rows.select(F.col("conv.id").alias("id"), "slice", "row", F.posexplode(_repaired()).alias("step", "turn")).select("id", "slice", "row", "step", "turn.*")


def _repaired() -> F.Column:
    """The turns that stand in the place of one: inserted before it, the turn itself, inserted after the last."""
    def inserted(letters: F.Column) -> F.Column:
        roles = F.filter(F.split(letters, ""), lambda x: x.isin("u", "a"))
        return F.transform(roles, lambda x: F.struct(F.when(x == "u", "user").otherwise("assistant").alias("role"), F.lit("").alias("text")))

    done = F.right("edit", F.lit(1))
    role = F.when(done == "U", "user").when(done == "A", "assistant").otherwise(F.col("role"))
    own = F.filter(F.array(F.struct(role.alias("role"), "text")), lambda _: done != "D")
    return F.concat(inserted(F.col("edit")), own, inserted(F.col("last")))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each id's parts, which come in order, joined by line breaks."""
    current, digest, kind = None, None, None

    def result(ids: list, digests: list) -> pa.RecordBatch:
        return pa.record_batch({"id": pa.array(ids, kind), "sha256": pa.array(digests, pa.string())})

    for batch in batches:
        ids, digests, kind = [], [], batch["id"].type
        for key, part in zip(batch["id"].to_pylist(), batch["part"]):
            if digest is None or key != current:
                if digest is not None:
                    ids.append(current)
                    digests.append(digest.hexdigest())
                current, digest = key, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(part.as_buffer())
        yield result(ids, digests)
    if digest is not None:
        yield result([current], [digest.hexdigest()])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``id`` and ``sha256`` of the ``role:text`` lines of repaired turns. Lines are joined within their slices first, then
    one task reads the parts of a conversation in order and keeps none of them."""
    line = F.struct("row", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    parts = turns.groupBy(F.struct("id").alias("conv"), "slice").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(line)), lambda x: x["line"]), "\n").alias("part"))
    ordered = parts.repartition("conv").sortWithinPartitions("conv", "slice").select("conv.id", "part")
    return ordered.mapInArrow(_digest, T.StructType([ordered.schema["id"], T.StructField("sha256", T.StringType())]))
