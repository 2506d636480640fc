"""Groups of records that are linked directly or through others."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finloom.session import job_path


def _stored(df: DataFrame) -> DataFrame:
    """Write a step's result to shared storage and go on from there: short plans, true sizes, nothing to redo."""
    path = job_path(df.sparkSession, "links", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_value_links(rows: DataFrame, id_col: str, values: dict[str, Column]) -> DataFrame:
    """Pairs ``(a, b)`` of ids that connect all ids with an equal value of the same kind.

    Each id is linked with one id that holds the value, not with all of them, so a value that very many ids share
    gives one pair for each. Null values link nothing.
    """
    kinds = F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in values.items())))
    held = rows.select(F.col(id_col).alias("id"), kinds.alias("of")).select("id", "of.*").where("value IS NOT NULL").distinct()
    hubs = held.groupBy("kind", "value").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return held.join(hubs, ["kind", "value"]).where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()


def linked_groups(ids: DataFrame, links: DataFrame) -> DataFrame:
    """``id``, ``group_id`` (the smallest id that links reach) and ``group_size`` for every distinct id of ``ids(id)``.

    In each round every node moves to the smallest node next to it and the links move along, until no link is left
    between different nodes. Nodes are compared by hash first: about half of them merge in a round, however long the
    chains are. Links may only name ids that ``ids`` holds.
    """
    def node(name: str) -> Column:
        return F.struct(F.xxhash64(name).alias("hash"), F.col(name).alias("id"))

    edges = _stored(links.select(node("a").alias("a"), node("b").alias("b")))
    roots = _stored(ids.select("id").distinct().select("id", node("id").alias("root")))
    while not edges.isEmpty():
        ends = edges.union(edges.select("b", "a"))
        moves = _stored(ends.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("from"), F.least("a", "b").alias("to")))
        roots = _stored(roots.join(moves, roots.root == F.col("from"), "left").select("id", F.coalesce("to", "root").alias("root")))
        left, right = moves.select(F.col("from").alias("a"), F.col("to").alias("to_a")), moves.select(F.col("from").alias("b"), F.col("to").alias("to_b"))
        edges = _stored(edges.join(left, "a").join(right, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a <> b").distinct())
    groups = roots.groupBy("root").agg(F.min("id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return roots.join(groups, "root").select("id", "group_id", "group_size")
