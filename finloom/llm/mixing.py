"""Mix sources to target weights.

The documents of a source are put in a random order and cut into blocks. The target of a source
says how many of its blocks are drawn, some of them twice. A tree then divides these quotas among the
output shards: at every node a random half of the quota units, drawn without replacement, goes to each
side, so the parts add up exactly and each shard's mixture follows a multivariate hypergeometric
distribution. A shard takes the next blocks of each source's random order and shuffles them locally.
Only sizes and block numbers are ever gathered; documents meet a small plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finloom.llm.frames import saved, sized

PLACES = 1 << 40
BLOCKS = 256  # of a source, at least
BLOCK_ROWS = 50_000


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """Add ``number`` and ``target`` to ``sizes(source, source_size)``.

    Sources in code-point order, null last, take the weights in turn and share ``share`` times the total
    size by weight. No target exceeds ``most`` times its source's size; what is left over is shared among
    the others by weight. Capping the sources in order of size per weight gives the same result as
    sharing again and again: the level only rises while the next source still lies below it.
    """
    if not 0 < share <= most:
        raise ValueError("share must lie above 0 and not exceed most")
    every, order = Window.partitionBy(F.lit(0)), Window.partitionBy(F.lit(0)).orderBy("fill", "number")
    sizes = sizes.withColumn("number", F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1)
    sizes = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int")))
    sizes = sizes.withColumn("cap", F.col("source_size") * float(most)).withColumn("fill", F.col("cap") / F.col("weight"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(every) * float(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (sizes.withColumn("level", level).withColumn("level", F.max("level").over(every))
            .withColumn("target", F.least("cap", F.col("weight") * F.col("level")))
            .select("source", "number", "source_size", "target"))


def split_quotas(units: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal ``units(number, unit)`` to ``shards`` (a power of two), halving at each node of a tree."""
    units = units.withColumn("shard", F.lit(0))
    level = 1
    while level < shards:
        node = Window.partitionBy("shard")
        rank = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed + level), "number", "unit"), "number", "unit"))
        units = (units.withColumn("half", (2 * rank > F.count("*").over(node) + F.col("shard") % 2).cast("int"))
                 .withColumn("shard", 2 * F.col("shard") + F.col("half")).drop("half"))
        level *= 2
    return units


def mix_sources(docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source",
                weights: list[int] | None = None, share: float = 1.0, most: float = 2.0, shards: int = 8,
                seed: int = 17) -> DataFrame:
    """Plan a mixture of ``docs`` in which each source has its target size.

    Returns one row per row of ``docs``: ``doc`` (all its columns), ``place`` (its random place in its source), ``size``, ``source_size``, ``target`` (see
    ``source_targets``) and ``shards``, an array with the output shard of every copy: empty if the document is
    left out. A document is drawn at most ``most`` times, rounded up. The sizes of the copies of a source
    come within one document of its target. The same rows and seed give the same plan, in any partitioning.
    Null sources form a source of their own; documents of null size count as 0.
    """
    if shards < 1 or shards & (shards - 1):
        raise ValueError("shards must be a power of two")
    docs = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                       F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(PLACES)).alias("place"))
    narrow = saved(docs.select("source", "size", "place"))
    blocks = max(BLOCKS, narrow.count() // BLOCK_ROWS)
    block = F.floor(F.col("place") * blocks / PLACES)
    filled = saved(narrow.groupBy("source", block.alias("block")).agg(F.sum("size").alias("words")))
    sources = saved(source_targets(filled.groupBy("source").agg(F.sum("words").alias("source_size")), weights or [1], share, most))

    # Whole passes over a source, then its first blocks; the last of these is cut at one place.
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    joined = filled.join(sized(sources.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    joined = joined.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    up_to = F.sum("words").over(Window.partitionBy("number").orderBy("block"))
    joined = saved(joined.withColumn("before", up_to - F.col("words")).withColumn("more", (F.col("before") < F.col("rest")) & (F.col("words") > 0)))
    last = joined.filter(F.col("more") & (F.col("before") + F.col("words") > F.col("rest")))
    cut = last.select(F.col("source").alias("of"), F.col("block").alias("cut_block"), "number", (F.col("rest") - F.col("before")).alias("room"))
    inside = narrow.join(sized(saved(cut)), F.col("source").eqNullSafe(F.col("of")) & (block == F.col("cut_block")))
    so_far = F.sum("size").over(Window.partitionBy("number").orderBy("place"))
    cuts = (inside.withColumn("so_far", so_far).filter(F.col("so_far") - F.col("size") / 2 <= F.col("room"))
            .groupBy("number").agg(F.max("place").alias("cut")))

    drawn = joined.withColumn("draw", F.explode(F.sequence(F.lit(1), F.col("passes").cast("int") + 1))).filter("draw <= passes OR more")
    of_source = Window.partitionBy("number")
    drawn = drawn.withColumn("unit", F.row_number().over(of_source.orderBy(F.xxhash64(F.lit(seed), "draw", "block"), "draw", "block")))
    drawn = saved(drawn.select("number", "block", "draw", "passes", "unit"))
    dealt = split_quotas(drawn.select("number", "unit"), shards, seed).select(
        "number", "shard", F.row_number().over(of_source.orderBy("shard", "unit")).alias("unit"))
    plan = (drawn.join(dealt, ["number", "unit"]).groupBy("number", "block")
            .agg(F.array_sort(F.collect_list(F.struct("draw", "shard"))).alias("draws")))
    edge = last.select("number", "block", F.lit(True).alias("edge")).join(cuts, "number", "left")
    plan = saved(joined.select("source", "number", "block", "source_size", "target", "passes")
                 .join(plan, ["number", "block"], "left").join(edge, ["number", "block"], "left"))

    plan = plan.select(F.col("source").alias("of"), F.col("block").alias("at"), "source_size", "target", "passes", "draws", "edge", "cut")
    drops = F.col("edge") & (F.col("cut").isNull() | (F.col("place") > F.col("cut")))
    stays = F.filter("draws", lambda x: (x["draw"] <= F.col("passes")) | ~F.coalesce(drops, F.lit(False)))
    return (docs.join(sized(plan), F.col("source").eqNullSafe(F.col("of")) & (block == F.col("at")))
            .select("doc", "place", "size", "source_size", "target", F.coalesce(F.transform(stays, lambda x: x["shard"]), F.array().cast("array<int>")).alias("shards")))


def mixed_rows(plan: DataFrame, seed: int = 17) -> DataFrame:
    """The mixture itself: ``shard``, ``position`` (a random order within the shard) and ``doc``, once for every
    copy. Write it partitioned by shard and sorted by position."""
    copies = plan.select("doc", "place", F.posexplode("shards").alias("copy", "shard"))
    return copies.select("shard", F.xxhash64(F.lit(seed), "copy", "place").alias("position"), "doc")
