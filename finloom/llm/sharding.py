"""Cut a table into shards of equal size with a k-d tree over the metadata of its rows.

Every node of the tree holds a number of shards. It is split along the metadata dimension in which its rows are
widest, at the weighted median there (for an odd number of shards: at the matching weighted quantile), until every
leaf is one shard. So rows of a shard are alike, and a reader who wants some of them skips most shards.

Dimensions are compared by rank: each value becomes one of ``CODES`` codes, spread by the sizes of the rows.
Rows that share a code at the median are cut by a hash of their group and then by a hash of the row, so equal
texts stay in one shard unless the cut runs through them, and no value is too frequent to be split. Medians come
from sums per code, which Spark combines before it shuffles; only these sums and the tree itself leave the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finloom.llm.frames import saved, sized

CODES = 256
TIE_BITS, STEP_BITS = 48, 16  # half of the tie's bits belong to the group, half to the row
PRECISE = 1000  # a cut may be off by this part of a shard, or by one row
RUN_ROWS = 50_000  # rows numbered together


def number_of(text: Column) -> Column:
    """A number for each text, equal for equal texts: lets text columns serve as dimensions."""
    return F.pmod(F.xxhash64(text), F.lit(1 << 31))


def _constants(values: list, kind: str) -> Column:
    """An array of numbers as one small expression, which plans carry more lightly than hundreds of literals."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(f"array<{kind}>") if values else F.array().cast(f"array<{kind}>")


def rank_codes(rows: DataFrame, dimensions: list[str]) -> list[Column]:
    """The code of each dimension of ``rows``, which also have a ``size``. Nulls and NaN rank lowest."""
    steps = [k / CODES for k in range(1, CODES - 1)]
    values = [F.nanvl(d, F.lit(None).cast("double")) for d in dimensions]
    found = rows.agg(*(F.percentile_approx(v, steps).alias(d) for d, v in zip(dimensions, values))).first()
    codes = []
    for value, cuts in zip(values, found):
        edges = _constants(sorted(set(cuts or [])), "double")
        codes.append(F.when(value.isNull(), 0).otherwise(1 + F.size(F.filter(edges, lambda edge: edge <= value))))
    # Codes then stand as far apart as the sizes of the rows between them say.
    sums = rows.select("size", F.posexplode(F.array(*codes)).alias("axis", "code")).groupBy("axis", "code").agg(F.sum("size").alias("weight"))
    weights = {(row.axis, row.code): row.weight for row in sums.collect()}  # at most CODES for each dimension
    total = max(1, sum(weights.values()) // len(codes))
    spread = [[sum(weights.get((axis, c), 0) for c in range(code + 1)) * (CODES - 1) // total for code in range(CODES)] for axis in range(len(codes))]
    return [F.get(_constants(places, "long"), code) for places, code in zip(spread, codes)]


def _first_reached(sums: DataFrame, line: list[str], at: str) -> DataFrame:
    """The first ``at`` of every ``line`` whose weights up to there reach ``room``; what is left of ``room`` before it."""
    before = F.sum("weight").over(Window.partitionBy(*line).orderBy(at)) - F.col("weight")
    return (sums.withColumn("room", F.col("room") - before).filter("room <= weight")
            .groupBy(*line).agg(F.min_by(F.struct(at, "weight", "room"), at).alias("cut")).select(*line, "cut.*"))


def median_cuts(rows: DataFrame, precise: float) -> DataFrame:
    """Where to cut each node of ``rows(first, shards, size, places)`` that holds more than one shard: along ``axis``,
    rows whose place there is below ``low`` go left. The side weighs what it should, give or take ``precise``."""
    sums = (rows.filter("shards > 1").select("first", "shards", "size", F.posexplode("places").alias("axis", "place"))
            .groupBy("first", "shards", "axis", F.shiftright("place", TIE_BITS).alias("code")).agg(F.sum("size").alias("weight")))
    node, line = Window.partitionBy("first", "shards"), Window.partitionBy("first", "shards", "axis")
    sums = sums.withColumn("width", F.max("code").over(line) - F.min("code").over(line))
    sums = sums.withColumn("widest", F.max(F.struct("width", (-F.col("axis")).alias("axis"))).over(node)).filter("axis = -widest.axis")
    sums = sums.withColumn("room", F.sum("weight").over(line) * F.floor(F.col("shards") / 2) / F.col("shards"))
    cuts = saved(_first_reached(sums, ["first", "shards", "axis"], "code")
                 .select("first", "shards", "axis", F.shiftleft("code", TIE_BITS).alias("low"), "weight", "room"))
    left = TIE_BITS
    while left and not cuts.filter(F.col("weight") > precise).isEmpty():
        place = F.get("places", "axis")
        near = rows.join(sized(cuts.drop("weight")), ["first", "shards"]).filter(F.shiftright(place, left) == F.shiftright("low", left))
        left -= STEP_BITS
        sums = (near.groupBy("first", "shards", "axis", F.shiftleft(F.shiftright(place, left), left).alias("low"))
                .agg(F.sum("size").alias("weight"), F.first("room").alias("room")))
        cuts = saved(_first_reached(sums, ["first", "shards", "axis"], "low"))
    whole = F.when(2 * F.col("room") > F.col("weight"), 1 << left).otherwise(0)
    return cuts.select("first", "shards", "axis", (F.col("low") + whole).alias("low"))


def descend(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Move every row from its node to the child it belongs to."""
    goes_left, half = F.get("places", "axis") < F.col("low"), F.floor(F.col("shards") / 2).cast("int")
    node = (F.when(F.col("axis").isNull(), F.struct("first", "shards"))
            .when(goes_left, F.struct("first", half.alias("shards")))
            .otherwise(F.struct((F.col("first") + half).alias("first"), (F.col("shards") - half).alias("shards"))))
    others = [name for name in rows.columns if name not in ("first", "shards")]
    return rows.join(sized(cuts), ["first", "shards"], "left").select(*others, node.alias("node")).select(*others, "node.*")


def assign_shards(docs: DataFrame, size: Column, dimensions: list[Column], group: Column, id_col: str = "doc_id",
                  shards: int | None = None, shard_size: int | None = None) -> DataFrame:
    """Give every row of ``docs`` a shard and a place in it.

    Returns ``doc`` (all columns of the row), ``shard`` (from 0) and ``slot`` (from 0 without gaps, in random order).
    State the number of ``shards``, or the ``shard_size`` that none should exceed by much. Sizes of shards differ by
    about the largest row. Null sizes count as 0; null ids, groups and dimensions are values like others. Repeated
    rows are rows of their own. Fewer rows than shards leave some shards empty; an empty table gives none. The same
    rows give the same shards in any order and partitioning.
    """
    if (shards is None) == (shard_size is None):
        raise ValueError("state either shards or shard_size")
    tie = F.shiftleft(F.pmod(F.xxhash64(group), F.lit(1 << TIE_BITS // 2)), TIE_BITS // 2)
    salt = F.pmod(F.xxhash64(F.lit("row"), F.col(id_col).cast("string")), F.lit(1 << TIE_BITS // 2))
    weight = F.coalesce(size, F.lit(0)).cast("long")
    narrow = saved(docs.select(weight.alias("size"), *(d.cast("double").alias(f"d{k}") for k, d in enumerate(dimensions))))
    total, count = narrow.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    shards = shards or max(1, -(-total // shard_size))
    codes = rank_codes(narrow, [f"d{k}" for k in range(len(dimensions))])
    names = {f"d{k}": d.cast("double") for k, d in enumerate(dimensions)}
    rows = (docs.select(F.struct("*").alias("doc"), weight.alias("size"), (tie + salt).alias("tie"), *(d.alias(k) for k, d in names.items()))
            .select("doc", "size", "tie", F.array(*(F.shiftleft(c, TIE_BITS) + F.col("tie") for c in codes)).alias("places"),
                    F.lit(0).alias("first"), F.lit(shards).alias("shards")))
    nodes = saved(rows.drop("doc"))
    for _ in range((shards - 1).bit_length()):
        cuts = median_cuts(nodes, total / shards / PRECISE)
        nodes, rows = saved(descend(nodes, cuts)), descend(rows, cuts)

    # Rows are numbered in runs, and each run begins where the one before ended.
    order = F.xxhash64(F.lit("slot"), "tie")
    run = F.pmod(order, F.lit(max(1, count // shards // RUN_ROWS)))
    counts = nodes.groupBy(F.col("first").alias("of"), run.alias("at")).agg(F.count("*").alias("rows"))
    begins = F.sum("rows").over(Window.partitionBy("of").orderBy("at")) - F.col("rows")
    begins = sized(saved(counts.select("of", "at", begins.alias("begin"))))
    rows = rows.select("doc", "size", F.col("first").alias("shard"), order.alias("order"), run.alias("run"), F.col(f"doc.{id_col}").alias("id"))
    number = F.row_number().over(Window.partitionBy("shard", "run").orderBy("order", "id", "size")) - 1
    return (rows.withColumn("number", number).join(begins, (F.col("shard") == F.col("of")) & (F.col("run") == F.col("at")))
            .select("doc", "shard", (F.col("begin") + F.col("number")).alias("slot")))


def write_shards(assigned: DataFrame, path: str) -> DataFrame:
    """Write the result of ``assign_shards`` as Parquet, a folder ``shard=N`` for each shard, and return the written rows."""
    assigned.write.partitionBy("shard").parquet(path)
    schema = assigned.select("doc", "slot", "shard").schema
    return assigned.sparkSession.read.schema(schema).parquet(path)
