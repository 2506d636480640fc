"""Exact deduplication by merging sorted runs of text digests up a tree.

Every row belongs to one of many runs. In each round, groups of runs exchange their digests and are
merged: equal digests become one entry that carries the row to keep and the number of rows so far.
Rows are combined before every exchange, so a text that fills a third of the table reaches a merge as
a few entries, and no merge sees more entries of a text than there are runs in a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finloom.llm.frames import saved, shuffle_partitions, sized

FAN_IN = 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def fold_case(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def merge_runs(digests: DataFrame, keep: str) -> DataFrame:
    """One row per ``(digest, proof)``: the ``best`` row and the ``total`` of rows.

    ``digests`` has ``digest``, ``proof``, ``id`` and ``row``. Two digests count as equal only if the
    second, independent hash in ``proof`` is equal as well.
    """
    best = F.max if keep == "largest" else F.min
    runs = shuffle_partitions(digests.sparkSession)
    merged = digests.select("digest", "proof", F.struct("id", "row").alias("best"), F.lit(1).cast("long").alias("total"),
                            F.pmod(F.xxhash64("row"), F.lit(runs)).alias("run"))
    while True:
        runs = -(-runs // FAN_IN)
        merged = (merged.withColumn("run", F.floor(F.col("run") / FAN_IN))
                  .groupBy("run", "digest", "proof").agg(best("best").alias("best"), F.sum("total").alias("total")))
        if runs == 1:
            return merged.drop("run")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """Which row stays of every group of equal texts.

    Returns one row per row of ``docs``: ``id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` (lower-case
    hex SHA-256 of the folded text). Texts are equal when they are identical after lower-casing A-Z;
    null counts as empty. ``keep`` names the id that stays, ``smallest`` or ``largest``; of repeated rows
    with that id exactly one is kept. Null ids lose to all others. Further columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    folded = fold_case(F.col(text_col))
    rows = saved(docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(folded, 256)).alias("digest"),
                             F.xxhash64(folded).alias("proof")).withColumn("row", F.monotonically_increasing_id()))
    ranked = rows
    if keep == "smallest":  # nulls sort first
        ranked = rows.withColumn("id", F.struct(F.col("id").isNull().alias("none"), "id"))
    best = merge_runs(ranked, keep)
    best_id = F.col("best.id.id") if keep == "smallest" else F.col("best.id")
    best = best.select("digest", "proof", best_id.alias("keep_id"), F.col("best.row").alias("keep_row"), F.col("total").alias("group_size"))
    return rows.join(best, ["digest", "proof"]).select(
        "id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.lower(F.hex("digest")).alias("digest"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of every group of equal texts, chosen as in ``exact_groups``."""
    groups = saved(exact_groups(docs, id_col, text_col, keep).groupBy("id", "digest")
                   .agg(F.max("kept").alias("kept"), F.count("*").alias("rows")).filter("kept"))
    mark = F.struct(F.col(id_col).alias("id"), F.sha2(fold_case(F.col(text_col)), 256).alias("digest"))
    names = docs.columns
    marked = docs.select(F.struct("*").alias("doc"), mark.alias("mark"))

    def chosen(some: DataFrame) -> DataFrame:
        right = sized(some.select(F.struct("id", "digest").alias("kept_mark")))
        return marked.join(right, F.col("mark.id").eqNullSafe(F.col("kept_mark.id"))
                           & (F.col("mark.digest") == F.col("kept_mark.digest")), "left_semi")

    once, repeated = chosen(groups.filter("rows = 1")), groups.filter("rows > 1")
    if not repeated.isEmpty():
        once = once.union(chosen(repeated).dropDuplicates(["mark"]))
    return once.select(*(F.col("doc").getField(name).alias(name) for name in names))
