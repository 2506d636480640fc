"""Hard negatives for training embeddings: rows of another label that score nearly as high as a true match.

Scores are integer inner products. For each anchor the best rows are found with the threshold algorithm: every
dimension has a list of the candidates sorted by their value there, read from the top where the anchor's component
is positive and from the bottom where it is negative. Rows met in any list are scored at once. The values reached in
all lists bound the score of every row not met yet; reading ends when that bound lies strictly below what each window
still needs, so rows that tie are never missed.

Candidates are dealt into blocks with their own lists, and anchors into batches. Each task searches one block for one
batch and returns a handful of rows for each window, which are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finloom.llm.frames import saved

SCALE = 256
BLOCK_ROWS, BATCH_ANCHORS = 8192, 8192
LONG = np.iinfo(np.int64)


def usable(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` (each component x as floor(256 * x)) of the rows that can take part, one for each id."""
    bad = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE))
    kept = rows.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & ~bad)
    rows = kept.select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("long").alias("label"), whole.alias("vector")).alias("row"))
    return rows.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*")


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros. Float numbers where they hold all scores exactly."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest number type in which inner products of rows of ``a`` and ``b`` are exact."""
    largest = max(1, a.shape[1]) * np.abs(a.astype(float)).max(initial=0) * np.abs(b.astype(float)).max(initial=0)
    return np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else object


class SortedLists:
    """The candidates of a block, sorted by their value in each dimension."""

    def __init__(self, values: np.ndarray, ids: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.values = ids[by_id], np.ascontiguousarray(values[by_id])
        self.order = np.ascontiguousarray(np.argsort(-self.values, axis=0, kind="stable").T)
        self.sorted = np.ascontiguousarray(np.take_along_axis(self.values.T, self.order, axis=1))

    def search(self, anchor: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For every window from ``low`` to ``high``: the positions and scores of its best ``k`` allowed rows."""
        n = len(self.ids)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        scores, new = np.zeros(n, self.values.dtype), np.zeros(n, bool)
        met = np.zeros(n, bool)
        at, step = 0, max(64, n // 16)
        while True:
            end = min(n, at + step)
            new[:] = False
            new[self.order[up, at:end].ravel()] = True
            new[self.order[down, n - end:n - at].ravel()] = True
            if end == n:
                new[:] = True  # an anchor without any component reads no list
            new &= ~met
            rows = np.flatnonzero(new)
            scores[rows] = self.values[rows] @ anchor
            met |= new
            at = end
            bound = anchor[up] @ self.sorted[up, at - 1] + anchor[down] @ self.sorted[down, n - at]
            found = np.flatnonzero(met & allowed & (scores >= low.min()) & (scores <= high.max()))
            reached, best = scores[found], []
            for floor, ceiling in zip(low, high):
                inside = np.flatnonzero((reached >= floor) & (reached <= ceiling))
                top = inside[np.argsort(-reached[inside], kind="stable")[:k]]  # ids ascend, so ties go to the smaller
                best.append((found[top], reached[top]))
                needed = reached[top[-1]] if len(top) == k else floor
                if at < n and not bound < needed:
                    break
            else:
                return best


def _search_block(k: int, same_label: bool):
    """Search one block for one batch of anchors, each with its windows."""

    def run(anchors: pa.Table, block: pa.Table) -> pa.Table:
        out: dict[str, list] = {name: [] for name in ("anchor", "window", "id", "score")}
        if anchors.num_rows and block.num_rows:
            width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (anchors, block))
            queries, values = matrix(anchors["vector"], width), matrix(block["vector"], width)
            kind = exact_type(queries, values)
            if kind is object:
                queries, values = (np.vectorize(int, otypes=[object])(m) if m.size else m.astype(object) for m in (queries, values))
            lists = SortedLists(values.astype(kind), block["id"].to_numpy())
            labels = block["label"].to_numpy()[np.argsort(block["id"].to_numpy(), kind="stable")]
            for query, number, label, windows in zip(queries.astype(kind), anchors["id"].to_pylist(), anchors["label"].to_pylist(), anchors["windows"].to_pylist()):
                allowed = (labels == label) & (lists.ids != number) if same_label else labels != label
                limits = np.array([(w["low"], w["high"]) for w in windows], object if kind is object else np.float64)
                for window, (rows, scores) in zip(windows, lists.search(query, allowed, limits[:, 0], limits[:, 1], k)):
                    out["anchor"] += [number] * len(rows)
                    out["window"] += [window["id"]] * len(rows)
                    out["id"] += lists.ids[rows].tolist()
                    out["score"] += [max(LONG.min, min(LONG.max, int(s))) for s in scores]
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    return run


def _best_rows(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The best ``k`` rows, with their ``rank``, for every window of ``anchors(id, label, vector, windows)``."""
    kinds = ["label"] if same_label else []  # an anchor meets the blocks of its own label, or all blocks
    sizes = saved(rows.groupBy(*kinds).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")))
    batches = max(1, -(-anchors.count() // BATCH_ANCHORS))
    batch = F.pmod(F.xxhash64(F.lit("batch"), "id"), F.lit(batches)).cast("int")
    block = F.pmod(F.xxhash64(F.lit("block"), "id"), F.col("blocks")).cast("int")

    def with_sizes(some: DataFrame) -> DataFrame:
        return some.join(sizes, "label") if same_label else some.crossJoin(F.broadcast(sizes))  # a single row

    group = [F.col("label").alias("kind") if same_label else F.lit(0).cast("long").alias("kind")]
    own = [F.col(name).alias(name) for name in ("id", "label", "vector", "windows")]  # anchors come from ``rows``: new columns part the two
    left = with_sizes(anchors).select(*own, *group, batch.alias("batch"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    right = with_sizes(rows).select("id", "label", "vector", *group, block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("batch"))
    keys = ["kind", "batch", "block"]
    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInArrow(_search_block(k, same_label), "anchor long, window long, id long, score long"))
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "id", vector_col: str = "vector", label_col: str = "label",
                   positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """For each anchor and each of its best ``positives`` of the same label: the best ``negatives`` of other labels that
    score from ``low`` to ``high`` percent of the positive's score.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    Higher scores come first and ties go to the smaller id. ``is_anchor`` is a condition on the columns of ``rows``; ids
    and labels are integers. Rows with a null id, label or vector, or with a component that is null or not finite, take no
    part. Of rows that repeat an id, that with the largest label, then vector, counts. Shorter vectors end in zeros.
    Positives without a negative in range give no row, and so do scores below 0. An empty table gives no rows.
    """
    own_id = F.col(id_col).cast("long")
    chosen = rows.filter(is_anchor).select(own_id.alias("id")).distinct()
    rows = saved(usable(rows, id_col, vector_col, label_col))
    anchors = saved(rows.join(chosen, "id", "left_semi"))
    everything = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(int(LONG.min)).alias("low"), F.lit(int(LONG.max)).alias("high")))
    found = saved(_best_rows(anchors.withColumn("windows", everything), rows, positives, same_label=True).select("anchor", "id", "score"))

    score = F.col("score").cast("decimal(20,0)")
    floor, ceiling = F.ceil(score * low / 100).cast("long"), F.floor(score * high / 100).cast("long")
    windows = (found.select(F.col("anchor").alias("id"), F.struct("id", floor.alias("low"), ceiling.alias("high")).alias("window"))
               .filter("window.low <= window.high").groupBy("id").agg(F.collect_list("window").alias("windows")))  # at most ``positives``
    near = _best_rows(saved(anchors.join(windows, "id")), rows, negatives, same_label=False)
    near = near.select("anchor", "window", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return (near.join(found.withColumnRenamed("id", "window"), ["anchor", "window"])
            .select(F.col("anchor").alias("anchor_id"), F.col("window").alias("positive_id"), "rank", "negative_id",
                    F.col("score").alias("positive_score"), "negative_score"))
