"""Exact similarity join of texts on the Jaccard similarity of their word shingles.

Two sets of sizes ``l <= s`` with similarity ``t`` or more differ in at most ``l * (1 - t) / t``
elements. The hash space is cut into more segments than that, so some segment holds the same subset
of both sets, the next segment differs by one element at most, and the next two by two: subsets are
indexed, and the neighbourhood of the segments after them is a filter. Where a size band is so crowded that short subsets would meet
by chance too often, the band gets half as many segments, each of which may differ by one element:
then every subset is also indexed with each single element left out. The cheaper of the two is chosen
for each band from the number of texts in it. Each pair found is verified on its whole sets.

Texts with equal sets are handled as one class throughout. A subset that very many classes share is
never expanded into all pairs: its classes are first compared with one of them, and only those that
end up in different components are compared with one another.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finloom.llm import text as T
from finloom.llm.components import connected_components
from finloom.llm.frames import arrow_rows, shuffle_partitions, sized, written

U64 = np.uint64
HASH_BITS = 54  # of a shingle; the ten bits above number the text within its chunk
SKETCH_WORDS = 8  # of 64 bits
TEXTS, TEXT_PAIRS = 500, 50  # whole texts, and pairs of them, that a Python worker gets at a time; all may be long
PAIRED = 64  # classes with one subset that are paired at once
CROWDED = 256  # rows of one subset in one map task from which they are dealt out
FLUSH_ROWS = 1_000_000
PARTITION_ROWS = 1_500_000

NEXT = np.uint32((1 << 15) - 1)  # parity of the next segment; the one after it takes the next 15 bits
PARITY = np.uint32((1 << 30) - 1)
LOOSE = np.uint32(1 << 30)  # the band allows one difference in each segment
SHORT = np.uint32(1 << 31)  # the subset with one element left out

ROW = np.dtype([("key", "<i8"), ("subset", "<u4"), ("parity", "<u4")])
CROWD_ROW = np.dtype([("key", "<i8"), ("subset", "<i8"), ("parity", "<u4")])


class Bands(NamedTuple):
    """Size bands: the smallest size of each, its number of segments, and differences per segment."""

    first: np.ndarray
    segments: np.ndarray
    allowed: np.ndarray
    percent: int


def shingle_sets(chunk: T.Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a chunk, ordered by text and hash."""
    found = T.words(chunk)
    hashes, owner = T.shingles(T.hash_words(chunk.data, found.start, found.end, lower=True), found.text, size)
    keys = np.sort(owner.astype(U64) << U64(HASH_BITS) | hashes >> U64(64 - HASH_BITS))
    if keys.size:
        keys = keys[np.r_[True, keys[1:] != keys[:-1]]]
    return (keys >> U64(HASH_BITS)).astype(np.int64), keys & U64((1 << HASH_BITS) - 1)


def class_keys(owner: np.ndarray, hashes: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and size of each text's whole set."""
    sizes = np.bincount(owner, minlength=texts)
    total = np.zeros(texts, U64)
    full = np.flatnonzero(sizes)
    if full.size:
        total[full] = np.add.reduceat(T.mix(hashes), (np.cumsum(sizes) - sizes)[full])
    return T.mix(total + sizes.astype(U64)).view(np.int64), sizes


def long_sketches(owner: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Parity of each large set's elements in at least as many cells as it has elements, else nothing.

    The number of cells is a power of two, so a sketch folds into one half as long.
    """
    begin = np.cumsum(sizes) - sizes
    out = [np.zeros(0, np.int64)]
    length = np.zeros(sizes.size + 1, np.int32)
    for k in np.flatnonzero(sizes > 64 * SKETCH_WORDS):
        bits = 1 << int(sizes[k] - 1).bit_length()
        odd = np.bincount((hashes[begin[k]:begin[k] + sizes[k]] % U64(bits)).astype(np.int64), minlength=bits) & 1
        out.append(np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64))
        length[k + 1] = bits // 64
    return pa.ListArray.from_arrays(pa.array(np.cumsum(length, dtype=np.int32)), pa.array(np.concatenate(out)))


def sketch_distance(a: Column, b: Column) -> Column:
    """Cells in which two long sketches differ, at most the elements that only one set has."""
    def halved(x: Column) -> Column:
        half = (F.size(x) / 2).cast("int")
        return F.zip_with(F.slice(x, F.lit(1), half), F.slice(x, half + 1, half), lambda p, q: p.bitwiseXOR(q))

    a, b = F.when(F.size(a) > F.size(b), halved(a)).otherwise(a), F.when(F.size(b) > F.size(a), halved(b)).otherwise(b)
    return F.aggregate(F.zip_with(a, b, lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda total, x: total + x)


def _describe(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    bits = 64 * SKETCH_WORDS
    for batch in batches:
        for chunk in T.chunks(batch.column(1)):
            texts = chunk.last - chunk.first
            owner, hashes = shingle_sets(chunk, size)
            keys, sizes = class_keys(owner, hashes, texts)
            odd = np.bincount(owner * bits + (hashes % U64(bits)).astype(np.int64), minlength=texts * bits) & 1
            sketch = np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64).reshape(texts, SKETCH_WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(chunk.first, texts), pa.array(keys), pa.array(sizes.astype(np.int32)),
                 *(pa.array(sketch[:, k].copy()) for k in range(SKETCH_WORDS)), long_sketches(owner, hashes, sizes)],
                names=["id", "key", "n", *(f"s{k}" for k in range(SKETCH_WORDS)), "long_sketch"])


def size_bands(largest: int, percent: int) -> np.ndarray:
    """Smallest size of each band; sizes that can only match themselves are below the first."""
    edges = [-(-percent // (100 - percent))]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, edges[-1] * 4 // 3))
    return np.array(edges)


def allocate(sizes: dict[int, int], percent: int) -> Bands:
    """Choose for each band whether its segments must be equal or may differ by one element.

    ``sizes``: number of classes by set size. The cost of a choice is the rows it indexes plus the
    pairs that would meet by chance.
    """
    first = size_bands(max(sizes, default=0), percent)
    values, counts = np.array(list(sizes), np.int64), np.array(list(sizes.values()), np.float64)
    segments, allowed = np.ones(first.size, np.int64), np.ones(first.size, np.int64)
    for b, low in enumerate(first):
        top = first[b + 1] - 1 if b + 1 < first.size else low
        differ = top * (100 - percent) // percent
        there = (values >= low) & (values <= top * 100 // percent)
        n, mean = counts[there].sum(), low
        strict, loose = differ + 1, -(-(differ + 1) // 2)
        chance = [np.exp(-2 * mean / strict), np.exp(-2 * mean / loose) * (1 + 2 * mean / loose)]
        costs = [n * strict + n * n / 2 * strict * chance[0] / 50, n * (mean + loose) + n * n / 2 * loose * chance[1] / 50]
        allowed[b] = 1 if costs[0] <= costs[1] else 2
        segments[b] = (strict, loose)[allowed[b] - 1]
    return Bands(first, segments, allowed, percent)


def subsets(owner: np.ndarray, hashes: np.ndarray, keys: np.ndarray, sizes: np.ndarray, wanted: np.ndarray,
            bands: Bands) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Class key, subset hash and parity of the next segment, for every segment of every wanted text,
    once for each band in which a set at most as large may lie."""
    own = np.searchsorted(bands.first, sizes, side="right") - 1
    least = np.searchsorted(bands.first, -(-sizes * bands.percent // 100), side="right") - 1
    for level in range(int((own - least)[wanted].max(initial=-1)) + 1):
        band = own - level
        take = wanted & (band >= np.maximum(least, 0))
        if not take.any():
            continue
        count = np.where(take, bands.segments[band], 0)
        base = np.cumsum(count) - count
        inside = take[owner]
        text, element = owner[inside], hashes[inside]
        segment = (element >> U64(HASH_BITS - 32)) * count[text].astype(U64) >> U64(32)
        cell = base[text] + segment.astype(np.int64)
        begin = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        value = T.mix(element * U64(0x9FB21C651E98DF25))
        total, parity = np.zeros(count.sum(), U64), np.zeros(count.sum(), np.uint32)
        total[cell[begin]] = np.add.reduceat(value, begin)
        parity[cell[begin]] = np.bitwise_xor.reduceat(np.uint32(1) << (element % U64(15)).astype(np.uint32), begin)
        after = np.arange(1, total.size + 1)
        after[(base + count - 1)[take]] = base[take]
        near = parity[after] | parity[after[after]] << np.uint32(15)
        holder = np.repeat(np.arange(sizes.size), count)
        place = T.mix((band[holder].astype(U64) << U64(40)) + (np.arange(total.size) - base[holder]).astype(U64) + U64(1))
        loose = bands.allowed[band[holder]] == 2
        near[loose] |= LOOSE
        yield keys[holder], T.mix(total + place), near
        if loose.any():
            short = loose[cell]
            cell = cell[short]
            yield keys[holder[cell]], T.mix(total[cell] - value[short] + place[cell]), near[cell] | SHORT


def _deal(rows: list[tuple[np.ndarray, ...]], partitions: int, salt: int) -> pa.RecordBatch:
    """Pack index rows by the partition of their subset; crowded subsets are dealt out evenly."""
    key, subset, parity = (np.concatenate(x) for x in zip(*rows, strict=True))
    target = ((subset >> U64(32)) % U64(partitions)).astype(np.int64)
    name = (target.astype(U64) << U64(32) | subset & U64(0xFFFFFFFF)).view(np.int64)
    order = np.argsort(name)
    key, parity, name, target = key[order], parity[order], name[order], target[order]
    begin = np.flatnonzero(np.r_[True, name[1:] != name[:-1]])
    length = np.diff(np.r_[begin, name.size])
    crowd = np.repeat(length > CROWDED, length)
    out: list[tuple[int, int, bytes]] = []
    for kind, rows_of in ((0, ~crowd), (1, begin[length > CROWDED])):
        packed = np.zeros(name[rows_of].size, ROW if kind == 0 else np.dtype("<i8"))
        if kind == 0:
            packed["key"], packed["subset"], packed["parity"] = key[rows_of], name[rows_of] & 0xFFFFFFFF, parity[rows_of]
        else:
            packed[:] = name[rows_of]
        edges = np.searchsorted(target[rows_of], np.arange(partitions + 1))
        out += [(p, kind, packed[edges[p]:edges[p + 1]].tobytes()) for p in np.flatnonzero(np.diff(edges))]
    spread = np.zeros(int(crowd.sum()), CROWD_ROW)
    spread["key"], spread["subset"], spread["parity"] = key[crowd], name[crowd], parity[crowd]
    out += [((salt + k) % partitions, 2, spread[at:at + 4096].tobytes()) for k, at in enumerate(range(0, spread.size, 4096))]
    p, kind, data = zip(*out, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(p, pa.int32()), pa.array(kind, pa.int32()), pa.array(data, pa.binary())],
                                      names=["p", "kind", "data"])


def _index(batches: Iterator[pa.RecordBatch], size: int, bands: Bands, partitions: int) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    rows: list[tuple[np.ndarray, ...]] = []
    held = 0
    for batch in batches:
        for chunk in T.chunks(batch.column(0)):
            owner, hashes = shingle_sets(chunk, size)
            keys, sizes = class_keys(owner, hashes, chunk.last - chunk.first)
            wanted = sizes >= bands.first[0]
            for k in np.flatnonzero(wanted):
                if (key := int(keys[k])) in seen:
                    wanted[k] = False
                seen.add(key)
            for found in subsets(owner, hashes, keys, sizes, wanted, bands):
                rows.append(found)
                held += found[0].size
            if held >= FLUSH_ROWS:
                yield _deal(rows, partitions, len(seen))
                rows, held = [], 0
    if held:
        yield _deal(rows, partitions, len(seen))


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of classes that share a subset; the rows of crowded subsets as they are."""
    plain, names, crowds, place = [], [], [], 0
    for batch in batches:
        for p, kind, data in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
            if kind == 0:
                plain.append(np.frombuffer(data, ROW))
                place = p
            elif kind == 1:
                names.append(np.frombuffer(data, "<i8"))
            else:
                crowds.append(np.frombuffer(data, CROWD_ROW))
    pairs = []
    if plain:
        rows = np.concatenate(plain)
        del plain
        order = np.argsort(rows["subset"], kind="stable")
        subset = rows["subset"][order]
        same = subset[1:] == subset[:-1]
        busy = np.isin(subset, (np.concatenate(names) & 0xFFFFFFFF).astype(np.uint32)) if names else np.zeros(subset.size, bool)
        rows = rows[order[np.r_[False, same] | np.r_[same, False] | busy]]
        rows = rows[np.lexsort((rows["key"], rows["parity"] >> 31, rows["subset"]))]
        short = rows["parity"] >= SHORT
        if rows.size:
            rows = rows[np.r_[True, (rows["subset"][1:] != rows["subset"][:-1]) | (rows["key"][1:] != rows["key"][:-1]) | (short[1:] != short[:-1])]]
        short = rows["parity"] >= SHORT
        begin = np.flatnonzero(np.r_[True, rows["subset"][1:] != rows["subset"][:-1]][:rows.size])
        length = np.diff(np.r_[begin, rows.size])
        full = np.add.reduceat((~short).astype(np.int64), begin) if rows.size else length
        if names:
            full[np.isin(rows["subset"][begin], (np.concatenate(names) & 0xFFFFFFFF).astype(np.uint32))] = PAIRED + 1
        crowded = np.repeat(full > PAIRED, length)
        if crowded.any():
            some = rows[crowded]
            more = np.zeros(some.size, CROWD_ROW)
            more["key"], more["parity"] = some["key"], some["parity"]
            more["subset"] = np.int64(place) << 32 | some["subset"].astype(np.int64)
            crowds.append(more)
        begin, length, full = (x[(full <= PAIRED) & (full > 0) & (length > 1)] for x in (begin, length, full))
        for k in range(PAIRED):
            more = (full > k) & (length > k + 1)
            begin, length, full = begin[more], length[more], full[more]
            if not begin.size:
                break
            rest = length - k - 1
            hub = np.repeat(begin + k, rest)
            other = hub + 1 + np.arange(hub.size) - np.repeat(np.cumsum(rest) - rest, rest)
            differ, loose = rows["parity"][hub] ^ rows["parity"][other], (rows["parity"][hub] & LOOSE) != 0
            near = (np.bitwise_count(differ & NEXT) <= np.where(loose, 3, 1)) & (np.bitwise_count(differ & PARITY) <= np.where(loose, 5, 2))
            a, b = rows["key"][hub[near]], rows["key"][other[near]]
            pairs.append(np.stack([np.minimum(a, b), np.maximum(a, b)], 1)[a != b])
    both = np.concatenate([np.zeros((0, 2), np.int64), *pairs])
    _, once = np.unique(T.mix(both[:, 0].view(U64).copy()) * U64(3) + T.mix(both[:, 1].copy().view(U64)), return_index=True)
    both = both[once]
    crowd = np.concatenate([np.zeros(0, CROWD_ROW), *crowds])
    none = lambda n, kind: pa.nulls(n, kind)
    names = ["a", "b", "subset", "parity"]
    for at in range(0, len(both), 100_000):
        part = both[at:at + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part[:, 0].copy()), pa.array(part[:, 1].copy()), none(len(part), pa.int64()), none(len(part), pa.int64())], names=names)
    for at in range(0, crowd.size, 100_000):
        part = crowd[at:at + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part["key"].copy()), none(part.size, pa.int64()), pa.array(part["subset"].copy()), pa.array(part["parity"].astype(np.int64))], names=names)


def _verify(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose whole sets are similar enough."""
    for batch in batches:
        for at in range(0, batch.num_rows, 32):
            part = batch.slice(at, 32)
            sets: list[list[np.ndarray]] = [[], []]
            for side in (0, 1):
                for chunk in T.chunks(part.column(2 + side)):
                    owner, hashes = shingle_sets(chunk, size)
                    sets[side] += np.split(hashes, np.searchsorted(owner, np.arange(1, chunk.last - chunk.first)))
            linked = []
            for x, y in zip(*sets, strict=True):
                shared = x.size + y.size - np.union1d(x, y).size
                linked.append(100 * shared >= percent * (x.size + y.size - shared))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], names=["a", "b"]).filter(pa.array(linked))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                   percent: int = 80) -> DataFrame:
    """Groups of texts linked by similar shingle sets.

    Returns one row per row of ``docs``: ``id``, ``n_shingles`` (size of its set) and ``group_id``, the
    smallest id that links reach. Words are runs of anything but ASCII white space, with A-Z in lower
    case; ``size`` words in a row make a shingle, and a shorter text is one shingle. Two texts are
    linked when ``100 * shared >= percent * all`` of their shingles. A text without words, or null, has
    an empty set and is linked with nothing. Ids must be whole numbers and should be unique: rows
    that share an id also share its group only if their texts are linked. An empty table gives an
    empty table; further columns are ignored.
    """
    if not 50 <= percent < 100:
        raise ValueError("percent must be at least 50 and below 100")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketch = [f"s{k}" for k in range(SKETCH_WORDS)]
    with arrow_rows(docs.sparkSession, TEXTS):
        texts = written(docs.mapInArrow(partial(_describe, size=size),
                                        "id long, key long, n int, " + ", ".join(f"{s} long" for s in sketch) + ", long_sketch array<long>"))
    classes = written(texts.filter("n > 0").groupBy("key").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), *(F.first(s).alias(s) for s in [*sketch, "long_sketch"])))
    sizes = {r.n: r["count"] for r in classes.groupBy("n").count().toLocalIterator()}
    bands = allocate(sizes, percent)
    rows = sum(n * c for n, c in sizes.items()) * (2.2 if (bands.allowed == 2).any() else 0.5)
    partitions = max(shuffle_partitions(docs.sparkSession), int(rows // PARTITION_ROWS) + 1)
    index = docs.select("text").mapInArrow(partial(_index, size=size, bands=bands, partitions=partitions),
                                           "p int, kind int, data binary")
    with arrow_rows(docs.sparkSession, TEXTS):
        met = written(index.repartitionById(partitions, F.col("p")).mapInArrow(_meet, "a long, b long, subset long, parity long"))

    def likely(pairs: DataFrame) -> DataFrame:
        """Pairs that sizes and sketches do not rule out."""
        a = classes.select(F.col("key").alias("a"), F.col("id").alias("id_a"), F.col("n").alias("n_a"), *(F.col(s).alias(f"{s}_a") for s in sketch))
        b = classes.select(F.col("key").alias("b"), F.col("id").alias("id_b"), F.col("n").alias("n_b"), *(F.col(s).alias(f"{s}_b") for s in sketch))
        differ = sum((F.bit_count(F.col(f"{s}_a").bitwiseXOR(F.col(f"{s}_b"))) for s in sketch), F.lit(0))
        both = F.col("n_a") + F.col("n_b")
        near = written(pairs.distinct().join(a, "a").join(b, "b")
                       .filter((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
                               & ((100 + percent) * differ <= (100 - percent) * both))
                       .select("a", "b", "id_a", "id_b", both.alias("both")))
        large = classes.filter(F.size("long_sketch") > 0)
        a, b = (large.select(F.col("key").alias(x), F.col("long_sketch").alias(f"long_{x}")) for x in ("a", "b"))
        known = F.col("long_a").isNotNull() & F.col("long_b").isNotNull()
        apart = (100 + percent) * sketch_distance(F.col("long_a"), F.col("long_b")) > (100 - percent) * F.col("both")
        return written(near.join(a, "a", "left").join(b, "b", "left").filter(~F.when(known, apart).otherwise(False))
                       .select("a", "b", "id_a", "id_b"))

    def verified(pairs: DataFrame) -> DataFrame:
        needed = sized(written(pairs.select(F.col("id_a").alias("id"), F.col("a").alias("key"))
                             .union(pairs.select("id_b", "b")).distinct()))
        found = docs.join(needed, "id").select("key", "text")
        with arrow_rows(docs.sparkSession, TEXT_PAIRS):
            return written(pairs.select("a", "b")
                           .join(found.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
                           .join(found.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
                           .select("a", "b", "text_a", "text_b")
                           .mapInArrow(partial(_verify, size=size, percent=percent), "a long, b long"))

    def links(pairs: DataFrame) -> DataFrame:
        """Enough verified pairs to connect whatever ``pairs`` can connect: first each class with the
        smallest it may be linked with, then all pairs whose ends are still apart."""
        pairs = likely(pairs)
        first = verified(written(pairs.groupBy("b", "id_b").agg(F.min(F.struct("a", "id_a")).alias("least"))
                               .select("least.a", "b", "least.id_a", "id_b")))
        roots = connected_components(first)
        left, right = (roots.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")) for x in ("a", "b"))
        apart = written(pairs.join(left, "a", "left").join(right, "b", "left")
                      .filter(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b", "id_a", "id_b"))
        return first if apart.isEmpty() else first.union(verified(apart))

    crowds = met.filter("subset IS NOT NULL").select("subset", F.col("a").alias("key"), "parity")
    whole = crowds.filter(F.col("parity") < int(SHORT))
    hubs = whole.groupBy("subset").agg(F.min("key").alias("hub"))
    stars = (crowds.join(hubs, "subset").filter("key <> hub")
             .select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b")))
    first = links(met.filter("subset IS NULL").select("a", "b").union(stars))
    roots = connected_components(first)
    if not crowds.isEmpty():
        placed = written(crowds.join(roots, crowds.key == roots.node, "left")
                       .select("subset", "key", "parity", F.coalesce("root", "key").alias("root")))
        split = placed.groupBy("subset").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
        mixed = written(placed.join(split.select("subset"), "subset"))
        left = mixed.filter(F.col("parity") < int(SHORT)).select("subset", F.col("key").alias("a"), F.col("parity").alias("near_a"), F.col("root").alias("root_a"))
        right = mixed.select("subset", F.col("key").alias("b"), F.col("parity").alias("near_b"), F.col("root").alias("root_b"))
        differ = lambda bits: F.bit_count(F.col("near_a").bitwiseXOR(F.col("near_b")).bitwiseAND(F.lit(int(bits))))
        loose = F.col("near_a").bitwiseAND(F.lit(int(LOOSE))) != 0
        near = left.join(right, (left.subset == right.subset) & (F.col("root_a") != F.col("root_b"))
                         & ((F.col("near_b") >= int(SHORT)) | (F.col("a") < F.col("b")))
                         & (differ(NEXT) <= F.when(loose, 3).otherwise(1)) & (differ(PARITY) <= F.when(loose, 5).otherwise(2)))
        second = links(near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
        roots = connected_components(first.union(second))
    member = texts.select("id", "key", F.col("n").alias("n_shingles")).join(roots.withColumnRenamed("node", "key"), "key", "left")
    member = member.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "key")).alias("root"))
    smallest = member.filter("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("group_id"))
    return member.join(smallest, "root", "left").select("id", "n_shingles", F.coalesce("group_id", "id").alias("group_id"))
