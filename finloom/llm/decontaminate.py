"""Find benchmark passages in documents, also when some words were changed.

A random walk over the words from some place on reads a word at each step and then moves on or stays, as a random bit of that
word says. Two stretches that differ by few edits mostly fall back into step after each edit, so their walks read the same word
at most steps: edit distance becomes Hamming distance. The words read at a few sampled steps form a key. Every place of the
documents is looked up by its key for each of several walks, whose steps and number follow from the size of the items, and items
are known by the keys of all their own places, so no single word decides whether a copy is found. Around each place found, the item
is verified by its exact edit distance in words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from finloom.llm import text as T

U64 = np.uint64
KEY_STEP = U64(0x9E3779B97F4A7C15)
KNOWN_BITS = 20
ITEMS = 20_000  # searched for in one pass over the documents
EXACT_WORDS = 4  # that are looked up of an item which may not be edited
#: Smallest size of item, steps of a walk, steps sampled of them, and walks: enough that of copies with a fifth of their words
#: edited, at random or evenly, more than 99% are found at every size.
WALKS = ((1, 5, 2, 10), (10, 8, 3, 10), (20, 10, 4, 10))


class Walk(NamedTuple):
    """A walk over words: it moves on where the bit of a word's hash for that step is set, or always if ``seed`` is 0."""

    seed: int
    sampled: tuple[int, ...]


class Keys(NamedTuple):
    """All keys of items for one walk, in order."""

    walk: Walk
    known: np.ndarray  # whether any key begins with these bits
    keys: np.ndarray
    item: np.ndarray
    offset: np.ndarray


class Index(NamedTuple):
    ids: list
    items: list[np.ndarray]
    keys: list[Keys]
    percent: int


def word_hashes(chunk: T.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every word without punctuation; A-Z count as lower case."""
    words = T.plain_words(chunk)
    return T.hash_words(chunk.data, words.start, words.end, lower=True), words.text


def first_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> U64(64 - KNOWN_BITS)).view(np.int64)


def edits_allowed(size: int, percent: int) -> int:
    return size * (100 - percent) // 100


def walks_for(size: int, percent: int) -> list[Walk]:
    """The walks that look for items of ``size`` words: longer ones for longer items. One that may not be edited is looked up by
    its first words."""
    if edits_allowed(size, percent) == 0:
        return [Walk(0, tuple(range(min(size, EXACT_WORDS))))]
    least, steps, sampled, number = max(row for row in WALKS if row[0] <= size)
    draw = np.random.default_rng(least)
    return [Walk(int(draw.integers(1, 1 << 62)), tuple(sorted(draw.choice(steps, sampled, replace=False).tolist()))) for _ in range(number)]


def step_bits(hashes: np.ndarray, walk: Walk) -> np.ndarray:
    return T.mix(hashes ^ U64(walk.seed)) if walk.seed else np.full(hashes.size, ~U64(0))


def places_read(hashes: np.ndarray, walk: Walk) -> np.ndarray:
    """For a walk from each word on: where it is at each sampled step, a row for each step. Past the end it stands still."""
    bits = np.append(step_bits(hashes, walk), U64(0))
    place, found = np.arange(hashes.size), []
    for step in range(walk.sampled[-1] + 1):
        if step in walk.sampled:
            found.append(place)
        place = place + (bits[place] >> U64(step) & U64(1)).view(np.int64)
    return np.stack(found)


def walk_keys(hashes: np.ndarray, walk: Walk) -> np.ndarray:
    """The key of a walk from each word on. All walks are followed at once from their last step back: what a walk reads from a
    step on depends only on where it is by then."""
    bits = step_bits(hashes, walk)
    key = np.zeros(hashes.size + 1, U64)
    for step in range(walk.sampled[-1], -1, -1):
        if step < walk.sampled[-1]:
            key[:-1] = np.where(bits & U64(1 << step), key[1:], key[:-1])
        if step in walk.sampled:
            key[:-1] += hashes
            key[:-1] *= KEY_STEP
    return T.mix(key[:-1])


def build_index(rows: list[tuple[object, str]], percent: int) -> Index:
    ids, items = [], []
    for chunk in T.chunks(pa.array([text for _, text in rows], pa.string())):
        hashes, owner = word_hashes(chunk)
        parts = np.split(hashes, np.searchsorted(owner, np.arange(1, chunk.last - chunk.first)))
        for (name, _), part in zip(rows[chunk.first:chunk.last], parts, strict=True):
            if part.size:
                ids.append(name)
                items.append(part)
    found = defaultdict(list)
    for k, words in enumerate(items):
        for walk in walks_for(words.size, percent):
            places = places_read(words, walk)
            # Walks that read one word twice would match wherever that word stands.
            good = np.flatnonzero((places[-1] < words.size) & (np.diff(places, axis=0) > 0).all(axis=0))
            good = good if walk.seed else good[:1]
            found[walk].append((walk_keys(words, walk)[good], np.full(good.size, k), good))
    keys = []
    for walk, parts in found.items():
        key, item, offset = (np.concatenate(x) for x in zip(*parts, strict=True))
        known = np.zeros(1 << KNOWN_BITS, bool)
        known[first_bits(key)] = True
        order = np.argsort(key)
        keys.append(Keys(walk, known, key[order], item[order], offset[order]))
    return Index(ids, items, keys, percent)


def find_places(hashes: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where walks over ``hashes`` have the key of an item's place, of which item, and that place."""
    found = []
    for walk, known, keys, item, offset in index.keys:
        key = walk_keys(hashes, walk)
        at = np.flatnonzero(known[first_bits(key)])
        low = np.searchsorted(keys, key[at], side="left")
        count = np.searchsorted(keys, key[at], side="right") - low
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        found.append((np.repeat(at, count), item[entry], offset[entry]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def nearest(item: dict[int, int], size: int, words: list[int]) -> tuple[int, int]:
    """Least number of word edits that turn the item into some stretch of ``words``, and where that stretch ends.

    ``item`` maps each word to the bits of its places; the columns of the distance table are held as bits.
    """
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, distance = full, 0, size
    best = (size, 0)
    for k, word in enumerate(words, 1):
        match = item.get(word, 0)
        same = (((match & up) + up) ^ up) | match | down
        more, less = down | (full & ~(same | up)), up & same
        if more & top:
            distance += 1
        elif less & top:
            distance -= 1
        more, less = more << 1 & full, less << 1 & full
        up, down = less | (full & ~((match | down) | more)), more & (match | down)
        best = min(best, (distance, k))
    return best


def _search(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    places_of = []
    for item in index.items:
        places: dict[int, int] = defaultdict(int)
        for k, word in enumerate(item.tolist()):
            places[word] |= 1 << k
        places_of.append(dict(places))
    sizes = np.array([item.size for item in index.items])
    for batch in batches:
        for chunk in T.chunks(batch.column(1)):
            hashes, owner = word_hashes(chunk)
            rows = {}
            if index.items and hashes.size:
                at, item, offset = find_places(hashes, index)
                first_word = np.searchsorted(owner, np.arange(chunk.last - chunk.first + 1))
                found = np.stack([owner[at], item, (at - offset) // (edits_allowed(sizes[item], index.percent) + 1)], 1)
                for text, k, stretch in np.unique(found, axis=0).tolist():
                    size = int(sizes[k])
                    most = edits_allowed(size, index.percent)
                    if rows.get((text, k), (size,))[0] == 0:
                        continue
                    begin = max(first_word[text], (stretch - 1) * (most + 1))
                    end = min(first_word[text + 1], (stretch + 2) * (most + 1) + size)
                    words = hashes[begin:end].tolist()
                    if sum(map(places_of[k].__contains__, words)) < size - most:
                        continue
                    distance, last = nearest(places_of[k], size, words)
                    if distance <= most:
                        rows[text, k] = min(rows.get((text, k), (size, 0)), (distance, int(begin - first_word[text]) + last))
            texts = pa.array([text + chunk.first for text, _ in rows], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(texts), pa.array([k for _, k in rows], pa.int32()), pa.array([d for d, _ in rows.values()], pa.int32()),
                 pa.array([e for _, e in rows.values()], pa.int32())], names=["id", "item", "edits", "end_word"])


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", percent: int = 80) -> DataFrame:
    """Which texts hold which benchmark items.

    Returns one row per text and item found: ``id``, ``item_id``, ``similarity`` (1 less the word edits per word of the item) and
    ``end_word`` (words of the text up to the end of the passage). An item is found where at most ``100 - percent``
    percent of its words have to be edited; with as many edits, ``WALKS`` miss less than one copy in a hundred. Words are runs of letters and digits, with A-Z in any case; in scripts without
    spaces every character is a word. Items without words are never found. Null texts count as empty; a repeated row
    of ``docs`` gives repeated rows. Items are searched for in blocks of about ``ITEMS``, each in one pass over ``docs``.
    """
    schema = StructType().add("id", docs.schema[id_col].dataType).add("item", "integer").add("edits", "integer").add("end_word", "integer")
    named = StructType().add("item", "integer").add("item_id", items.schema[item_col].dataType).add("words", "integer")
    items = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).filter("text IS NOT NULL").distinct()
    blocks = items.count() // ITEMS + 1
    result = None
    for block in range(blocks):
        rows = [(r.item_id, r.text) for r in items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        index = build_index(sorted(rows, key=lambda r: (str(r[0]), r[1])), percent)
        found = docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(partial(_search, index=index), schema)
        names = docs.sparkSession.createDataFrame([(k, name, item.size) for k, (name, item) in enumerate(zip(index.ids, index.items, strict=True))], named)
        found = found.join(F.broadcast(names), "item").select("id", "item_id", (1 - F.col("edits") / F.col("words")).alias("similarity"), "end_word")
        result = found if result is None else result.union(found)
    return result
