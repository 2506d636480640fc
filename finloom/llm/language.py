"""Language identification with labelled spans.

The script of each word narrows the languages it may belong to; its whole form, beginning and end give a
score for each of them. The best path through these scores, where every switch of language costs a fixed
amount, cuts a text into spans of one language each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from finloom.llm import text as T

U64 = np.uint64
BITS = 16  # of each of the three tables
SWITCH = 6.0
OTHER_SCRIPT = -8.0
CHUNK_BYTES = 2 << 20
UNKNOWN = "und"

# First bytes of UTF-8 letters, by script. A word with letters of several scripts counts for the last of them.
SCRIPTS = {
    "other": [(0xC0, 0xFF)], "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC2, 0xC9)], "greek": [(0xCE, 0xCF)], "cyrillic": [(0xD0, 0xD4)],
    "hebrew": [(0xD6, 0xD7)], "arabic": [(0xD8, 0xDD)], "indic": [(0xE0, 0xE0)], "south-east asian": [(0xE1, 0xE1)],
    "kana": [(0xE3, 0xE3)], "han": [(0xE4, 0xE9)], "hangul": [(0xEA, 0xED)],
}
SCRIPT = np.zeros(256, np.uint8)
for _number, _ranges in enumerate(SCRIPTS.values(), 1):
    for _low, _high in _ranges:
        SCRIPT[_low:_high + 1] = _number


class Model(NamedTuple):
    """Scores by feature and language, and the penalty of each language in each script."""

    languages: tuple[str, ...]
    scores: np.ndarray
    scripts: np.ndarray


def word_features(chunk: T.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, script and three features of every word that has a letter."""
    words = T.words(chunk)
    if not words.start.size:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros((0, 3), np.int64)
    script = SCRIPT[chunk.data]
    start, _, kind = T.wide_characters(chunk.data)
    script[start[kind & T.LETTER == 0]] = 0
    script = np.maximum.reduceat(script, words.start)
    lettered = script > 0
    start, end, owner = (x[lettered] for x in words)
    parts = ((start, end), (start, np.minimum(start + 3, end)), (np.maximum(end - 3, start), end))
    found = [(T.hash_words(chunk.data, a, b, lower=True) >> U64(64 - BITS)).astype(np.int64) + (k << BITS) for k, (a, b) in enumerate(parts)]
    return owner, script[lettered].astype(np.int64), np.stack(found, 1)


def _count(batches: Iterator[pa.RecordBatch], languages: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), 3 << BITS), np.int64)
    scripts = np.zeros((len(languages), len(SCRIPTS) + 1), np.int64)
    for batch in batches:
        number = batch.column(0).to_numpy()
        for chunk in T.chunks(batch.column(1), CHUNK_BYTES):
            owner, script, found = word_features(chunk)
            of = number[chunk.first:chunk.last][owner]
            for k in np.unique(of):
                counts[k] += np.bincount(found[of == k].ravel(), minlength=counts.shape[1])
                scripts[k] += np.bincount(script[of == k], minlength=scripts.shape[1])
    yield pa.RecordBatch.from_arrays([pa.array([x.astype("<i4").tobytes()], pa.binary()) for x in (counts, scripts)], names=["counts", "scripts"])


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = 20_000, shards: int = 4, seed: int = 3) -> Model:
    """Learn from the rows of ``docs`` that have a language; at most about ``sample`` of them, chosen by a hash of the text."""
    known = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = tuple(sorted(rows))
    if not languages:
        return Model((), np.zeros((3 << BITS, 0), np.float32), np.zeros((len(SCRIPTS) + 1, 0), np.float32))
    number = F.create_map(*(F.lit(x) for pair in zip(languages, range(len(languages)), strict=True) for x in pair))
    draw = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1_000_000))
    part = min(1.0, sample / sum(rows.values()))
    chosen = known.filter(draw < int(part * 1_000_000)).select(number[F.col("lang")].alias("number"), "text", (draw % shards).cast("int").alias("shard"))
    found = (chosen.repartitionById(shards, F.col("shard")).select("number", "text")
             .mapInArrow(partial(_count, languages=languages), "counts binary, scripts binary").collect())
    counts = sum(np.frombuffer(r.counts, "<i4").reshape(len(languages), -1).astype(np.float64) for r in found)
    scripts = sum(np.frombuffer(r.scripts, "<i4").reshape(len(languages), -1).astype(np.float64) for r in found)
    share = np.log((counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * (3 << BITS)))
    share -= share.mean(0)
    rare = scripts < 0.001 * np.maximum(scripts.sum(1, keepdims=True), 1)
    return Model(languages, np.ascontiguousarray(share.T, np.float32), np.where(rare & ~rare.all(0), OTHER_SCRIPT, 0).T.astype(np.float32))


def best_path(scores: np.ndarray, sizes: np.ndarray, switch: float) -> np.ndarray:
    """Best language of every word. ``scores``: by word and language, text after text; ``sizes``: words of each text.

    All texts advance together, longest first, so a step costs the same for one text or a thousand.
    """
    order = np.argsort(-sizes, kind="stable")
    first = (np.cumsum(sizes) - sizes)[order]
    alive = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), side="left")
    path = np.zeros(len(scores), np.int16)
    came = np.zeros(len(scores), np.int16)  # best language one word earlier
    stayed = np.zeros(scores.shape, bool)
    total = np.zeros((sizes.size, scores.shape[1]), np.float32)
    for step, n in enumerate(alive):
        at = first[:n] + step
        now = total[:n]
        if step:
            best = now.argmax(1)
            moved = now[np.arange(n), best] - switch
            came[at] = best
            stayed[at] = now >= moved[:, None]
            np.maximum(now, moved[:, None], out=now)
        now += scores[at]
    state = total.argmax(1)
    for step in range(len(alive) - 1, -1, -1):
        n = alive[step]
        at, now = first[:n] + step, state[:n]
        path[at] = now
        if step:
            state[:n] = np.where(stayed[at, now], now, came[at])
    return path


def _label(batches: Iterator[pa.RecordBatch], model: Model, switch: float) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    k = len(model.languages)
    for batch in batches:
        for chunk in T.chunks(batch.column(1), CHUNK_BYTES, 8192):
            n = chunk.last - chunk.first
            owner, script, found = word_features(chunk)
            sizes = np.bincount(owner, minlength=n)
            if k:
                scores = model.scores[found[:, 0]] + model.scores[found[:, 1]] + model.scores[found[:, 2]] + model.scripts[script]
                path = best_path(scores, sizes, switch)
            else:
                path = np.zeros(owner.size, np.int16)
            held = np.bincount(owner * (k + 1) + path, minlength=n * (k + 1)).reshape(n, k + 1)
            best = np.where(sizes > 0, held.argmax(1), k)
            share = held[np.arange(n), best] / np.maximum(sizes, 1)
            begin = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (path[1:] != path[:-1])][:owner.size])
            length = np.diff(np.r_[begin, owner.size])
            spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[begin], np.arange(n + 1)).astype(np.int32)), pa.StructArray.from_arrays(
                [pa.array(names[path[begin]], pa.string()), pa.array(length.astype(np.int32))], names=["lang", "words"]))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, n), pa.array(names[best], pa.string()), pa.array(share), spans],
                                             names=["id", "lang", "share", "spans"])


def label_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", switch: float = SWITCH) -> DataFrame:
    """Language of every row of ``docs``.

    Returns ``id``, ``lang`` (that of most words), ``share`` (the part of the words in it) and ``spans``, an array of
    ``lang`` and ``words`` in text order; words without letters are not counted. A text without letters, or null,
    is ``und`` with share 0 and no spans. Further columns are ignored.
    """
    span = StructType().add("lang", "string").add("words", "integer")
    schema = StructType().add("id", docs.schema[id_col].dataType).add("lang", "string").add("share", "double").add("spans", ArrayType(span))
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(partial(_label, model=model, switch=switch), schema)
