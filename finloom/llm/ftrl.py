"""Linear text classifiers over hashed word n-grams, trained with follow-the-regularised-leader updates.

Training takes a bounded sample of labelled texts, dealt to a few shards; each shard fits its own weights
with per-coordinate learning rates and an L1 penalty, and their mean is the model. Scoring reads every
whole text once, as a sparse dot product.
"""

from __future__ import annotations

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


class Grams(NamedTuple):
    """Which features a text has.

    ``patterns``: positions of the words that make up a gram, relative to its first. ``punctuation``: whether
    runs of punctuation are words too. ``present``: whether a gram counts once, or every time, scaled by
    the square root of the text's length. A word that directly repeats gives the same pair, whatever the word.
    """

    patterns: tuple[tuple[int, ...], ...]
    lower: bool
    punctuation: bool
    present: bool
    bits: int = 18


class Settings(NamedTuple):
    """Training settings. ``sample``: most labelled texts used; ``shard``: texts of a shard; ``positive``: weight of texts labelled 1."""

    sample: int = 16_000
    shard: int = 8_000
    rounds: int = 4
    alpha: float = 0.1
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 1.0
    positive: float = 1.0
    seed: int = 5


class Model(NamedTuple):
    """Weights other than 0, by gram, and the constant term."""

    grams: Grams
    gram: np.ndarray
    weight: np.ndarray
    constant: float


def gram_hashes(chunk: T.Chunk, grams: Grams) -> tuple[np.ndarray, np.ndarray]:
    """Text and hashed gram of every occurrence."""
    words = T.runs(T.letter_kinds(grams.punctuation)[chunk.data], chunk.offsets)
    hashes = T.hash_words(chunk.data, words.start, words.end, lower=grams.lower)
    texts, found = [], []
    for k, pattern in enumerate(grams.patterns):
        n = hashes.size - pattern[-1]
        if n <= 0:
            continue
        total = np.full(n, 2 * k + 1, U64)
        for place, offset in enumerate(pattern):
            total += hashes[offset:offset + n] * U64(2 * place * 0x9E3779B97F4A7C15 % (1 << 64) + 1)
        if pattern == (0, 1):
            total[hashes[1:] == hashes[:-1]] = U64(2 * k + 1)
        inside = words.text[:n] == words.text[pattern[-1]:]
        texts.append(words.text[:n][inside])
        found.append((T.mix(total[inside]) >> U64(64 - grams.bits)).astype(np.int64))
    if not texts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(texts), np.concatenate(found)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _fit(batches: Iterator[pa.RecordBatch], grams: Grams, settings: Settings) -> Iterator[pa.RecordBatch]:
    rows: list[tuple[int, np.ndarray, np.ndarray]] = []
    for batch in batches:
        labels = batch.column(0).to_numpy()
        for chunk in T.chunks(batch.column(1)):
            texts, found = gram_hashes(chunk, grams)
            order = np.argsort(texts, kind="stable")
            parts = np.split(found[order], np.searchsorted(texts[order], np.arange(1, chunk.last - chunk.first)))
            for label, part in zip(labels[chunk.first:chunk.last], parts, strict=True):
                gram, count = np.unique(part, return_counts=True)
                value = np.ones(gram.size) if grams.present else count / np.sqrt(max(part.size, 1))
                rows.append((int(label), np.r_[gram, 1 << grams.bits], np.r_[value, 1.0]))
    if not rows:
        return
    z, n = np.zeros((1 << grams.bits) + 1), np.zeros((1 << grams.bits) + 1)
    l1 = settings.l1

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    order = np.random.default_rng(settings.seed)
    for _ in range(settings.rounds):
        for k in order.permutation(len(rows)):
            label, gram, value = rows[k]
            w = weights(gram)
            slope = (_sigmoid(w @ value) - label) * value * (settings.positive if label else 1.0)
            z[gram] += slope - (np.sqrt(n[gram] + slope**2) - np.sqrt(n[gram])) / settings.alpha * w
            n[gram] += slope**2
    w = weights(slice(None))
    at = np.flatnonzero(w)
    yield pa.RecordBatch.from_arrays([pa.array([at.astype("<i4").tobytes()], pa.binary()), pa.array([w[at].astype("<f8").tobytes()], pa.binary())],
                                     names=["gram", "weight"])


def train(docs: DataFrame, labels: DataFrame, grams: Grams, settings: Settings, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Fit a model on ``labels(id_col, label)``, 0 or 1; rows with a null label or no text are left out.

    At most about ``settings.sample`` rows, chosen by a hash of the id, are used; their ids are sent to the
    documents, so the documents are not shuffled. Without any labelled text every score is 0.5.
    """
    known = labels.filter(F.col("label").isNotNull()).select(F.col(id_col).alias("labelled"), F.col("label").cast("int").alias("label"))
    rows = known.count()
    part = min(1.0, settings.sample / max(rows, 1))
    shards = -(-min(rows, settings.sample) // settings.shard) or 1
    chosen = known.filter(F.pmod(F.xxhash64(F.lit(settings.seed), "labelled"), F.lit(1_000_000)) < int(part * 1_000_000))
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text IS NOT NULL")
             .join(F.broadcast(chosen), F.col("id") == F.col("labelled")))
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    fitted = (texts.select("label", "text", shard.alias("shard")).repartitionById(shards, F.col("shard")).select("label", "text")
              .mapInArrow(partial(_fit, grams=grams, settings=settings), "gram binary, weight binary").collect())
    total = np.zeros((1 << grams.bits) + 1)
    for row in fitted:
        total[np.frombuffer(row.gram, "<i4")] += np.frombuffer(row.weight, "<f8") / len(fitted)
    gram = np.flatnonzero(total[:-1])
    return Model(grams, gram.astype(np.int32), total[gram].astype(np.float32), float(total[-1]))


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    weights = np.zeros(1 << model.grams.bits)
    weights[model.gram] = model.weight
    for batch in batches:
        for chunk in T.chunks(batch.column(1)):
            n = chunk.last - chunk.first
            texts, found = gram_hashes(chunk, model.grams)
            value = weights[found]
            if model.grams.present:
                used = np.flatnonzero(value)
                once = np.unique(texts[used] << model.grams.bits | found[used])
                total = np.bincount(once >> model.grams.bits, weights[once & (1 << model.grams.bits) - 1], minlength=n)
            else:
                total = np.bincount(texts, value, minlength=n) / np.sqrt(np.maximum(np.bincount(texts, minlength=n), 1))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, n), pa.array(_sigmoid(total + model.constant))], names=["id", "score"])


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1) of every row of ``docs``. A null text counts as empty and scores what the constant
    term gives. Further columns are ignored."""
    schema = StructType().add("id", docs.schema[id_col].dataType).add("score", "double")
    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(partial(_score, model=model), schema)
