"""Shards of equal size, cut along metadata."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from finloom.llm.sharding import assign_shards, number_of, write_shards

SCHEMA = "id long, text string, lang string, slot string"


def assigned(spark, rows, **options):
    docs = spark.createDataFrame(rows, SCHEMA)
    size = F.length("text") + 1
    found = assign_shards(docs, size, [size, number_of(F.col("lang"))], F.col("text"), id_col="id", **options)
    return [(r.doc, r.shard, r.slot) for r in found.collect()]


def by_shard(found):
    shards = defaultdict(list)
    for doc, shard, slot in found:
        shards[shard].append((slot, doc))
    return shards


@pytest.mark.parametrize("shards", [1, 5, 8])
def test_sizes_are_equal_and_slots_have_no_gaps(spark, shards):
    rows = [(k, chr(97 + k % 26) * (1 + k * k % 90) + str(k), "en" if k % 3 else "de", None) for k in range(900)]
    rows += [(k, "the same text", "en", None) for k in range(900, 1500)]  # 600 copies, more than a shard holds
    found = by_shard(assigned(spark, rows, shards=shards))
    sizes = [sum(len(doc.text) + 1 for _, doc in part) for part in found.values()]
    assert sorted(found) == list(range(shards)) and max(sizes) - min(sizes) < 200
    assert all(sorted(slot for slot, _ in part) == list(range(len(part))) for part in found.values())
    assert sorted(doc.id for part in found.values() for _, doc in part) == list(range(1500))


def test_equal_texts_share_a_shard_and_partitioning_does_not_matter(spark):
    rows = [(k, f"text {k % 200} " + "x" * (k % 200), "en", None) for k in range(800)]
    found = assigned(spark, rows, shards=4)
    homes = defaultdict(set)
    for doc, shard, _ in found:
        homes[doc.text].add(shard)
    assert sum(len(shards) > 1 for shards in homes.values()) <= 3  # one for each cut
    again = assigned(spark, rows[::-1], shards=4)
    assert sorted((d.id, s, n) for d, s, n in found) == sorted((d.id, s, n) for d, s, n in again)


def test_shard_size_nulls_repeated_rows_and_few_rows(spark):
    rows = [(None, None, None, None), (1, "", None, "a"), (1, "", None, "a"), (2, "x" * 99, "fr", None)]
    found = assigned(spark, rows, shard_size=60)
    assert len(found) == 4 and {shard for _, shard, _ in found} <= {0, 1}
    assert assigned(spark, [], shards=4) == []


def test_written_shards_read_back(spark, tmp_path):
    docs = spark.createDataFrame([(k, "t" * k, "en", "own") for k in range(20)], SCHEMA)
    found = assign_shards(docs, F.length("text") + 1, [F.length("text")], F.col("text"), id_col="id", shards=3)
    back = write_shards(found, str(tmp_path / "shards"))
    assert sorted(back.select("doc.id", "shard", "slot").collect()) == sorted(found.select("doc.id", "shard", "slot").collect())
    assert back.filter("doc.slot <> 'own'").isEmpty()
