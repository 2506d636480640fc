"""Repair of conversations against a search over all edits. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import re

import pytest

from finloom.llm.conversations import NEXT, choose_edits, conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, row string"


def cheapest(symbols):
    """Least cost and, among the cheapest edits, the least audit, by Dijkstra's search on both."""
    queue = [(0, "", 0, 0)]
    done = set()
    while True:
        cost, audit, at, place = heapq.heappop(queue)
        if at == len(symbols) and place in (0, 3):
            return cost, audit
        if (at, place, audit) in done:
            continue
        done.add((at, place, audit))
        steps = [(3, "I", at, NEXT[place][r]) for r in "ua" if r in NEXT[place]]
        if at < len(symbols):
            symbol = symbols[at]
            steps.append((4, "D", at + 1, place))
            if symbol != "x":
                extra = 3 * symbol.isupper()
                steps += [(3 + extra, "R", at + 1, NEXT[place][r]) for r in "ua" if r in NEXT[place]]
                if symbol.lower() in NEXT[place]:
                    steps.append((extra, "K", at + 1, NEXT[place][symbol.lower()]))
        for more, letter, then, after in steps:
            heapq.heappush(queue, (cost + more, audit + letter, then, after))


@pytest.mark.parametrize("length", [0, 1, 2, 3, 4])
def test_edits_are_the_cheapest(length):
    for symbols in map("".join, itertools.product("xsuaUAo", repeat=length)):
        cost, edits = choose_edits(symbols)
        assert (cost, "".join(edits).translate(str.maketrans("uaUA", "IIRR"))) == cheapest(symbols), symbols


def test_long_runs():
    cost, edits = choose_edits("s" + "u" * 1001 + "x" * 5000 + "a")
    assert len(edits) == 6004 and cost == 5000 * 4 + 500 * 3 * 1 and "".join(edits).count("D") == 5000


def lines(repaired):
    found = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.row, r.step)):
        found.setdefault(r.id, []).append(f"{r.role}:{r.text}")
    return found


def test_faults_and_repairs(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "Hi."), (2, 1, "user", "Hi."), (2, 5, "assistant", "Well and"),
        (3, 0, "user", None), (4, None, None, "Odd."), (4, 2, "tool", " \t"), (None, 1, "assistant", "Sure. \n"),
    ]
    report, repaired = repair_conversations(spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA))
    found = {r.id: tuple(r)[1:] for r in report.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 0, 1, 1, 1, 7, "KDK"), 3: (0, 1, 0, 0, 0, 4, "D"),
        4: (0, 1, 0, 0, 1, 8, "DD"), None: (0, 0, 0, 0, 0, 3, "IK"),
    }
    assert lines(repaired) == {1: ["system:Be kind.", "user:Hi.", "assistant:Hello!"], 2: ["user:Hi.", "assistant:Well and"],
                               None: ["user:", "assistant:Sure. \n"]}


@pytest.fixture
def small_slices(spark):
    """Keep Spark from joining small slices."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


def test_one_conversation_over_many_slices(spark, small_slices):
    roles = ["user", "assistant", "assistant", "user", "tool"]
    rows = [(1, k, roles[k * k % 5], f"Turn {k % 700}" + "." * (k % 3), None) for k in range(3000)] + [(2, 0, "user", "Hi.", None)]
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(7))
    kept = lines(repaired)
    assert repaired.select("slice").distinct().count() > 1
    assert re.fullmatch("s?(ua)+", "".join(line[0] for line in kept[1])) and kept[2] == ["user:Hi.", "assistant:"]
    digests = {r.id: r.sha256 for r in conversation_digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in kept.items()}


def test_empty_table(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.isEmpty() and repaired.isEmpty() and conversation_digests(repaired).isEmpty()
