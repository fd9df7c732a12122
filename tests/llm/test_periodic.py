"""Periodic runs against a plain scan of every lag, over word lists made up for these tests."""

import random

import pytest

from tidemark.llm.periodic import collapse_runs, find_runs


def plain_runs(words):
    """Every stretch equal to itself ``lag`` words on, the smallest lag of equal stretches first."""
    found, known = [], set()
    for lag in range(1, len(words) // 2 + 1):
        start = 0
        while start + lag < len(words):
            end = start
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            length = end - start + lag
            if end > start and length >= max(12, 2 * lag) and (start, length) not in known:
                known.add((start, length))
                found.append((start, length, lag))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_plain_scan():
    draw, total = random.Random(3), 0
    for _ in range(2500):
        words = [b"%d" % draw.randrange(draw.choice([1, 2, 4, 30])) for _ in range(draw.randint(0, 90))]
        if words and draw.random() < 0.6:
            first, period = draw.randrange(len(words)), draw.randint(1, 20)
            words = [w if i < first else words[min(first + (i - first) % period, len(words) - 1)] for i, w in enumerate(words)]
            words += [b"%d" % draw.randrange(5) for _ in range(draw.randint(0, 9))]
        runs = plain_runs(words)
        total += len(runs)
        assert find_runs(words) == runs
    assert total > 500


@pytest.mark.parametrize("words,runs", [
    (["x"] * 11, []),
    (["x"] * 12, [(0, 12, 1)]),
    (["X", "x"] * 6, [(0, 12, 2)]),
    (["a"] + ["b", "c", "d"] * 5 + ["b", "e"], [(1, 16, 3)]),
])
def test_shortest_runs(words, runs):
    assert find_runs([w.encode() for w in words]) == runs


def test_long_texts_are_scanned_whole():
    words = [b"%d" % i for i in range(100_000)]
    assert find_runs(words + words + [b"0"]) == [(0, 200_001, 100_000)]
    assert find_runs([b"x"] * 300_000) == [(0, 300_000, 1)]


def test_collapsed_texts_and_odd_rows(spark):
    # made-up rows: a null, an empty text, a repeated row, and columns named like the new ones
    rows = [(1, None, "r", "c"), (2, "", "r", "c"), (3, " \n\t", "r", "c"), (4, "so " + "ha ho\n" * 9 + "end", "r", "c"), (4, "so " + "ha ho\n" * 9 + "end", "r", "c"),
            (None, "Ünï çode　x " * 8, "r", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string")
    found = sorted((tuple(r) for r in collapse_runs(docs, keep=["doc_id", "runs"]).collect()), key=str)
    assert found == sorted([(1, [], ""), (2, [], ""), (3, [], ""), *[(4, [(1, 18, 2)], "so ha ho end")] * 2, (None, [(0, 16, 2)], "Ünï çode　x")], key=str)
    assert collapse_runs(docs.where("doc_id > 9")).count() == 0
