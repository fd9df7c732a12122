"""Benchmark passages against a plain search of every window, over made-up and given texts."""

import os
import random
import re

import pytest

from tidemark.llm.decontaminate import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items):
    """Words, words inside windows, and the ids of matching items, for every document."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    out = []
    for key, text in docs:
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                names = windows.get(tuple(words[i : i + size]))
                if names:
                    hit.update(range(i, i + size))
                    found |= names
        out.append((key, len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(out, key=str)


def searched(docs, items):
    return sorted((tuple(r) for r in find_benchmark_passages(docs, items, keep=["doc_id"]).collect()), key=str)


def test_made_up_texts_equal_a_plain_search(spark):
    draw = random.Random(5)
    def prose(n): return " ".join(draw.choice(["ab", "Cd", "éf", "g7", "hij", "k"]) for _ in range(n))
    items = [(i, prose(draw.choice([1, 2, 3, 9, 10, 14, 40]))) for i in range(25)]
    items += [items[3], (90, items[4][1]), (None, items[5][1]), (91, None), (92, " .;_ ")]
    docs = []
    for i in range(120):
        inserted = (draw.choice(items)[1] or "").replace(" ", draw.choice([" ", "-", "\n", "_ "]))
        docs.append((i, f"{prose(draw.randint(0, 30))}, {inserted if i % 2 else ''}. {prose(draw.randint(0, 30))}"))
    docs += [(200, None), (201, ""), (202, "__"), docs[1], docs[1], (None, docs[3][1]), (203, items[0][1])]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n_hit int, items string").repartition(3)
    expected = plain_search(docs, items)
    assert sum(r[2] > 0 for r in expected) > 40
    assert searched(frame, spark.createDataFrame(items, "item_id long, text string")) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert searched(docs, items.where("item_id > 1")) == [(1, 2, 0, [])]
    assert searched(docs.where("doc_id > 1"), items) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_tables_equal_a_plain_search(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs, items = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = plain_search(map(tuple, docs.select("doc_id", "text").collect()), map(tuple, items.select("item_id", "text").collect()))
    assert sum(r[2] > 0 for r in expected) > 0
    assert searched(docs, items) == expected
