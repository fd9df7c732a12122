"""Collocations against plain counting of every phrase, over made-up and given texts."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from tidemark.llm.phrases import mine_phrases


def plain_phrases(rows, support, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        inner = {p[i : i + k] for p, a in chosen.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= f[p[i : i + k]]}
        scored = []
        for p, a in chosen.items():
            if p not in inner:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def mined(docs, **options):
    return sorted(tuple(r) for r in mine_phrases(docs, **options).collect())


@pytest.mark.parametrize("shards,partitions", [(1, 3), (4, 9), (7, 2)])
def test_made_up_texts_equal_plain_counting(spark, shards, partitions):
    draw = random.Random(8)
    fixed = ["New york City", "a a a a a a", "état\tde  l'art", "x-ray of the new york", "\x00 \x1f b"]
    rows = []
    for i in range(150):
        parts = [draw.choice([*fixed, *("the", "of", "new", "b", "c")]) for _ in range(draw.randint(0, 60))]
        rows.append(("".join(p + draw.choice([" ", " ", " ", ". ", "\n", ",", " ! "]) for p in parts), draw.choice(["en", "fr", None, "und"])))
    rows += [(None, "en"), ("", None), (" .!", "xx"), rows[0], rows[0], rows[1]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, phrase int").repartition(partitions)
    for support, top in ((12, 40), (60, 2000)):
        expected = plain_phrases(rows, support, top)
        assert len(expected) > 30
        assert mined(docs, support=support, top=top, shards=shards) == expected


def test_empty_tables_and_rare_phrases(spark):
    docs = spark.createDataFrame([("so it goes", "en")], "text string, lang string")
    assert mined(docs) == []
    assert mined(docs.where("lang = 'xx'")) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_tables_equal_plain_counting(spark, folder):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet"))
    expected = plain_phrases(map(tuple, docs.select("text", "lang").collect()), 100, 2000)
    assert expected
    assert mined(docs) == expected
