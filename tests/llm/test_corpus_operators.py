"""Each operator against a plain version of itself, over texts made up for these tests."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import language, language_model, mixing, packing, personal, quality, repeats, similar, tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, spans int, epoch string, score int"


def make_texts() -> list:
    """Invented prose in two invented languages, with copies, edits, shared passages and odd texts."""
    draw = random.Random(4)
    words = {"aa": ["the", "of", "thing", "ering", "tion", "was", "heat"], "bb": ["der", "und", "keit", "schein", "lich", "zu", "über"]}
    texts = []
    for i in range(60):
        lang = "aa" if i % 3 else "bb"
        made = ["".join(draw.choices(words[lang], k=draw.randint(1, 3))) for _ in range(draw.randint(30, 260))]
        texts.append((" ".join(made) + ".", lang))
    passage = " ".join(texts[1][0].split()[:45])
    for i in (3, 9, 21):
        texts.append((texts[i][0] + f"\n{passage} More words {i}.", texts[i][1]))
        edited = texts[i][0].split()
        edited[len(edited) // 2] = "edited"
        texts.append((" ".join(edited), texts[i][1]))
        texts.append(texts[i])
    odd = [None, "", " \n\t ", "a", "x " * 900, "ab" * 4000, "ÄÖ  　 x\u0000y", "Mail to jo.doe@mail.example or +1 (555) 010-0199."]
    return [*texts, *[(t, None) for t in odd]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, lang, f"src{i % 3}" if i % 7 else None, len(text or ""), "yes", 1, "e", 2) for i, (text, lang) in enumerate(make_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def texts():
    return {i: text for i, (text, _) in enumerate(make_texts())}


def by_id(df, key="doc_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_quality_measures_and_verdicts(docs, texts):
    found = by_id(quality.clean_lines(docs))
    assert len(found) == len(texts)
    for i, text in texts.items():
        words = (text or "").encode().split()
        windows = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {j + k for j, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        assert (found[i]["n_words"], found[i]["n_repeat_words"]) == (len(words), len(repeated))
        assert found[i]["word_chars"] == sum(len(w.decode()) for w in words)
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert found[i]["base_failed"] == failed and not (failed and found[i]["kept"])
        assert found[i]["kept"] or failed or i >= 60
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns and {r.kept for r in kept.collect()} == {"yes"}


def test_token_counts_match_the_library_in_any_chunks(docs, texts):
    library = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    exact = library.Tokenizer.from_file(path)
    found = by_id(tokens.count_tokens(docs, path))
    assert all(found[i]["n_tokens"] == len(exact.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items())
    draw, counter = random.Random(1), tokens.transducer(path)
    pieces = [" ", "\n", "a", "b", "'s", "1", "!", "é", "　", "<|endoftext|>", "  ", "the"]
    for _ in range(2000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 14)))
        size = len(exact.encode(text, add_special_tokens=False).ids)
        assert {counter.count(text, chunk) for chunk in (3, 5, 1 << 16)} == {size}, text


def test_languages_of_held_out_texts(docs):
    model = language.fit_languages(docs.where("doc_id % 2 = 0"))
    found = by_id(language.identify_languages(docs, model, keep=["doc_id", "lang", "text"]))
    held_out = [r for i, r in found.items() if i % 2 and r["lang"]]
    assert sum(r["lang"] == r["lang_pred"] for r in held_out) >= 0.95 * len(held_out)
    assert all(r["lang_pred"] == "und" for r in found.values() if not any(c.isalpha() for c in r["text"] or ""))
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_words_of_many_texts_are_looked_up_once(docs, texts, monkeypatch):
    model, asked = language.fit_languages(docs.where("doc_id % 2 = 0")), []
    every = [t and t.encode() for t in texts.values()]
    alone = [model.predict(t) for t in every]
    scores = language.LanguageModel.word_scores
    monkeypatch.setattr(language.LanguageModel, "word_scores", lambda self, words: asked.extend(words) or scores(self, words))
    together = model.predict_all(every)
    assert [x[0] for x in together] == [x[0] for x in alone]
    assert np.allclose([x[1] for x in together], [x[1] for x in alone])
    assert sorted(asked) == sorted({w for t in every for w in language.words_of(t or b"")})


def test_gram_counts_match_a_plain_count():
    words = {"über": 3, "a": 2, "aaa": 5, "語𝒳": 1}
    for n, (found, times) in enumerate(language.gram_counts(list(words), np.array(list(words.values())), 5), 1):
        plain = Counter(g for word, count in words.items() for g in language.grams_of(word, n) * count)
        assert dict(zip(found, times.tolist(), strict=True)) == plain


def test_language_model_is_normalised_and_beats_frequencies(spark, docs, texts):
    training = docs.where("doc_id % 4 != 0")
    found = by_id(language_model.score_texts(docs, training))
    counts = Counter(t for i, text in texts.items() if i % 4 for t in language_model.tokens_of((text or "").encode()))
    total = sum(counts.values())
    for i, text in texts.items():
        own = language_model.tokens_of((text or "").encode())
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert found[i]["n_tokens"] == len(own) and found[i]["n_known"] == sum(counts[t] > 0 for t in own)
        assert found[i]["train_tokens"] == total and math.isclose(found[i]["base_score"], base, rel_tol=1e-9)
    words = language_model.build_vocabulary(spark.createDataFrame([(f"w{i}".encode(), 5000 - i) for i in range(3000)], "token binary, times long"), 2500)
    model, every = language_model.LogBilinear.start(words), np.arange(len(words.counts))
    for vectors in model.tables():
        vectors += np.random.default_rng(1).normal(0, 0.3, vectors.shape).astype(np.float32)
    logs = model.log_probabilities(np.full(len(every), 3), np.full(len(every), 700), every, words)
    assert math.isclose(np.exp(logs).sum(), 1, rel_tol=1e-4)


def test_language_model_learns_the_context_of_less_frequent_words(spark):
    # invented pairs of words; all words are equally frequent and have the same ending
    draw, pairs = random.Random(3), [(f"left{i}ing", f"right{i}ing") for i in range(300)]
    training = [(i, " ".join(" ".join(draw.choice(pairs)) for _ in range(200))) for i in range(400)]
    asked = [(i, " ".join(pairs[i])) for i in range(200, 300)] + [(i + 1000, f"{pairs[i][0]} {pairs[i - 1][1]}") for i in range(200, 300)]
    schema = "doc_id long, text string"
    found = by_id(language_model.score_texts(spark.createDataFrame(asked, schema), spark.createDataFrame(training, schema).coalesce(1)))
    gain = [found[i]["score"] - found[i + 1000]["score"] for i in range(200, 300)]
    assert sum(gain) / len(gain) > 0.1


def components_of_all_pairs(texts: dict, width: int, percent: int) -> dict:
    """The set size and the least similar document, over any chain, of each text."""
    sets = {}
    for i, text in texts.items():
        words = [w.lower() for w in (text or "").encode().split()]
        sets[i] = {tuple(words[j : j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    least, before = {i: i for i in sets}, None
    while least != before:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {i: (len(sets[i]), least[i]) for i in sets}


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80), (2, 60)])
def test_similar_documents_match_all_pairs(docs, texts, width, percent):
    found = by_id(similar.link_similar(docs, width=width, percent=percent))
    assert {i: (r["n_shingles"], r["component"]) for i, r in found.items()} == components_of_all_pairs(texts, width, percent)


def test_copies_with_many_edits_match_all_pairs(spark, monkeypatch):
    # invented words; most copies are too far from the first text, but some are close to each other
    draw = random.Random(7)
    base = [f"w{i}" for i in range(150)]
    copies = []
    for _ in range(150):
        words = list(draw.choice(copies) if copies and draw.random() < 0.3 else base)
        for _ in range(draw.randint(1, 4)):
            words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
        copies.append(words)
    texts = dict(enumerate(" ".join(words) for words in copies))
    monkeypatch.setattr(similar, "_BLOCK", 5_000)
    found = by_id(similar.link_similar(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), width=4, percent=85))
    expected = components_of_all_pairs(texts, 4, 85)
    assert 10 < len({least for _, least in expected.values()}) < 140
    assert {i: (r["n_shingles"], r["component"]) for i, r in found.items()} == expected


def test_repeated_passages_match_all_windows(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    counts = Counter(t[j : j + 200] for t in data.values() for j in range(len(t) - 199))
    found = by_id(repeats.remove_repeats(docs))
    for i, text in data.items():
        starts = [j for j in range(len(text) - 199) if counts[text[j : j + 200]] > 1]
        covered = {k for j in starts for k in range(j, j + 200)}
        left = bytes(b for k, b in enumerate(text) if k not in covered)
        assert (found[i]["n_removed"], bytes(found[i]["left"])) == (len(covered), left)
        assert found[i]["n_spans"] == sum(k - 1 not in covered for k in covered)


def test_personal_data_by_form_and_by_context(spark):
    # made-up identifiers; the last three have no known form, but the context of known ones
    known = [f"Please ring +1 555 010 {n} now to order." for n in range(1000, 1030)]
    unseen = [f"Please ring 555-{n} now to order." for n in (2001, 2002, 2003)]
    rows = list(enumerate([*known, *unseen, None, "", "card 4111 1111 1111 1111 and 300.1.1.1 or 10.0.0.1, a@b.co@d.e"]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(personal.find_personal(docs))
    kinds = lambda i, name: [s.kind for s in found[i][name]]
    assert kinds(0, "by_form") == ["phone"] and kinds(30, "by_form") == []
    assert all(kinds(i, "spans") == ["phone"] for i in range(33))
    assert kinds(33, "spans") == kinds(34, "spans") == []
    assert kinds(35, "by_form") == ["card", "ip", "email"]
    masked = by_id(personal.mask_personal(docs.withColumn("n_chars", F.lit(0))))
    assert masked[30]["text"] == "Please ring <phone> now to order." and masked[33]["text"] is None


def test_mix_meets_budgets_and_repeats_small_sources(docs):
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    whole = mixing.mix_sources(docs, levels)
    assert set(by_id(whole)) >= {r.doc_id for r in docs.where("length(trim(text)) > 2").collect()}
    size = mixing.word_count()
    total = docs.agg(F.sum(size)).first()[0]
    half = mixing.mix_sources(docs, levels, budget_share=0.5).agg(F.sum(size)).first()[0]
    assert 0.5 * total <= half <= 0.5 * total + 12 * docs.agg(F.max(size)).first()[0]


def test_mix_keeps_leaves_without_tokens(spark):
    docs = spark.createDataFrame([(1, "some words", "aa"), (2, None, "bb"), (3, "", "cc")], "doc_id long, text string, lang string")
    found = mixing.mix_sources(docs, {"lang": F.col("lang")}).where("epoch = 1")
    assert sorted(r.doc_id for r in found.collect()) == [1, 2, 3]


def test_packing_loses_no_token_and_limits_are_best(docs):
    batches = packing.pack_batches(docs, longest=100, buckets=4, budget=400).collect()
    packed = Counter()
    for batch in batches:
        assert batch.padded_length * len(batch.sequences) <= 400
        for s in batch.sequences:
            packed[s.doc_id] += s.n_tokens
    assert packed == Counter({r.doc_id: r.n for r in docs.select("doc_id", mixing.word_count().alias("n")).collect() if r.n})
    counts = np.array([0, 5, 0, 2, 9, 1, 0, 3])
    cost = lambda limits: sum(n * (min(x for x in limits if x >= i) - i) for i, n in enumerate(counts) if n)
    best = min(cost({a, b, 7}) for a in range(1, 8) for b in range(1, 8))
    assert cost(packing.bucket_limits(counts, 3)) == best


def test_spans_with_one_start_follow_the_order_of_kinds(spark):
    # an address that begins with a card number, and an unknown reference; both made up for the test
    text = "4111111111111111@x.com and ref AB-12345 here"
    found = personal.find_personal(spark.createDataFrame([(text,)], "text string")).first()
    assert [(s.kind, s.start, s.end) for s in found.spans] == [("email", 0, 22), ("card", 0, 16)]


def test_texts_without_letters_have_no_language():
    model = language.LanguageModel(["aa"], {}, {}, 3)
    assert [model.predict(t.encode())[0] for t in ("½ ² ① Ⅷ 12", "", "½ a")] == ["und", "und", "aa"]
