"""Word-first language identification with backoff to character n-grams.

The model holds, for each language, the log frequency of the most frequent words and of the most
frequent character n-grams. A known word is scored by its own frequencies. An unseen word is scored
by the longest n-grams that cover it: where the model has none of length five, it falls back to
four letters, and so on down to one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import Texts, add_columns, emit_rows, quoted
from tidemark.session import materialize
from tidemark.sources.tables import table_path

_WORD = re.compile(r"[^\W\d_]+")
_TEXT_BYTES = 4 << 20  # of texts whose words are scored together
_UNSEEN = 10_000  # words whose n-grams are looked up together
UNKNOWN = "und"


def words_of(text: bytes) -> list[str]:
    return _WORD.findall(text.decode("utf-8", "replace").lower())


def grams_of(word: str, n: int) -> list[str]:
    framed = f"^{word}$" if n > 1 else word
    return [framed[i : i + n] for i in range(len(framed) - n + 1)]


def gram_counts(words: list[str], times: np.ndarray, longest: int) -> Iterator[tuple[list[str], np.ndarray]]:
    """The n-grams of each length up to ``longest`` in words that occur so many ``times``, with their counts.

    N-grams are numbered: each one by the number of its beginning and its last letter.
    """
    framed = "".join(f"^{word}$" for word in words)
    letters = np.frombuffer(framed.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.repeat(np.cumsum(sizes), sizes)
    times = np.repeat(times, sizes)
    place, number = np.arange(len(letters)), np.zeros(len(letters), np.int64)
    for n in range(1, longest + 1):
        fits = place + n <= ends[place]
        place, number = place[fits], number[fits]
        _, first, number = np.unique(number << 21 | letters[place + n - 1], return_index=True, return_inverse=True)
        inside = slice(None)
        if n == 1:  # the frame is no letter
            inside = (place > 0) & (ends[place - 1] == ends[place]) & (place + 1 < ends[place])
        counts = np.bincount(number[inside], times[place[inside]], len(first)).astype(np.int64)
        found = np.flatnonzero(counts)
        yield [framed[i : i + n] for i in place[first[found]].tolist()], counts[found]


@dataclass
class LanguageModel:
    """Log frequencies, one column for each language, in the rows that ``words`` and ``grams`` name."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    longest: int
    scores: np.ndarray = field(default_factory=lambda: np.empty((0, 1), np.float32))

    def backoff(self, words: list[str]) -> np.ndarray:
        """The mean score of each word's n-grams, all replaced by shorter ones where none is known."""
        rows, sizes, shorter = [], [], []
        for word in words:
            known: list[int] = []
            n = min(self.longest, len(word) + 2) + 1
            while n > 1 and not known:
                n -= 1
                known = [self.grams[g] for g in grams_of(word, n) if g in self.grams]
            rows += known
            sizes.append(len(known))
            shorter.append(self.longest - n if known else 0)
        sizes, found = np.array(sizes), np.zeros((len(words), len(self.languages)), np.float32)
        some = sizes > 0
        if some.any():
            sums = np.add.reduceat(self.scores[rows], (np.cumsum(sizes) - sizes)[some], axis=0)
            found[some] = sums / sizes[some, None] - np.array(shorter)[some, None]
        return found

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row for each word: its own scores, or those of its n-grams."""
        rows = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        found, seen, unseen = np.empty((len(words), len(self.languages)), np.float32), rows >= 0, np.flatnonzero(rows < 0)
        found[seen] = self.scores[rows[seen]]
        for at in range(0, len(unseen), _UNSEEN):
            part = unseen[at : at + _UNSEEN]
            found[part] = self.backoff([words[i] for i in part.tolist()])
        return found

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The likeliest language and its share of the probability, by the mean score of a word."""
        return self.predict_all([text])[0]

    def predict_all(self, texts: Texts) -> list[tuple[str, float]]:
        """The prediction for each text; every distinct word of the texts is scored once."""
        split = [words_of(text or b"") for text in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        words = pa.array(chain.from_iterable(split), pa.string()).dictionary_encode()
        text, word = np.repeat(np.arange(len(split)), sizes), words.indices.to_numpy()
        scores = self.word_scores(words.dictionary.to_pylist()).astype(np.float64).T
        mean = np.array([np.bincount(text, column[word], len(split)) for column in scores]).T
        mean = mean * (np.minimum(sizes, 20) / np.maximum(sizes, 1))[:, None]
        share = np.exp(mean - mean.max(axis=1, keepdims=True))
        best, share = share.argmax(axis=1).tolist(), (share.max(axis=1) / share.sum(axis=1)).tolist()
        lettered = (any(map(str.isalpha, chain.from_iterable(words))) for words in split)  # fractions and the like are no letters
        return [(self.languages[i], score) if some else (UNKNOWN, 0.0) for some, i, score in zip(lettered, best, share)]


def term_counts(docs: DataFrame, text: str, lang: str, longest: int) -> DataFrame:
    """How often each language has each word (``n`` 0) and each character n-gram (``n`` 1 and up).

    The counts of a batch are summed before the shuffle, and n-grams are counted once for each
    distinct word of a batch, times the word's count.
    """

    def produce(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            found: dict[str, list[pa.Array]] = defaultdict(list)
            for language, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found[language].append(pa.array(words_of(value), pa.string()))
            for language, texts in found.items():
                words, times = pa.chunked_array(texts).value_counts().flatten()
                counts = words.to_pylist(), times.to_numpy()
                for n, (terms, times) in enumerate([counts, *gram_counts(*counts, longest)]):
                    yield [[language] * len(terms), [n] * len(terms), terms, times]

    known = docs.where(F.col(quoted(lang)).isNotNull() & F.col(quoted(text)).isNotNull())
    columns = [F.col(quoted(lang)).cast("string"), F.col(quoted(text)).cast("binary")]
    rows = emit_rows(known, columns, "lang string, n int, term string, times long", produce)
    return rows.groupBy("lang", "n", "term").agg(F.sum("times").alias("times"))


def fit_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang", words: int = 50_000, grams: int = 20_000, longest: int = 5
) -> LanguageModel:
    """Learn from every row of ``docs`` with a text and a language.

    The counts cover all rows. The model that goes to the executors keeps the ``words`` most
    frequent words and, of each length up to ``longest``, the ``grams`` most frequent n-grams of a
    language, which bounds its size; every other word backs off to n-grams.
    """
    counts = materialize(term_counts(docs, text, lang, longest), "language-terms")
    allowed = F.when(F.col("n") == 0, words).otherwise(grams)
    order = F.desc("times"), F.col("term")
    part = F.pmod(F.xxhash64("term"), F.lit(64))  # a language's terms are ranked in parts, then the best of all parts
    frequent = (
        counts.withColumn("place", F.row_number().over(Window.partitionBy("lang", "n", part).orderBy(*order)))
        .where(F.col("place") <= allowed)
        .withColumn("place", F.row_number().over(Window.partitionBy("lang", "n").orderBy(*order)))
        .where(F.col("place") <= allowed)
        .select("lang", "n", "term", "times")
    )
    sums = counts.groupBy("lang", "n").agg(F.sum("times").alias("total")).collect()
    languages = sorted({r.lang for r in sums})
    column = {language: i for i, language in enumerate(languages)}
    floor = {n: np.full(len(languages), np.log(0.5), np.float32) for n in range(longest + 1)}
    for r in sums:
        floor[r.n][column[r.lang]] -= np.log(r.total)
    total = {(r.lang, r.n): r.total for r in sums}
    found: tuple[dict, dict] = ({}, {})
    scores: list[np.ndarray] = []
    for r in frequent.toLocalIterator():
        row = found[r.n > 0].setdefault(r.term, len(scores))
        if row == len(scores):
            scores.append(floor[r.n].copy())
        scores[row][column[r.lang]] = np.log(r.times / total[r.lang, r.n])
    table = np.array(scores, np.float32).reshape(len(scores), len(languages))
    return LanguageModel(languages, found[0], found[1], longest, table)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1).

    Every row gives one row. Null texts and texts without a letter get ``und`` and 0, as does every
    text when the model has learned no language. Repeated rows get equal results, columns named
    like an added one are replaced, and an empty table gives no rows.
    """
    if not model.languages:
        return docs.select(*(keep or docs.columns), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: Texts) -> list:
        found, begin, size = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text or b"")
            if size >= _TEXT_BYTES or end == len(texts):
                found += shared.value.predict_all(texts[begin:end])
                begin, size = end, 0
        return list(zip(*found))

    return add_columns(docs, "lang_pred string, score double", compute, text, keep)


def hash_remainder(column: str, divisor: int) -> Column:
    """The CRC-32 of a column as text, modulo ``divisor``: a stable split of the rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; one third of the documents is held out of training."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    held_out = hash_remainder("doc_id", 3) == 1
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model, keep=["doc_id", "held_out"])
