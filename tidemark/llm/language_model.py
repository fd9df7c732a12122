"""A log-bilinear language model, trained with noise-contrastive estimation over the whole corpus.

The network predicts the next token from the two before it: first its class, then the token within
the class. Every frequent token has context and output vectors of its own. All others share those of
a class by their ending, where a token's probability is that of the class times its share of the
counts, smoothed by one, so all probabilities sum to one. Token counts have no bound: those of the
most frequent tokens travel to the executors, and all others are joined.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import Texts, add_columns, emit_rows, quoted
from tidemark.llm.language import hash_remainder
from tidemark.session import materialize
from tidemark.sources.tables import table_path

END = b""
_ENDINGS = 64  # classes of the rare tokens
#: Frequent tokens up to each rank are dealt over so many classes, so that common classes are small.
_BANDS = ((192, 192), (2_000, 32), (20_000, 96), (None, 160))
_CLASSES = _ENDINGS + sum(n for _, n in _BANDS)
_WIDTH = 32
_BATCH = 4_096
_SCORED = 256  # scores of so many tokens stay in the processor's cache
_GUESSED = 65_536  # tokens whose expected vectors are in memory at once
_MOST = 80.0  # the powers of higher scores may not be numbers
_NOISE = 64
_INNER_NOISE = 2
_RATE = 0.3
_PARTS = 64  # of a model that travels
_FAN_IN = 64  # tasks whose models are added up first


def tokens_of(text: bytes | None) -> list[bytes]:
    """Words between blanks in lower case, then the end."""
    return [*(text or b"").lower().split(), END]


def ending_class(token: bytes) -> int:
    return zlib.crc32(token[-3:]) % _ENDINGS


def frequent_classes(tokens: list[bytes]) -> np.ndarray:
    """The class of each token of a list by falling frequency: its rank gives the band, its ending the class."""
    classes, first, start = [], _ENDINGS, 0
    for end, size in _BANDS:
        part = tokens[start:end]
        classes += range(first, first + len(part)) if end == size else [first + zlib.crc32(t[-3:]) % size for t in part]
        first, start = first + size, end
    return np.array(classes, np.int64)


@dataclass
class Vocabulary:
    """Units are the endings of rare tokens, then the frequent tokens by class."""

    number: dict[bytes, int]
    counts: np.ndarray  # of each unit
    starts: np.ndarray  # the first unit of each class, and the end
    log_totals: np.ndarray  # of the tokens of each ending, smoothed

    def __post_init__(self):
        self.classes = np.repeat(np.arange(_CLASSES), np.diff(self.starts))
        self.sums = np.append(0, np.cumsum(self.counts))
        self.class_counts = np.maximum(np.diff(self.sums[self.starts]), 1)
        self.end = self.number.get(END, ending_class(END))

    def units_of(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """The units of all tokens, where each text begins, and the rare tokens."""
        tokens, begins = [], []
        for text in texts:
            begins.append(len(tokens))
            tokens += tokens_of(text)
        number = self.number.get
        units = np.array([number(t, -1) for t in tokens], np.int64)
        rare = np.flatnonzero(units < 0)
        names = [tokens[i] for i in rare]
        units[rare] = [ending_class(t) for t in names]
        return units, np.array(begins, np.int64), names


@dataclass
class LogBilinear:
    """Vectors of the units as near and far context and as output within their class, and of the classes as output.

    The last number of an output vector is its bias.
    """

    near: np.ndarray
    far: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    @classmethod
    def start(cls, words: Vocabulary, seed: int = 5) -> LogBilinear:
        draw, size = np.random.default_rng(seed), len(words.counts)
        near, far, outer = (draw.standard_normal((n, _WIDTH), np.float32) for n in (size, size, _CLASSES))
        for vectors in (near, far, outer):
            vectors *= 0.1
        inner = np.zeros((size, _WIDTH + 1), np.float32)
        inner[:, -1] = np.log(np.maximum(words.counts, 1) / words.class_counts[words.classes])
        bias = np.log(words.class_counts / words.class_counts.sum()).astype(np.float32)
        return cls(near, far, inner, np.hstack([outer, bias[:, None]]))

    def tables(self) -> tuple[np.ndarray, ...]:
        return self.near, self.far, self.inner, self.outer

    def guess(self, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """The vector expected after each context, and a one that meets the bias."""
        found = np.ones((len(near), _WIDTH + 1), np.float32)
        np.add(self.near[near], self.far[far], out=found[:, :-1])
        return found

    def log_probabilities(self, near: np.ndarray, far: np.ndarray, units: np.ndarray, words: Vocabulary) -> np.ndarray:
        """Natural logarithms, normalised over all classes and over all units of the class by matrix products."""
        found = np.empty(len(units), np.float64)
        for at in range(0, len(units), _GUESSED):
            part = slice(at, at + _GUESSED)
            guess, unit = self.guess(near[part], far[part]), units[part]
            classes = words.classes[unit]
            logs = _log_shares(guess, self.outer, classes)
            order = np.argsort(classes, kind="stable")
            bounds = np.searchsorted(classes[order], np.arange(_CLASSES + 1))
            for c in np.flatnonzero((np.diff(words.starts) > 1) & (np.diff(bounds) > 0)):
                places, first = order[bounds[c] : bounds[c + 1]], words.starts[c]
                logs[places] += _log_shares(guess[places], self.inner[first : words.starts[c + 1]], unit[places] - first)
            found[part] = logs
        return found

    def learn(self, near: np.ndarray, far: np.ndarray, units: np.ndarray, words: Vocabulary, seen: list[np.ndarray], draw) -> None:
        """One adaptive gradient step for each batch, telling its classes and tokens from noise.

        ``seen`` has one number for each vector of ``tables()``: the sum of its squared steps.
        """
        noise = words.class_counts / words.class_counts.sum()
        odds = np.log(_NOISE * noise).astype(np.float32)
        for at in range(0, len(units), _BATCH):
            one, two, unit = near[at : at + _BATCH], far[at : at + _BATCH], units[at : at + _BATCH]
            true, guess = words.classes[unit], self.guess(one, two)
            false, times = np.unique(draw.choice(_CLASSES, _NOISE, p=noise), return_counts=True)
            right = _sigmoid(odds[true] - np.einsum("ij,ij->i", guess, self.outer[true]))
            wrong = -_sigmoid(guess @ self.outer[false].T - odds[false]) * times.astype(np.float32)
            back = wrong @ self.outer[false] + right[:, None] * self.outer[true]
            change = np.zeros_like(self.outer)
            change[false] = wrong.T @ guess
            found, sums = _sums(true, right, guess)
            change[found] += sums
            _step(self.outer, seen[3], np.arange(_CLASSES), change / len(unit))

            inner = np.flatnonzero(np.diff(words.starts)[true] > 1)
            if len(inner):
                low, high = words.sums[words.starts[true[inner]]], words.sums[words.starts[true[inner] + 1]]
                drawn = low + draw.random((_INNER_NOISE, len(inner))) * (high - low)
                tried = np.vstack([unit[inner], np.searchsorted(words.sums, drawn, side="right") - 1])
                chance = np.log(_INNER_NOISE * words.counts[tried] / (high - low)).astype(np.float32)
                own, asked = self.inner[tried], guess[inner]
                error = -_sigmoid(np.einsum("kij,ij->ki", own, asked) - chance)
                error[0] += 1
                back[inner] += np.einsum("ki,kij->ij", error, own)
                found, sums = _sums(tried.ravel(), error.ravel(), asked)
                _step(self.inner, seen[2], found, sums / len(unit))
            for table, total, places in ((self.near, seen[0], one), (self.far, seen[1], two)):
                found, sums = _sums(places, None, back[:, :-1])
                _step(table, total, found, sums / len(unit))


def _log_shares(guess: np.ndarray, outputs: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The logarithm of the chosen output's share among all outputs, for each guess."""
    logs, ones = np.empty(len(guess), np.float32), np.ones(len(outputs), np.float32)
    space = np.empty((min(len(guess), _SCORED), len(outputs)), np.float32)
    for at in range(0, len(guess), _SCORED):
        part = guess[at : at + _SCORED]
        scores = np.matmul(part, outputs.T, out=space[: len(part)])
        if scores.max() > _MOST:
            scores -= scores.max(1, keepdims=True)
        own = scores[np.arange(len(scores)), chosen[at : at + _SCORED]]
        logs[at : at + _SCORED] = own - np.log(np.exp(scores, out=scores) @ ones)
    return logs


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 / (1 + np.exp(-np.clip(x, -30, 30)))).astype(np.float32)


def _sums(places: np.ndarray, weights: np.ndarray | None, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct places and the sum of the weighted rows of each; rows repeat when there are more places."""
    order = np.argsort(places, kind="stable")
    placed = places[order]
    first = np.flatnonzero(np.append(True, placed[1:] != placed[:-1]))
    chosen = rows[order % len(rows)]
    if weights is not None:
        chosen *= weights[order, None]
    return placed[first], np.add.reduceat(chosen, first)


def _step(values: np.ndarray, seen: np.ndarray, places: np.ndarray, steps: np.ndarray) -> None:
    """Add its step to the vector of each place, scaled by the steps seen before."""
    seen[places] += np.einsum("ij,ij->i", steps, steps) / steps.shape[1]
    values[places] += steps * (_RATE / np.sqrt(seen[places] + 1e-8))[:, None]


def contexts(units: np.ndarray, begins: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The units of the token before each token and of the one before that; ends come before a text."""
    near, far = np.roll(units, 1), np.roll(units, 2)
    near[begins] = far[begins] = end
    second = begins + 1
    far[second[second < len(far)]] = end
    return near, far


def count_tokens(docs: DataFrame, text: str) -> DataFrame:
    """How often each token occurs; batches are summed before the shuffle."""

    def produce(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            counts: Counter = Counter()
            for value in batch.column(0).to_pylist():
                counts.update(tokens_of(value))
            yield [list(counts), list(counts.values())]

    rows = emit_rows(docs, [F.col(quoted(text)).cast("binary")], "token binary, times long", produce)
    return rows.groupBy("token").agg(F.sum("times").alias("times"))


def most_frequent(counts: DataFrame, frequent: int) -> list[tuple[bytes, int]]:
    """At most ``frequent`` tokens, by falling frequency.

    Tokens of about equal frequency are in or out together, so that every task sends only tokens
    that are in, and no task sends a list of its own most frequent ones.
    """
    level = F.floor(F.log2("times") * 64)
    sizes = dict(counts.groupBy(level).count().collect())
    total, least = 0, math.inf
    for one in sorted(sizes, reverse=True):
        total += sizes[one]
        if total > frequent:
            break
        least = one
    found = counts.where(level >= F.lit(float(least))).select("token", "times").toArrow()
    pairs = zip(found["token"].to_pylist(), found["times"].to_pylist())
    return sorted(pairs, key=lambda pair: (-pair[1], pair[0]))


def build_vocabulary(counts: DataFrame, frequent: int) -> Vocabulary:
    """The vocabulary with the ``frequent`` most frequent tokens at most, which bounds what the executors hold."""
    rows = most_frequent(counts, frequent)
    tokens = [token for token, _ in rows]
    ending = (F.crc32(F.substring("token", -3, 3)) % _ENDINGS).cast("int").alias("ending")
    totals, distinct = np.zeros(_ENDINGS), np.zeros(_ENDINGS)
    for number, total, different in counts.groupBy(ending).agg(F.sum("times"), F.count("*")).collect():
        totals[number], distinct[number] = total, different
    for token, times in rows:
        totals[ending_class(token)] -= times
        distinct[ending_class(token)] -= 1
    classes = np.append(np.arange(_ENDINGS), frequent_classes(tokens))
    order = np.argsort(classes, kind="stable")
    sums = np.append(totals + 1, [times for _, times in rows])[order]
    number = {tokens[i - _ENDINGS]: n for n, i in enumerate(order.tolist()) if i >= _ENDINGS}
    return Vocabulary(number, sums, np.searchsorted(classes[order], np.arange(_CLASSES + 1)), np.log10(totals + distinct + 1))


def train(docs: DataFrame, text: str, vocabulary, rounds: int) -> LogBilinear:
    """Train on every row: each task learns from its own rows, and the mean of all goes on.

    A unit's mean counts a task by how often the unit occurs there. Means are formed on the
    executors, in parts and first over groups of tasks, so that no task reads the models of all
    others and the driver gets one model, whatever the number of tasks.
    """
    model = LogBilinear.start(vocabulary.value)
    for turn in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(model if turn else None)  # each task can make the first one itself

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            words, draw = vocabulary.value, np.random.default_rng(turn)
            own = LogBilinear(*[t.copy() for t in shared.value.tables()]) if turn else LogBilinear.start(words)
            steps = [np.full(len(t), 1e-4, np.float32) for t in own.tables()]
            seen = np.zeros(len(words.counts), np.int64)
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    units, begins, _ = words.units_of(batch.column(0).slice(at, 500).to_pylist())
                    near, far = contexts(units, begins, words.end)
                    order = draw.permutation(len(units))
                    own.learn(near[order], far[order], units[order], words, steps, draw)
                    seen += np.bincount(units, minlength=len(seen))
            if not seen.any():
                return
            group = TaskContext.get().partitionId() // _FAN_IN
            yield [[_PARTS], [group], [pickle.dumps((np.arange(_CLASSES), np.full(_CLASSES, seen.sum()), own.outer))]]
            for part in range(_PARTS):
                places = np.flatnonzero(seen[part::_PARTS]) * _PARTS + part
                if not len(places):
                    continue
                values = np.hstack([t[places] for t in own.tables()[:3]]).astype(np.float16)
                yield [[part], [group], [pickle.dumps((places, seen[places], values))]]

        schema = "part int, group int, model binary"
        models = emit_rows(docs, [F.col(quoted(text)).cast("binary")], schema, learn)
        for keys in (["part", "group"], ["part"]):
            dealt = models.repartition(*keys).sortWithinPartitions(*keys)
            models = emit_rows(dealt, ["part", "group" if len(keys) > 1 else F.lit(0), "model"], schema, mean_models)
        for row in materialize(models, "language-model").toLocalIterator():
            places, _, values = pickle.loads(row.model)
            if row.part == _PARTS:
                model.outer[places] = values
            else:
                model.near[places], model.far[places], model.inner[places] = np.split(values, [_WIDTH, 2 * _WIDTH], axis=1)
    return model


def mean_models(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """The mean of the models of each part and group, which follow each other, and how often each unit was seen."""
    rows = ((p.as_py(), g.as_py(), m) for batch in batches for p, g, m in zip(*batch.columns))
    for (part, group), models in groupby(rows, key=lambda row: row[:2]):
        stride = 1 if part == _PARTS else _PARTS
        seen, sums = np.zeros(0, np.int64), np.zeros((0, 0))
        for _, _, packed in models:
            places, times, values = pickle.loads(packed.as_buffer())
            at = places // stride
            if at[-1] >= len(seen):
                more = at[-1] + 1 - len(seen)
                seen = np.append(seen, np.zeros(more, np.int64))
                sums = np.vstack([sums.reshape(-1, values.shape[1]), np.zeros((more, values.shape[1]))])
            seen[at] += times
            sums[at] += times[:, None] * values.astype(np.float64)
        at = np.flatnonzero(seen)
        means = (sums[at] / seen[at, None]).astype(np.float32)
        yield [[part], [group], [pickle.dumps((at * stride + part % _PARTS, seen[at], means))]]


def score_texts(
    docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text", frequent: int = 200_000, rounds: int = 1
) -> DataFrame:
    """Log10 probabilities of every text under the model and under smoothed token frequencies.

    Both learn from all rows of ``training``. Returns ``key``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` and ``score``. Every row gives one row. A null or
    empty text is one token, the end. Repeated rows get equal scores, other columns don't matter,
    and an empty table gives no rows; without training rows, ``score`` is ``base_score``.
    """
    counts = materialize(count_tokens(training, text), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    rows = docs.select(F.col(quoted(key)).alias("_key"), F.col(quoted(text)).alias("_text"))
    rows = rows.withColumn("_place", F.xxhash64("_key", "_text"))
    shared = docs.sparkSession.sparkContext.broadcast(build_vocabulary(counts, frequent))
    model = docs.sparkSession.sparkContext.broadcast(train(training, text, shared, rounds) if total else None)

    def compute(texts: Texts) -> list:
        words = shared.value
        if model.value is None:
            sizes = [len(tokens_of(t)) for t in texts]
            return [sizes, [0] * len(texts), [0.0] * len(texts), [0.0] * len(texts), [[] for _ in texts]]
        units, begins, rare = words.units_of(texts)
        near, far = contexts(units, begins, words.end)
        inside = model.value.log_probabilities(near, far, units, words) / np.log(10)
        shares = units < _ENDINGS
        inside[shares] -= words.log_totals[units[shares]]
        logs = np.where(shares, 0.0, np.log10(words.counts[units] + 1))
        sums = [np.add.reduceat(x, begins) for x in (np.where(shares, 0, 1), logs, inside)]
        which = np.searchsorted(np.flatnonzero(shares), np.append(begins, len(units)))
        sizes = np.diff(np.append(begins, len(units)))
        return [sizes, sums[0].astype(np.int64), sums[1], sums[2], [rare[a:b] for a, b in zip(which, which[1:])]]

    added = "n_tokens long, _frequent long, _logs double, _model double, _rare array<binary>"
    scored = materialize(add_columns(rows, added, compute, "_text", ["_key", "_place"]), "text-scores")
    rare = scored.select("_place", F.explode("_rare").alias("token")).groupBy("_place", "token").agg(F.count("*").alias("n"))
    copies = scored.groupBy("_place").agg(F.count("*").alias("copies"))
    found = rare.join(counts, "token").groupBy("_place").agg(
        F.sum("n").alias("known"), F.sum(F.col("n") * F.log10(F.col("times") + 1)).alias("logs")
    )
    found = found.join(copies, "_place").select("_place", *[(F.coalesce(c, F.lit(0)) / F.col("copies")).alias(c) for c in ("known", "logs")])
    result = scored.join(found, "_place", "left")
    logs = F.coalesce("logs", F.lit(0.0))
    base = F.col("_logs") + logs - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))
    return result.select(
        F.col("_key").alias(key),
        "n_tokens",
        (F.col("_frequent") + F.coalesce("known", F.lit(0))).cast("long").alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("_model") + logs if total else base).alias("score"),
    )


def language_model_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of every document; one seventh of the documents is held out of training."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    held_out = hash_remainder("doc_id", 7) == 2
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
