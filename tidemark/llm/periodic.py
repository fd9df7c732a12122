"""Find and collapse periodic runs: stretches of words that repeat themselves without a break.

Every word of a run occurs at least twice in it. A word that occurs once in a stretch of text can't
be part of a run inside the stretch, so it splits the stretch, and the parts are split again until
nothing changes. Ordinary prose falls apart into pieces too short for a run. What survives is
scanned for words that are equal at a fixed distance, the lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from tidemark.llm.batches import Texts, add_columns

SHORTEST = 12  # words of a run; it also holds its period twice
_WINDOW = 4
Run = tuple[int, int, int]  # first word, words, words of a period


def dense_segments(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of at least ``SHORTEST`` words in which every word occurs more than once."""
    pending = [(0, len(words))]
    while pending:
        start, end = pending.pop()
        if end - start < SHORTEST:
            continue
        _, name, times = np.unique(words[start:end], return_inverse=True, return_counts=True)
        single = np.flatnonzero(times[name] == 1) + start
        if not len(single):
            yield start, end
            continue
        edges = np.concatenate([[start - 1], single, [end]])
        wide = np.flatnonzero(np.diff(edges) > SHORTEST)
        pending += zip((edges[wide] + 1).tolist(), edges[wide + 1].tolist())


def _windows(words: np.ndarray) -> np.ndarray:
    """A number for every ``_WINDOW`` neighbouring words, equal for equal ones."""
    names, size = words.astype(np.int64), 1
    while size < _WINDOW:
        pairs = names[:-size] * (names.max() + 1) + names[size:]
        names = np.unique(pairs, return_inverse=True)[1]
        size *= 2
    return names


def _worth_a_scan(windows: np.ndarray, lags: np.ndarray, found: list[Run]) -> list[int]:
    """The lags that may have a run not yet found.

    A run of period ``lag`` repeats its windows on a stretch of at least ``step`` places, so looking
    at every ``step``-th place misses none. Inside a run, multiples of its period tell nothing new.
    """
    step = np.maximum(lags, SHORTEST - lags) - _WINDOW + 1
    looks = (len(windows) - lags - 1) // step + 1
    turn = np.arange(looks.sum()) - np.repeat(np.cumsum(looks) - looks, looks)
    place, lag = turn * np.repeat(step, looks), np.repeat(lags, looks)
    equal = windows[place] == windows[place + lag]
    place, lag = place[equal], lag[equal]
    for start, length, period in found:
        if len(lag) and length > lags[0]:
            new = (lag % period != 0) | (place < start) | (place + lag >= start + length)
            place, lag = place[new], lag[new]
    return np.unique(lag).tolist()


def lag_scan(words: np.ndarray) -> list[Run]:
    """All runs in a segment of at least ``SHORTEST`` words, each with its smallest period.

    Lags are taken in groups up to twice the first one: the smallest period of a run divides all
    its longer ones and lies in an earlier group.
    """
    windows, found, known, low = _windows(words), [], set(), 1
    while 2 * low <= len(words):
        for lag in _worth_a_scan(windows, np.arange(low, min(2 * low, len(words) // 2 + 1)), found):
            equal = np.concatenate([[False], words[:-lag] == words[lag:], [False]])
            edges = np.flatnonzero(equal[1:] != equal[:-1])
            for start, end in edges.reshape(-1, 2)[np.diff(edges)[::2] >= max(lag, SHORTEST - lag)].tolist():
                if (start, end - start + lag) not in known:
                    known.add((start, end - start + lag))
                    found.append((start, end - start + lag, lag))
        low *= 2
    return found


def find_runs(words: list[bytes]) -> list[Run]:
    """All periodic runs of a text, by start and period."""
    if len(words) < SHORTEST:
        return []
    names: dict[bytes, int] = {}
    numbered = np.array([names.setdefault(w, len(names)) for w in words])
    runs = [(start + at, length, period) for start, end in dense_segments(numbered) for at, length, period in lag_scan(numbered[start:end])]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by blanks, with one period left of every run."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(w for w, keep in zip(words, kept.tolist()) if keep) if runs else b" ".join(words)


def collapse_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every document with its periodic runs (``runs``) and its text without their repeats.

    Words lie between blanks and are compared exactly. A run is a stretch of at least 12 words in
    which words ``period`` apart are equal, with at least two periods, and which no neighbouring
    word extends. ``collapsed`` keeps the first period of each run, and one blank between words.

    Null and empty texts have no runs and an empty ``collapsed``; repeated rows stay; an empty table
    gives no rows. Input columns named like the two new ones are replaced. Long texts are read whole.
    """

    def compute(texts: Texts) -> list:
        runs, left = [], []
        for value in texts:
            words = (value or b"").split()
            runs.append(find_runs(words))
            left.append(collapse(words, runs[-1]))
        return [runs, left]

    return add_columns(docs, "runs array<struct<start:long,length:long,period:long>>, collapsed string", compute, text, keep)
