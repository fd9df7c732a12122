"""Token counts of a byte-pair tokenizer, compiled into a finite-state transducer.

A transition reads one byte of a word and is annotated with the number of tokens by which the
encoding grows (or shrinks, when a longer token takes the place of shorter ones). A state holds
what later bytes can depend on: for every suffix that some token may still extend, the last
token before it. States are built when a text first needs them.

A text is cut into chunks. The state map of a chunk keeps the text before its first word start
and after its last one, and the count in between, which no start state can change. Maps compose
associatively, so a text's chunks are combined pairwise, in any grouping.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.batches import Texts, add_columns
from tidemark.sources.tables import table_path

# The words that a byte-level tokenizer of this family encodes one by one.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_JOINED_BLANKS = regex.compile(r"(?:^|\s) (?:\s|$)")
_CHUNK_CHARS = 1 << 16
_MEMO = 200_000


def printable_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file, with its byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Memo(dict):
    """Remembers the latest results of ``compute``, between one and two times ``_MEMO`` of them."""

    def __init__(self, compute: Callable[[str], int]):
        super().__init__()
        self.compute = compute
        self.older: dict[str, int] = {}

    def __missing__(self, key: str) -> int:
        if len(self) >= _MEMO:
            self.older = dict(self)
            self.clear()
        if (value := self.older.get(key)) is None:
            value = self.compute(key)
        self[key] = value
        return value


class Transducer:
    """The transitions of one vocabulary, and the counts of the words met so far.

    ``child`` and ``token_at`` are the trie of the vocabulary: its nodes are the beginnings of
    tokens. A state is packed from three numbers for each live suffix, shortest first: its node,
    the token before it, and how many tokens of the encoding so far come after that one.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of = printable_bytes()
        ids = spec["model"]["vocab"]
        self.specials = [t["content"] for t in spec.get("added_tokens", [])]
        self.child: dict[int, int] = {}
        self.token_at, self.longer = [-1], [True]
        self.spelled: dict[int, bytes] = {}
        for token, number in ids.items():
            if token in self.specials:
                continue
            node, self.spelled[number] = 0, bytes(byte_of[c] for c in token)
            for byte in self.spelled[number]:
                self.longer[node] = True
                key = node << 8 | byte
                if (node := self.child.get(key, -1)) < 0:
                    node = self.child[key] = len(self.token_at)
                    self.token_at.append(-1)
                    self.longer.append(False)
            self.token_at[node] = number
        self.single = [ids[c] for c in sorted((c for c in byte_of), key=byte_of.get)]
        self.rank: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self.rank[ids[a] << 20 | ids[b]] = rank, ids[a + b]
        self.fits: dict[int, bool] = {}
        self.states = [array("i", (0, -1, 0)).tobytes()]
        self.number = {self.states[0]: 0}
        self.moves: dict[int, int] = {}
        self.counts = Memo(lambda piece: self.count_words(" " + piece))

    def merged(self, text: bytes) -> list[int]:
        """The tokens of a short byte string, by the merge ranks."""
        parts = [self.single[b] for b in text]
        none = len(self.rank), -1
        while len(parts) > 1:
            found = [self.rank.get(a << 20 | b, none) for a, b in zip(parts, parts[1:])]
            best = min(found)
            if best is none:
                break
            at = found.index(best)
            parts[at : at + 2] = [best[1]]
        return parts

    def fit(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before`` (-1: nothing) in an encoding."""
        key = before + 1 << 20 | token
        if (known := self.fits.get(key)) is None:
            pair = [token] if before < 0 else [before, token]
            known = self.fits[key] = self.merged(b"".join(self.spelled[t] for t in pair)) == pair
        return known

    def compile(self, state: int, byte: int) -> int:
        """Add the transition from ``state`` on ``byte``: the next state and the tokens gained, packed."""
        live = array("i", self.states[state])
        steps = [(self.child.get(live[i] << 8 | byte, -1), live[i + 1], live[i + 2]) for i in range(0, len(live), 3)]
        for node, before, after in reversed(steps):  # exactly one token can end here, and longer ones are likelier
            if node >= 0 and (token := self.token_at[node]) >= 0 and self.fit(before, token):
                gained = 1 - after
                break
        else:
            raise ValueError(f"the vocabulary has no token for byte {byte}")
        following = array("i", (0, token, 0))
        for node, before, after in steps:
            if node >= 0 and self.longer[node]:
                following.extend((node, before, after + gained))
        packed = following.tobytes()
        if (to := self.number.get(packed)) is None:
            to = self.number[packed] = len(self.states)
            self.states.append(packed)
        self.moves[state << 8 | byte] = move = to << 8 | gained + 128
        return move

    def count_word(self, word: bytes) -> int:
        moves, state, total = self.moves, 0, 0
        for byte in word:
            move = moves.get(state << 8 | byte) or self.compile(state, byte)
            state = move >> 8
            total += move & 255
        return total - 128 * len(word)

    def count_words(self, text: str) -> int:
        """Tokens of a text that begins where a word may begin."""
        return sum(self.count_word(w.encode("utf-8", "surrogatepass")) for w in WORDS.findall(text))

    def count_spaced(self, text: str) -> int:
        """As ``count_words``; a space after a non-blank always begins a word, so the pieces
        between spaces are counted one by one and remembered."""
        first, *rest = text.split(" ")
        if _JOINED_BLANKS.search(text):
            joined: list[str] = []
            blank = not first or first[-1].isspace()
            for piece in rest:
                if blank and joined and (not piece or piece[0].isspace()):
                    joined[-1] += " " + piece
                elif blank and not joined and (not piece or piece[0].isspace()):
                    first += " " + piece
                else:
                    joined.append(piece)
                blank = not piece or piece[-1].isspace()
            rest = joined
        return self.count_words(first) + sum(map(self.counts.__getitem__, rest))

    def state_map(self, chunk: str) -> StateMap:
        starts = [m.start() + 1 for m in regex.finditer(r"\S ", chunk)] if len(chunk) < 256 else _edges(chunk)
        if not starts:
            return StateMap(chunk, None, "")
        return StateMap(chunk[: starts[0]], self.count_spaced(chunk[starts[0] : starts[-1]]), chunk[starts[-1] :])

    def compose(self, a: StateMap, b: StateMap) -> StateMap:
        if a.count is None and b.count is None:
            return self.state_map(a.head + b.head)
        if a.count is None:
            joined = self.state_map(a.head + b.head)
            if joined.count is None:
                return StateMap(joined.head, b.count, b.tail)
            return StateMap(joined.head, joined.count + self.count_spaced(joined.tail) + b.count, b.tail)
        if b.count is None:
            joined = self.state_map(a.tail + b.head)
            if joined.count is None:
                return StateMap(a.head, a.count, joined.head)
            return StateMap(a.head, a.count + self.count_spaced(joined.head) + joined.count, joined.tail)
        return StateMap(a.head, a.count + self.count_spaced(a.tail + b.head) + b.count, b.tail)

    def count(self, text: str, chunk_chars: int = _CHUNK_CHARS) -> int:
        """Tokens of a whole text; the strings of special tokens count as those tokens."""
        parts = regex.split("|".join(map(regex.escape, self.specials)), text) if self.specials and "<" in text else [text]
        total = len(parts) - 1
        for part in parts:
            if len(part) <= chunk_chars:
                total += self.count_spaced(part)
                continue
            maps = [self.state_map(part[i : i + chunk_chars]) for i in range(0, len(part), chunk_chars)]
            while len(maps) > 1:
                pairs = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])]
                maps = pairs + maps[len(pairs) * 2 :]
            whole = maps[0]
            total += self.count_spaced(whole.head) + (whole.count or 0) + self.count_spaced(whole.tail)
        return total


class StateMap(NamedTuple):
    """What a chunk does to any start state: the text that still depends on it, the tokens
    counted behind that, and the unfinished end. Without a word start all of it is ``head``."""

    head: str
    count: int | None
    tail: str


def _edges(chunk: str) -> list[int]:
    """The first and last place where a space follows a non-blank."""
    first = regex.search(r"\S ", chunk)
    last = regex.search(r"(?r)\S ", chunk)
    return [first.start() + 1, last.start() + 1] if first else []


@lru_cache(maxsize=4)
def transducer(path: str) -> Transducer:
    return Transducer(path)


def count_tokens(
    docs: DataFrame, vocabulary: str, limit: int = 1024, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``vocabulary`` is the path of a byte-level tokenizer file that every executor can open. Every
    row gives one row; a null or empty text has no bytes and no tokens. Columns named like an added
    one are replaced, and an empty table gives no rows.
    """

    def compute(texts: Texts) -> list:
        count = transducer(vocabulary).count
        tokens = [count(t.decode("utf-8", "replace")) if t else 0 for t in texts]
        return [[len(t or b"") for t in texts], tokens, [n > limit for n in tokens]]

    return add_columns(docs, "n_bytes long, n_tokens long, over_limit boolean", compute, text, keep)


def token_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, with the vocabulary in the folder ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(table_path(sf_dir, "documents")), vocabulary, keep=["doc_id"])
