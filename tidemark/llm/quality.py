"""Line-first cleaning: judge every line, drop the failing ones, then judge what is left of the text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import Texts, add_columns, quoted
from tidemark.sources.tables import table_path

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\r\x0b\x0c"
_CONTINUATION = bytes(range(0x80, 0xC0))
_MARKS = b"#*$%&<>!?"
_ENDINGS = tuple(x.encode() for x in ".!?:;,…\"'”’»)]}。！？")
_BOILERPLATE = re.compile(
    rb"(?i)all rights reserved|cookie (policy|settings)|accept (all )?cookies|privacy policy|terms of (use|service)"
    rb"|enable javascript|click here|sign up for|subscribe to our|share (this|on)|powered by|lorem ipsum|copyright \xc2?\xa9"
)
_SEPARATORS = re.compile(rb"\s(?:\||>|/|-|\xc2\xbb|\xc2\xb7|\xe2\x80\xa2|\xe2\x80\xba)\s")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds of the line rules and of the document rules.

    A line fails as boilerplate (a stock phrase in at most ``boilerplate_words`` words), as
    navigation (at most ``menu_words`` words and two separators), for its punctuation (fewer than
    ``fragment_words`` words and no closing mark) or as noise (more marks such as ``#`` or ``!``
    than words). A document fails with fewer than ``min_words`` words, with over
    ``max_repeated_pct`` percent of its words in repeated five-word windows, or when failing lines
    hold over ``max_lost_pct`` percent of its bytes.
    """

    min_words: int = 10
    max_repeated_pct: int = 20
    boilerplate_words: int = 20
    menu_words: int = 10
    fragment_words: int = 4
    max_lost_pct: int = 50


def line_fails(line: bytes, n_words: int, rules: QualityRules) -> bool:
    """Whether a line with at least one word fails a line rule."""
    if len(line) - len(line.translate(None, _MARKS)) > n_words:
        return True
    if n_words <= rules.boilerplate_words and _BOILERPLATE.search(line):
        return True
    if n_words <= rules.menu_words and len(_SEPARATORS.findall(line)) >= 2:
        return True
    return n_words < rules.fragment_words and not line.rstrip(BLANKS).endswith(_ENDINGS)


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words that lie in a window of ``width`` words found at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + width - max(i, end)
            end = i + width
    return covered


def clean_text(text: bytes | None, rules: QualityRules = QualityRules()) -> tuple:
    """The measures, verdicts and remaining text of one document, in the order of ``CLEANED``."""
    if text is None:
        return 0, 0, 0, 0, 0, 0, True, False, None
    words = text.split()
    seen: set[bytes] = set()
    left, lost, repeated_lines = [], 0, 0
    for line in text.split(b"\n"):
        if n := len(line.split()):
            repeated_lines += line in seen
            seen.add(line)
            if line_fails(line, n, rules):
                lost += len(line)
                continue
        left.append(line)
    repeated = repeated_words(words)
    failed = len(words) < rules.min_words or 100 * repeated > rules.max_repeated_pct * len(words)
    kept = not failed and 100 * lost <= rules.max_lost_pct * len(text)
    return (
        len(words),
        len(text.translate(None, BLANKS + _CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        repeated_lines,
        repeated,
        lost,
        failed,
        kept,
        b"\n".join(left) if lost else text,
    )


CLEANED = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, lost_bytes long, "
    "base_failed boolean, kept boolean"
)


def clean_lines(
    docs: DataFrame,
    text: str = "text",
    keep: list[str] | None = None,
    rules: QualityRules = QualityRules(),
    cleaned: str | None = None,
) -> DataFrame:
    """``docs`` with quality measures and a verdict for every text, and its cleaned text on request.

    Every row gives one row. A null or blank text has no words and is not kept. Repeated rows get
    equal results, columns named like an added one are replaced, and an empty table gives no rows.
    ``cleaned`` names a column for the text without its failing lines.
    """

    def compute(texts: Texts) -> list:
        columns = list(zip(*(clean_text(t, rules) for t in texts)))
        if cleaned is None:
            return columns[:-1]
        return [*columns[:-1], [t and t.decode("utf-8", "replace") for t in columns[-1]]]

    added = CLEANED + (f", `{cleaned}` string" if cleaned else "")
    return add_columns(docs, added, compute, text, keep)


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return clean_lines(spark.read.parquet(table_path(sf_dir, "documents")), keep=["doc_id"])


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failing lines and with ``n_chars`` counted anew."""
    rows = docs.select(F.struct(*[F.col(quoted(c)) for c in docs.columns if c != "text"]).alias("_row"), "text")
    good = clean_lines(rows, keep=["_row"], cleaned="_cleaned").where("kept")
    new = {"text": F.col("_cleaned"), "n_chars": F.length("_cleaned").cast("long")}
    return good.select(*[new.get(c, F.col("_row")[c]).alias(c) for c in docs.columns])
