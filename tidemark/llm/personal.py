"""Personal data: identifiers found by their form, and further ones found by their context.

Numbers and addresses of a known form are the seeds. The words around a seed are a pattern, such
as ``call _ today``. Patterns and the strings that they surround form a graph. A pattern's
confidence in a kind is the mean belief in its strings, a string's belief is that of its best
pattern, and both are computed in turn a few times. Strings that no form covers then count as
personal data where a pattern of high confidence surrounds them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import Texts, add_columns, quoted
from tidemark.session import materialize
from tidemark.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
FORMS = {
    "email": re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),  # what comes before it: see emails()
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_CANDIDATE = re.compile(r"(?<!\S)[(\"'<\[]*([\w.+%@-]*\d[\w.+%@-]*[\w])")
_WORD_BEFORE = re.compile(r"(\S+)[ \t]*$")
_WORD_AFTER = re.compile(r"[ \t]*(\S+)")
_CONTEXT = 40

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def valid(kind: str, match: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.split("."))
    digits = re.sub("[^0-9]", "", match)
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 10 <= len(digits) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their @ backwards, so that long runs of letters cost little."""
    at = done = 0
    while match := FORMS["email"].search(text, at):
        start = match.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            yield start, match.end()
            at = done = match.end()
        else:
            at = match.start() + 1


def spans_by_form(text: str) -> list[Span]:
    """Start, end and kind of every identifier with a known form, by start and order of kinds."""
    found = []
    for place, (kind, form) in enumerate(FORMS.items()):
        if kind == "email":
            found += [(start, place, end, kind) for start, end in emails(text)]
            continue
        found += [(m.start(), place, m.end(), kind) for m in form.finditer(text) if valid(kind, m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def context_of(text: str, start: int, end: int) -> str | None:
    """The pattern around a string: the words before and after it on its line, in lower case."""
    before = _WORD_BEFORE.search(text[max(0, start - _CONTEXT) : start].rpartition("\n")[2])
    after = _WORD_AFTER.match(text[end : end + _CONTEXT].partition("\n")[0])
    if before is None:
        return None
    return f"{before[1].lower()} _ {after[1].lower() if after else ''}"


def describe(text: bytes | None) -> tuple[list, list]:
    """The spans found by form, and every identifier-like string with its pattern and known kind."""
    if not text or not re.search(rb"[0-9@]", text):
        return [], []
    value = text.decode("utf-8", "replace")
    spans = spans_by_form(value)
    strings = [(s, e, kind, value[s:e], pattern) for s, e, kind in spans if (pattern := context_of(value, s, e))]
    taken = iter([*spans, (len(value) + 1, len(value) + 1, "")])
    at = next(taken)
    for match in _CANDIDATE.finditer(value):
        start, end = match.span(1)
        while at[1] <= start:
            at = next(taken)
        if at[0] >= end and end - start >= 5 and (pattern := context_of(value, start, end)):
            strings.append((start, end, None, match[1], pattern))
    return spans, strings


_SPAN = "struct<start:long, `end`:long, kind:string>"
_STRING = "struct<start:long, `end`:long, kind:string, string:string, pattern:string>"


def _as_structs(rows: list[tuple], names: tuple[str, ...]) -> list[dict]:
    return [dict(zip(names, row)) for row in rows]


def score_patterns(strings: DataFrame, rounds: int = 3, least: float = 0.9, support: int = 3) -> DataFrame:
    """The patterns (``pattern``, ``kind``, ``confidence``) that announce an identifier.

    ``strings`` has ``pattern``, ``string`` and ``kind`` (null where no form matched). A pattern
    needs ``support`` different strings that it surrounds, and a confidence of ``least``.
    """
    edges = strings.groupBy("pattern", "string").agg(F.max("kind").alias("seed"))
    edges = materialize(edges, "pattern-strings")
    seeds = edges.where("seed IS NOT NULL").select("string", F.col("seed").alias("kind"), F.lit(1.0).alias("belief")).distinct()
    belief = seeds
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("strings"))
    for _ in range(rounds):
        scores = (
            edges.join(belief, "string")
            .groupBy("pattern", "kind")
            .agg(F.sum("belief").alias("believed"))
            .join(sizes, "pattern")
            .where(F.col("strings") >= support)
            .select("pattern", "kind", (F.col("believed") / F.col("strings")).alias("confidence"))
        )
        scores = materialize(scores, "pattern-scores")
        learned = edges.where("seed IS NULL").join(scores, "pattern").groupBy("string", "kind").agg(F.max("confidence").alias("belief"))
        belief = seeds.unionByName(learned)
    return scores.where(F.col("confidence") >= least)


def find_personal(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``by_form`` and ``spans``: arrays of start, end and kind, in code points.

    ``by_form`` holds the identifiers of a known form; ``spans`` adds those found by context, by
    start. Every row gives one row. Null and empty texts have no spans, repeated rows get equal
    spans, columns named like an added one are replaced, and an empty table gives no rows.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("by_form", "spans")]
    rows = docs.select(F.struct(*[F.col(quoted(c)) for c in keep]).alias("_row"), F.col(quoted(text)).alias("_text"))

    def compute(texts: Texts) -> list:
        found = [describe(t) for t in texts]
        spans = [_as_structs(s, ("start", "end", "kind")) for s, _ in found]
        return [spans, [_as_structs(s, ("start", "end", "kind", "string", "pattern")) for _, s in found]]

    described = materialize(
        add_columns(rows, f"by_form array<{_SPAN}>, strings array<{_STRING}>", compute, "_text", ["_row"]), "personal-data"
    )
    strings = described.select(F.explode("strings").alias("s")).select("s.*")
    patterns = score_patterns(strings)
    best = patterns.groupBy("pattern").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))
    return add_learned(described, best).select("_row.*", "by_form", "spans")


def in_order(spans: F.Column) -> F.Column:
    """Spans by start, then by the order of ``KINDS``."""
    kinds = F.array(*map(F.lit, KINDS))
    placed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]), s["end"], s["kind"].alias("kind")))
    return F.transform(F.array_sort(placed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))


def add_learned(described: DataFrame, patterns: DataFrame) -> DataFrame:
    """Add to ``by_form`` the strings without a known form that one of ``patterns`` surrounds."""
    free = F.expr("filter(strings, s -> s.kind IS NULL)")
    some = described.where(F.size(free) > 0).withColumn("_place", F.monotonically_increasing_id())
    some = materialize(some, "personal-candidates")
    matched = (
        some.select("_place", F.explode(free).alias("s"))
        .join(patterns.withColumnRenamed("kind", "learned"), F.col("s.pattern") == F.col("pattern"))
        .groupBy("_place")
        .agg(F.collect_list(F.struct("s.start", "s.end", F.col("learned").alias("kind"))).alias("more"))
    )
    none = described.where(F.size(free) == 0).withColumn("spans", F.col("by_form")).select("_row", "by_form", "spans")
    both = in_order(F.concat("by_form", F.coalesce("more", F.expr(f"CAST(array() AS array<{_SPAN}>)"))))
    return none.unionByName(some.join(matched, "_place", "left").select("_row", "by_form", both.alias("spans")))


def mask_personal(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as ``<email>``."""
    start = "named_struct('out', '', 'at', 0L)"
    step = (
        "CASE WHEN s.start < done.at THEN done ELSE named_struct('out', "
        "concat(done.out, substring(text, int(done.at + 1), int(s.start - done.at)), '<', s.kind, '>'), 'at', s.end) END"
    )
    finish = "concat(done.out, substring(text, int(done.at + 1)))"
    masked = F.expr(f"IF(size(_spans) = 0, text, aggregate(_spans, {start}, (done, s) -> {step}, done -> {finish}))")
    rows = docs.select(F.struct(*[F.col(quoted(c)) for c in docs.columns if c != "text"]).alias("_rest"), "text")
    found = find_personal(rows).withColumnRenamed("spans", "_spans").withColumn("_masked", masked)
    new = {"text": F.col("_masked"), "n_chars": F.length("_masked").cast("long")}
    return found.select(*[new.get(c, F.col("_rest")[c]).alias(c) for c in docs.columns])


def joined(spans: str) -> F.Column:
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def personal_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, digest and places of the personal data in every document."""
    found = find_personal(spark.read.parquet(table_path(sf_dir, "documents")), keep=["doc_id"])
    counts = [F.expr(f"size(filter(by_form, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("by_form"), 256).alias("base_sha256"), joined("spans").alias("spans"))
