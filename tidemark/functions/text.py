"""Text expressions for news articles and model replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_non_empty(*cols: Column | str, default: str | None = None) -> Column:
    """The first value that is neither null nor ``""``; blanks count as present."""
    parts = [F.nullif(_col(c), F.lit("")) for c in cols]
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts)


def squash_whitespace(c: Column | str) -> Column:
    """Trim white space at both ends and turn each inner run of white space into one blank."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"^\s+|\s+$", ""), r"\s+", " ")


def contains_any(cols: list[Column | str], terms: list[str]) -> Column:
    """True when any literal term occurs in any column, ignoring case."""
    hits = [F.lower(_col(c)).contains(F.lower(F.lit(t))) for c in cols for t in terms]
    out = F.lit(False)
    for h in hits:
        out = out | F.coalesce(h, F.lit(False))
    return out


def html_escape(c: Column | str) -> Column:
    """Escape the five HTML special characters."""
    out = _col(c)
    for raw, safe in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(safe))
    return out
