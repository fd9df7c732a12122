"""JSON text that must hold exactly one value.

Spark's JSON functions read the first value of a text and ignore what follows it. Inside brackets
that follows, it is read too: text behind the value makes the whole unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def closes_alone(text: Column) -> Column:
    """Whether a text that is readable inside ``[ ]`` is so by itself, rather than by closing the
    bracket early: a text that does that can't also close a brace early."""
    braced = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return ~text.contains("]") | braced.isNotNull()


def bracketed(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("]"))


def json_value(text: Column | str) -> Column:
    """The one JSON value in a text, as a variant; null for text that holds none, several, or more
    than blanks around it."""
    t = F.col(text) if isinstance(text, str) else text
    values = F.try_variant_get(F.try_parse_json(bracketed(t)), "$", "array<variant>")
    return F.when((F.size(values) == 1) & closes_alone(t), F.get(values, F.lit(0)))
