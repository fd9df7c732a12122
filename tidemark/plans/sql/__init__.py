"""Reference SQL (DuckDB dialect) stating what some jobs return; used by the tests.

A file may use another file's query as a subquery by writing ``@name``, or
``@name[key=value]`` to set that file's parameters. A file declares its parameters and their
defaults in a ``-- params: key=value`` line and uses them as ``$key$``.
"""

import re
from importlib.resources import files

_INCLUDE = re.compile(r"@([a-z_0-9]+)(?:\[([^\]]*)\])?")
_PARAMS = re.compile(r"^-- params:(.*)$", re.MULTILINE)


def _pairs(text: str) -> dict[str, str]:
    out = {}
    for part in text.replace(";", " ").split():
        key, _, value = part.partition("=")
        out[key.strip()] = value.strip()
    return out


def reference_sql(name: str, **params: str) -> str:
    """The reference SQL of job ``name``, written over the raw tables as views."""
    text = files(__package__).joinpath(f"{name}.sql").read_text()
    values = {}
    for declared in _PARAMS.findall(text):
        values.update(_pairs(declared))
    values.update({k: str(v) for k, v in params.items()})
    for key, value in values.items():
        text = text.replace(f"${key}$", value)

    def include(m: re.Match) -> str:
        return "(" + reference_sql(m.group(1), **_pairs(m.group(2) or "")) + ")"

    return _INCLUDE.sub(include, text)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in files(__package__).iterdir() if p.name.endswith(".sql"))
