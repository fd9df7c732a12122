"""Run a function over the texts of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.session import ship_package

Texts = list[bytes | None]
_SLICE_ROWS = 1_000


def quoted(name: str) -> str:
    """A column name that may hold dots or blanks, as ``F.col`` takes it."""
    return "`" + name.replace("`", "``") + "`"


def schema_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def carried(df: DataFrame, added: StructType, keep: list[str] | None) -> list[str]:
    """The input columns to keep: all or those named, less those that an added column replaces."""
    return [c for c in (df.columns if keep is None else keep) if c not in added.names]


def add_columns(
    df: DataFrame, added: str, compute: Callable[[Texts], list], text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """``df`` with columns computed from the UTF-8 bytes of ``text``.

    ``compute`` gets a slice of texts and returns one list or array for each column of ``added``.
    Only the columns in ``keep`` (all by default) travel along; an input column that has the name
    of an added one is replaced.
    """
    ship_package(df.sparkSession)
    new = schema_of(added)
    keep = carried(df, new, keep)
    source = df.select(*[F.col(quoted(c)) for c in keep], F.col(quoted(text)).cast("binary").alias("_utf8"))
    schema = StructType([*source.schema.fields[:-1], *new.fields])
    types = to_arrow_schema(new).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE_ROWS):
                part = batch.slice(at, _SLICE_ROWS)
                columns = compute(part.column(len(keep)).to_pylist())
                arrays = [pa.array(c, type=t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *arrays], names=schema.names)

    return source.mapInArrow(run, schema)


def emit_rows(df: DataFrame, columns: list, schema: str, produce: Callable[[Iterator[pa.RecordBatch]], Iterator]) -> DataFrame:
    """The rows that ``produce`` yields, as lists of columns, from the Arrow batches of ``columns``."""
    ship_package(df.sparkSession)
    out = schema_of(schema)
    types = to_arrow_schema(out).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for arrays in produce(batches):
            yield pa.RecordBatch.from_arrays(
                [a if isinstance(a, pa.Array) else pa.array(a, type=t) for a, t in zip(arrays, types, strict=True)],
                names=out.names,
            )

    return df.select(*columns).mapInArrow(run, out)
