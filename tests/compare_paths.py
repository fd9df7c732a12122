"""Copies of test tables cut into several files."""

import glob
import tempfile

from tidemark.sources.tables import read_table


def split_files(spark, source_root, table, parts):
    """Write a table as ``parts`` files in offset order; return their paths in that order."""
    out = tempfile.mkdtemp(prefix=f"{table}-parts-")
    read_table(spark, source_root, table).repartitionByRange(parts, "msg_offset").write.mode("overwrite").parquet(out)
    return sorted(glob.glob(f"{out}/part-*.parquet"))
