"""Readers and writers: raw tables, CSV and JSON snapshots, Parquet lakes and keyed stores."""
