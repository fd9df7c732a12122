"""Job-log monitoring: error counts per log and an alert excerpt around the errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.series import sequence_index
from tidemark.sources.tables import read_table

CONTEXT_LINES = 20
ALERT_BYTES = 1900


def is_error(line: Column | str) -> Column:
    """Lines that mention an error, exception or traceback in any case."""
    low = F.lower(F.col(line) if isinstance(line, str) else line)
    return low.contains("error") | low.contains("exception") | low.contains("traceback")


def error_summary(lines: DataFrame) -> DataFrame:
    return lines.groupBy("log").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(is_error("line")).alias("error_lines")
    ).withColumn("has_error", F.col("error_lines") > 0)


def cut_utf8(text: Column) -> Column:
    """The longest prefix of a text whose UTF-8 form fits the alert size, whole characters only."""
    utf8 = F.encode(text, "UTF-8")
    return F.coalesce(*[F.try_validate_utf8(F.substring(utf8, 1, ALERT_BYTES - i).cast("string")) for i in range(4)])


def error_context(lines: DataFrame, context: int = CONTEXT_LINES) -> DataFrame:
    """Per log with errors: lines within ``context`` of an error, joined by newlines and cut
    to the alert size.

    Each error line is expanded into the line numbers it covers and joined back to the lines on
    (log, line_no), so no window spans a whole log. Only the first lines that can reach the
    size limit (each line costs at least its newline) are gathered per log.
    """
    errors = lines.where(is_error("line")).select("log", "line_no")
    covered = errors.select(
        "log", F.explode(F.sequence(F.col("line_no") - context, F.col("line_no") + context)).alias("line_no")
    ).distinct()
    kept = lines.join(covered, ["log", "line_no"], "left_semi").select("log", "line_no", "line")
    counts = kept.groupBy("log").agg(F.count(F.lit(1)).alias("kept_lines"))
    firsts = errors.groupBy("log").agg(F.min("line_no").alias("first_error"))
    numbered = sequence_index(kept, ["log"], ["line_no"], [F.floor(F.col("line_no") / 4096)], name="k")
    head = numbered.where(F.col("k") <= ALERT_BYTES)
    joined = head.groupBy("log").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_l"))
    text = F.array_join(F.transform("_l", lambda r: r["line"]), "\n")
    return (
        joined.select("log", text.alias("_text"))
        .join(firsts, "log")
        .join(counts, "log")
        .select("log", "first_error", "kept_lines", cut_utf8(F.col("_text")).alias("excerpt"))
    )


def log_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Line count, error-line count and an attention flag per job log."""
    return error_summary(read_table(spark, root, "job_logs"))


def log_error_context(spark: SparkSession, root: str) -> DataFrame:
    """The alert excerpt around the errors of each log."""
    return error_context(read_table(spark, root, "job_logs"))
