"""Up-front validation of raw input lines, so malformed records do not fail downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, length, lit, when

from lexmill.functions import formats
from lexmill.operators.partitioning import union_all
from lexmill.sources.editions import save_table
from lexmill.sources.tables import read_table
from lexmill.sources.text_files import parse_lines

LINE_TABLES = {
    "count_lines": formats.PHRASE_COUNTS,
    "staged_lines": formats.MODEL_CELLS,
    "article_lines": formats.ARTICLES,
    "arc_lines": formats.ARCS,
}


def _validate_table(lines: DataFrame, source: str, output_dir: str) -> DataFrame:
    line_format = LINE_TABLES[source]
    valid = save_table(
        parse_lines(lines, line_format, "drop"), f"{output_dir}/valid/{source}"
    )
    reason = when(length("line") > 0, "malformed").otherwise("empty")
    audit_columns = {"source": lit(source), "reason": reason}
    rejected = save_table(
        lines.filter(~line_format.is_valid()).withColumns(audit_columns),
        f"{output_dir}/quarantine/{source}",
    )
    statuses = union_all(
        valid.select(lit("valid").alias("reason")), rejected.select("reason")
    )
    count_exprs = [
        count_if(col("reason") == status).alias(f"n_{status}")
        for status in ("valid", "empty", "malformed")
    ]
    return statuses.agg(
        lit(source).alias("source"), count("*").alias("n_rows"), *count_exprs
    )


def validate_inputs(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Parse each raw line table, quarantine invalid rows, and return row counts by status.

    Typed records are written to ``valid/<table>``. All other rows are written unchanged to
    ``quarantine/<table>``, with their source and the reason ``empty`` or ``malformed``.
    """
    reports = [
        _validate_table(read_table(spark, data_dir, source), source, output_dir)
        for source in LINE_TABLES
    ]
    return union_all(*reports)
