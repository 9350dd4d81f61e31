"""Export tables to the landing directories that batch and streaming jobs read.

Used to replay archived data through a job: the rows stay the same and only the storage format
changes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from lexmill.sources.scratch import scratch_folder
from lexmill.sources.tables import SCHEMAS, read_table

REPLAY_BATCHES = 3

# Tables whose text exports are partitioned by run or build.
_PARTITION_COLUMNS = {"count_lines": ["run_id"], "staged_lines": ["build_no"]}


def export_text(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Write a table's ``line`` column as text files in a scratch directory and return its path.

    Text files cannot represent nulls, so null lines are written as empty lines.
    """
    output_dir = scratch_folder(spark)
    partition_cols = _PARTITION_COLUMNS.get(table_name, [])
    lines_df = read_table(spark, data_dir, table_name).select("line", *partition_cols)
    lines_df.write.partitionBy(partition_cols).text(output_dir)
    return output_dir


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the named table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a whole table as a file stream in ``n_batches`` micro-batches, or slightly more."""
    df = read_table(spark, data_dir, table_name)
    replay_dir = scratch_folder(spark)
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
        replay_dir
    )
    n_files = len(spark.read.schema(df.schema).parquet(replay_dir).inputFiles())
    return read_parquet_stream(
        spark, replay_dir, table_name, max(n_files // n_batches, 1)
    )
