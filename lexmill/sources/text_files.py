"""Readers and writers for the plain text formats.

Readers accept a file, a directory, a glob or another job's output directory. Writers require a
path that does not exist yet.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    substring_index,
    when,
)

from lexmill.functions import formats, text
from lexmill.functions.formats import LineFormat, validated_text_field
from lexmill.sources.editions import resolve_data_path
from lexmill.sources.folders import Folder

OnMalformed = Literal["fail", "drop"]


def parse_lines(
    lines: DataFrame, line_format: LineFormat, on_malformed: OnMalformed
) -> DataFrame:
    """Replace the ``line`` column with the format's typed fields, keeping the other columns."""
    is_valid = line_format.is_valid()
    if on_malformed == "fail":
        error_message = concat_ws(
            " ", lit(f"malformed {line_format.name} line:"), "line"
        )
        is_valid = when(is_valid, True).otherwise(raise_error(error_message))
    elif on_malformed != "drop":
        raise ValueError(f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}")
    other_columns = [f"`{name}`" for name in lines.columns if name != "line"]
    return lines.filter(is_valid).selectExpr(*other_columns, *line_format.fields)


def read_lines(
    spark: SparkSession, path: str, partition_col: str | None = None
) -> DataFrame:
    """Read text files into a ``line`` column, one row per line.

    With ``partition_col="run_id"``, rows under a partition directory such as ``run_id=7`` get that
    value in a ``run_id`` column. A partition directory may itself be a job's output directory. The
    column is null if the path has no such partitions.
    """
    path = resolve_data_path(spark, path)
    partitions = (
        Folder(spark, path).names(f"{partition_col}=*") if partition_col else []
    )
    if partitions:
        partition_paths = [
            resolve_data_path(spark, f"{path}/{name}") for name in partitions
        ]
        reader = spark.read.schema(f"line string, {partition_col} bigint")
        return reader.option("basePath", path).text(partition_paths)
    lines = spark.read.schema("line string").text(path, recursiveFileLookup=True)
    return (
        lines.withColumn(partition_col, lit(None).cast("bigint"))
        if partition_col
        else lines
    )


def parse_count_lines(lines: DataFrame, on_malformed: OnMalformed) -> DataFrame:
    """Deduplicate ``(run_id, line)`` rows and parse them into ``(run_id, phrase, cnt, n)``."""
    counts = parse_lines(lines.distinct(), formats.PHRASE_COUNTS, on_malformed)
    return counts.withColumn("n", text.phrase_order("phrase"))


def read_ngram_counts(
    spark: SparkSession, path: str, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Read the count files of one or more runs as ``(run_id, phrase, cnt, n)``."""
    return parse_count_lines(
        read_lines(spark, path, "run_id").fillna({"run_id": 1}), on_malformed
    )


def read_model_text(
    spark: SparkSession,
    path: str,
    on_malformed: OnMalformed = "fail",
    line_format: LineFormat = formats.MODEL_CELLS,
) -> DataFrame:
    """Read the staged text of one or more builds as ``(build_no, context, word, probability)``."""
    return parse_lines(read_lines(spark, path, "build_no"), line_format, on_malformed)


def read_articles(
    spark: SparkSession, path: str, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Read an article dump as ``(title, body)``."""
    return parse_lines(read_lines(spark, path), formats.ARTICLES, on_malformed)


def read_edges(
    spark: SparkSession, path: str, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Read edge list files as ``(src, dst)``, one row per line."""
    return parse_lines(read_lines(spark, path), formats.ARCS, on_malformed)


def _write_pairs(
    df: DataFrame, path: str, key: str, value: Column, **options: str
) -> None:
    lines = df.select(
        concat(validated_text_field(key), lit("\t"), value.cast("string"))
    )
    lines.write.options(**options).text(path)


def write_ngram_counts(counts: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``phrase<TAB>count`` files, each sorted by phrase, without a shuffle."""
    sorted_counts = counts.select("phrase", "cnt").sortWithinPartitions("phrase")
    options = {"compression": compression, "zlib.compress.level": "BEST_SPEED"}
    _write_pairs(sorted_counts, path, "phrase", col("cnt"), **options)


def write_model_text(model: DataFrame, path: str) -> None:
    """Write ``context<TAB>word_probability`` lines whose probabilities round-trip exactly."""
    value = concat(
        validated_text_field("word"), lit("_"), validated_text_field("probability")
    )
    _write_pairs(model, path, "context", value)


def write_ranking(ranking: DataFrame, path: str, key: str, score: str) -> None:
    """Write ``key<TAB>score`` lines ordered by ``pos``; file names sort in the same order."""
    _write_pairs(ranking.orderBy("pos"), path, key, validated_text_field(score))


def read_pairs(
    spark: SparkSession, path: str, key: str, value: str, value_type: str
) -> DataFrame:
    """Read ``key<TAB>value`` lines, skipping validation because this module wrote them."""
    return read_lines(spark, path).select(
        substring_index("line", "\t", 1).alias(key),
        substring_index("line", "\t", -1).cast(value_type).alias(value),
    )
