"""Pipeline that builds a training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the labels
and the benchmark. Its output is written as Parquet to the shared checkpoint directory and read back
as the next stage's ``docs``, so losing an executor recomputes at most part of one stage.

All stages pass extra columns through and accept empty tables, null values and duplicate rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lexmill.llm import decontamination, mixing, pii, plans, quality_classifier, simhash
from lexmill.llm.tables import read_table
from lexmill.session import build_session
from lexmill.sources.editions import save_table
from lexmill.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Empty text scores the positive class prior."""
    return quality_classifier.drop_low_quality(
        docs, plans.train_quality_classifier(docs, sf_dir)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id per group. Null and empty texts form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, plans.build_benchmark_index(spark, sf_dir)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. Null texts stay null."""
    return pii.mask_pii(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy, with its ``copy_no``. Null counts as its own source."""
    return mixing.mix_sources(docs, plans.MIX_CONFIG)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_masking", mask_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory and return the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Build and publish the training mix for a data directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir")
    args = parser.parse_args()
    save_table(run(build_session("corpus pipeline"), args.data_dir), args.output_dir)


if __name__ == "__main__":
    main()
