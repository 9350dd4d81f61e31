"""Plans that run each operator with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    size,
    struct,
    transform,
    try_element_at,
)

from lexmill.llm import (
    decontamination,
    html_extraction,
    lm_scoring,
    mixing,
    pii,
    quality_classifier,
    quality_rules,
    simhash,
    url_filter,
    warc,
)
from lexmill.llm.columns import is_held_out
from lexmill.llm.tables import read_table
from lexmill.operators.partitioning import skew_join
from lexmill.sources.scratch import materialize, scratch_folder

LANGUAGE_MODEL_FOLDS = 10
CLASSIFIER_FOLDS = 5

MIX_CONFIG = mixing.MixConfig(
    mixing.round_robin_weights([3, 1, 2]), total_share=1.5, max_copies=2
)

# (host, path, verdict)
STATIC_URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and list the archived pages."""
    archive_dir = scratch_folder(spark)
    warc.write_warc(
        warc.page_records(read_table(spark, data_dir, "pages")), archive_dir
    )
    return warc.list_archived_pages(spark, archive_dir)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _format_spans(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        return concat_ws(":", span["kind"], span["start"], span["end"])

    return array_join(transform(spans, format_span), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, with counts and a digest of the high-confidence spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    high_confidence_kinds = [
        recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS
    ]
    return pii.detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        sha2(_format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return lm_scoring.score_documents(docs, is_held_out(LANGUAGE_MODEL_FOLDS))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    allocated = mixing.allocate_copies(
        read_table(spark, data_dir, "documents"), MIX_CONFIG
    )
    allocated_words = (col("size") * col("copies")).alias("taken")
    return allocated.select(
        "doc_id", "size", "source_size", "target", allocated_words, "source", "copies"
    )


def _read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's rule statistics and whether it passes the quality filter."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.apply_quality_rules(
        docs, _read_quality_labels(spark, data_dir)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether each page's URL should be crawled.

    Rules are mined from pages matched by the static rules, plus any other pages with a labelled
    document. The latter count as blocked if the document is toxic or low quality. The last number
    in a URL path is the page's ``doc_id``.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rule_structs = array(*(struct(*map(lit, rule)) for rule in STATIC_URL_RULES))
    static_rules = (
        spark.range(1).select(inline(rule_structs)).toDF("host", "path", "verdict")
    )
    is_unwanted = bool_or((col("quality") == 0) | (col("toxic") == 1)).alias(
        "is_unwanted"
    )
    labels = materialize(
        read_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_unwanted)
    )
    path_numbers = regexp_extract_all(url_filter.url_path("url"), lit("[0-9]+"), 0)
    with_doc_id = pages.withColumn(
        "doc_id", try_element_at(path_numbers, lit(-1)).try_cast("long")
    )
    labelled = skew_join(with_doc_id, labels, "doc_id", "left")
    static_verdicts = materialize(url_filter.apply_static_rules(pages, static_rules))
    examples = skew_join(
        labelled, static_verdicts, "url", "left", load=pages
    ).withColumn("blocked", coalesce(col("verdict") == url_filter.BLOCK, "is_unwanted"))
    classified = url_filter.classify_urls(
        pages, static_rules, url_filter.mine_rules(examples)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def build_benchmark_index(
    spark: SparkSession, data_dir: str
) -> decontamination.BenchmarkIndex:
    """Build the decontamination index from the benchmark table."""
    return decontamination.BenchmarkIndex(read_table(spark, data_dir, "benchmark"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report its best match."""
    docs = read_table(spark, data_dir, "documents")
    return decontamination.contamination_report(
        docs, build_benchmark_index(spark, data_dir)
    )


def train_quality_classifier(
    docs: DataFrame, data_dir: str
) -> quality_classifier.QualityClassifier:
    """Fit the quality classifier on ``docs``, excluding held-out labels."""
    labels = _read_quality_labels(docs.sparkSession, data_dir).filter(
        ~is_held_out(CLASSIFIER_FOLDS)
    )
    return quality_classifier.fit_classifier(docs, labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with the k-nearest-neighbours classifier."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality_classifier.score_quality(
        docs, train_quality_classifier(docs, data_dir)
    )
    predicted = (
        (col("score") >= quality_classifier.MIN_SCORE).cast("int").alias("predicted")
    )
    held_out = is_held_out(CLASSIFIER_FOLDS).alias("held_out")
    return scored.select("doc_id", held_out, "score", predicted)


PLANS = (
    page_texts,
    archived_pages,
    near_duplicates,
    personal_data,
    language_model_scores,
    source_mix,
    rule_verdicts,
    url_verdicts,
    benchmark_leaks,
    quality_scores,
)
