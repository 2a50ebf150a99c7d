"""Queries that run each corpus operator on a full input table with production parameters.

Long values are replaced with digests to keep results compact enough to compare between runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.llm.columns import in_fold, null_to_empty
from tripflow.llm.decontamination import find_benchmark_spans, contamination_report
from tripflow.llm.html_extraction import extract_main_text
from tripflow.llm.inputs import read_documents, read_table
from tripflow.llm.language import fit_language_model, with_language
from tripflow.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tripflow.llm.pieces import PieceModel, with_decoded_text, with_piece_ids
from tripflow.llm.quality_classifier import fit_quality_network, with_quality_score
from tripflow.llm.quality_rules import learn_quality_rules, with_rule_verdict
from tripflow.llm.sharding import record_size, write_shards
from tripflow.llm.suffix_tree import fit_suffix_tree, score_documents
from tripflow.llm.url_filter import ALLOW, BLOCK, classify_urls
from tripflow.workspace import resolve_output_dir, create_small_dataframe

SHARDS = 40
# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter for evaluation."""
    held_out = in_fold(2, 4)
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = with_language(read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against two fixed rules and rules learned from quality labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    evaluated = with_rule_verdict(
        read_documents(spark, data_dir), learn_quality_rules(docs, labels)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from benchmark items."""
    docs = read_documents(spark, data_dir)
    spans = find_benchmark_spans(docs, read_table(spark, data_dir, "benchmark"))
    return contamination_report(docs, spans).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode every document to SentencePiece ids, decode them, and return digests of both."""
    model = PieceModel.load(model_file)
    encoded = with_piece_ids(read_documents(spark, data_dir), model)
    return with_decoded_text(encoded, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest match in ``URL_RULES``, defaulting to allow."""
    schema = StructType.fromDDL("host string, path string, verdict string")
    return classify_urls(
        read_table(spark, data_dir, "pages"),
        create_small_dataframe(spark, URL_RULES, schema),
    )


def sharding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Shuffle the documents into shards balanced by row count and return a manifest."""
    docs = read_table(spark, data_dir, "documents")
    return write_shards(docs, resolve_output_dir(spark, output_dir), SHARDS).select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (four-word shingles, Jaccard >= 0.8), marking one of each to keep."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a fifth for evaluation."""
    held_out = in_fold(0, 5)
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    network = fit_quality_network(docs, labels.filter(~held_out))
    scored = with_quality_score(read_documents(spark, data_dir), network)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a suffix tree language model trained on six of seven folds."""
    held_out = in_fold(2, 7)
    docs = read_documents(spark, data_dir)
    tree = fit_suffix_tree(docs.filter(~held_out))
    return score_documents(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing site boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
