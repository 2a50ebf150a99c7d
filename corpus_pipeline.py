"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the data directory containing
``documents``, ``labels`` and ``benchmark``. Filter stages return the retained rows unchanged, with
all columns. Both quality stages train on the labelled documents in the data directory, because too
few low-quality examples remain after the first filter.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.decontamination import find_benchmark_spans
from tripflow.llm.inputs import read_documents, read_table
from tripflow.llm.near_duplicates import near_duplicate_groups
from tripflow.llm.pieces import PieceModel, with_piece_ids
from tripflow.llm.quality_classifier import fit_quality_network, with_quality_score
from tripflow.llm.quality_rules import learn_quality_rules, with_rule_verdict
from tripflow.llm.selection import exclude_by_ids, deduplicate_by_id
from tripflow.session import get_or_create_session
from tripflow.workspace import resolve_output_dir


def _read_training_data(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the row in a ``doc`` struct so added columns cannot overwrite it."""
    return docs.select("text", F.struct("*").alias("doc"))


def drop_low_scores(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents accepted by the quality classifier. Null text is scored as an empty string."""
    scored_df = with_quality_score(
        _wrap_documents(docs), fit_quality_network(*_read_training_data(spark, sf_dir))
    )
    return scored_df.filter(F.col("predicted") == 1).select("doc.*")


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts fail as too short."""
    evaluated_df = with_rule_verdict(
        _wrap_documents(docs), learn_quality_rules(*_read_training_data(spark, sf_dir))
    )
    return evaluated_df.filter("kept").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates (at least 80% Jaccard similarity on five-word shingles).

    Keeps one row per group, with the lowest id. Rows with no words or a null id are not grouped
    and are retained.
    """
    duplicates_df = near_duplicate_groups(docs).filter(~F.col("kept"))
    return deduplicate_by_id(exclude_by_ids(docs, duplicates_df))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a shorter item in full.

    Null and empty texts are retained. Rows with the same id (including null) are kept or dropped
    together.
    """
    return exclude_by_ids(
        docs, find_benchmark_spans(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, SentencePiece ``ids`` and ``n_tokens`` per row. Null text has no tokens."""
    encoded_df = with_piece_ids(docs.select("doc_id", "text"), PieceModel.load())
    return encoded_df.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("quality_classifier", drop_low_scores),
    ("quality_rules", drop_rule_breakers),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages in order and return the output of the final stage.

    Each stage writes a Parquet table under ``output_dir`` (default: a new shared directory).
    """
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--data-dir", required=True)
    parser.add_argument(
        "--output-dir", required=True, help="a new folder for the stages' tables"
    )
    options = parser.parse_args()
    run(get_or_create_session("corpus pipeline"), options.data_dir, options.output_dir)
