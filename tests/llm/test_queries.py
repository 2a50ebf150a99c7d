"""Test corpus queries on sample tables against SQL, Python references and held-out labels."""

import hashlib
import html
import re
import zlib

import pytest

from tests.comparing import assert_matches_sql, assert_rows, read_input_rows
from tests.llm.corpus import collect_sorted
from tests.llm.test_quality_rules import BASE_COUNTS, reference_counts
from tests.llm.test_sharding import assert_balanced_and_contiguous
from tests.llm.test_suffix_tree import ReferenceSuffixTree
from tripflow.llm import queries, queries_sql
from tripflow.llm.__main__ import main
from tripflow.llm.suffix_tree import SuffixTreeConfig


@pytest.fixture(scope="module")
def docs(generated) -> list[dict]:
    return sorted(
        read_input_rows(generated, "documents"), key=lambda row: row["doc_id"]
    )


@pytest.fixture(scope="module")
def quality(generated) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"] for row in read_input_rows(generated, "labels")
    }


def get_fold(doc: dict, n_folds: int) -> int:
    return zlib.crc32(str(doc["doc_id"]).encode()) % n_folds


def share(outcomes: list[bool]) -> float:
    return sum(outcomes) / len(outcomes)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", ["decontamination", "url_filter", "near_dedup"])
def test_query_matches_reference_sql(spark, generated, name):
    actual = getattr(queries, name)(spark, generated).toArrow()
    assert_matches_sql(actual, getattr(queries_sql, name.upper()), generated)


def test_language_id_held_out_accuracy(spark, generated, docs):
    pairs = list(
        zip(collect_sorted(queries.language_id(spark, generated)), docs, strict=True)
    )
    assert all(row["held_out"] == (get_fold(doc, 4) == 2) for row, doc in pairs)
    assert (
        share(
            [row["lang_pred"] == doc["lang"] for row, doc in pairs if row["held_out"]]
        )
        > 0.98
    )


def test_quality_classifier_held_out_accuracy(spark, generated, quality):
    rows = collect_sorted(queries.quality_classifier(spark, generated))
    assert all(row["held_out"] == (get_fold(row, 5) == 0) for row in rows)
    eval_rows = [row for row in rows if row["held_out"] and row["doc_id"] in quality]
    assert (
        share([row["predicted"] == quality[row["doc_id"]] for row in eval_rows]) > 0.95
    )


def test_quality_rules_match_reference_counts_and_labels(
    spark, generated, docs, quality
):
    rows = collect_sorted(queries.quality_rules(spark, generated))
    counts = [tuple(row[name] for name in BASE_COUNTS) for row in rows]
    assert counts == [reference_counts(doc["text"]) for doc in docs]
    eval_rows = [
        row for row in rows if not row["base_failed"] and row["doc_id"] in quality
    ]
    assert share([row["kept"] == quality[row["doc_id"]] for row in eval_rows]) > 0.98


def test_round_trip_digests_match_sentencepiece(spark, generated, docs, library):
    expected = [
        (
            doc["doc_id"],
            len(ids),
            digest(",".join(map(str, ids))),
            digest(library.decode(ids)),
        )
        for doc, ids in zip(docs, library.encode([doc["text"] or "" for doc in docs]))
    ]
    assert_rows(queries.piece_round_trip(spark, generated), expected)


def test_sharding_preserves_all_documents(spark, generated, docs):
    rows = collect_sorted(queries.sharding(spark, generated))
    assert_balanced_and_contiguous(rows, queries.SHARDS)
    texts = [(doc["text"] or "").encode() for doc in docs]
    expected = [(len(text) + 16, zlib.crc32(text)) for text in texts]
    assert [(row["size"], row["text_crc32"]) for row in rows] == expected


def test_suffix_tree_outperforms_unigram_baseline_on_held_out_texts(
    spark, generated, docs
):
    scored_df = queries.lm_scoring(spark, generated)
    reference = ReferenceSuffixTree(
        [doc["text"] for doc in docs if get_fold(doc, 7) != 2],
        SuffixTreeConfig(max_depth=0),
    )
    columns = (
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
    )
    expected = [
        (
            doc["doc_id"],
            get_fold(doc, 7) == 2,
            reference.total,
            *reference.base_row(doc["text"]),
        )
        for doc in docs
    ]
    assert_rows(scored_df.select(*columns), expected)
    held_out_rows = collect_sorted(scored_df.filter("held_out"))
    assert share([row["score"] > row["base_score"] for row in held_out_rows]) > 0.8


def test_html_extraction_returns_article_text(spark, generated):
    expected = []
    for page in read_input_rows(generated, "pages"):
        article_html = (
            (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.html_extraction(spark, generated), expected)


def test_cli_runs_query_and_saves_output(spark, generated, tmp_path):
    main(["url_filter", "--data-dir", generated, "--save", f"{tmp_path}/verdicts"])
    saved = spark.read.parquet(f"{tmp_path}/verdicts").toArrow()
    assert_matches_sql(saved, queries_sql.URL_FILTER, generated)
