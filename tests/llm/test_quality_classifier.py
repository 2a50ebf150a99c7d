"""Test the byte network's chunking, gradients and accuracy on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    make_labelled_docs,
    prose,
    spoiled,
    with_extra_columns,
)
from tripflow.llm.byte_network import (
    CHUNK_BYTES,
    ECHO,
    ECHO_BYTES,
    ECHO_REACH,
    FILTER_BYTES,
    ByteNetwork,
    split_into_chunks,
    mark_repeats,
)
from tripflow.llm.quality_classifier import fit_quality_network, with_quality_score


@pytest.fixture(scope="module")
def network(spark):
    return fit_quality_network(*make_labelled_docs(spark), steps=100)


def runs(data: bytes) -> set[bytes]:
    return {
        data[start : start + FILTER_BYTES]
        for start in range(len(data) - FILTER_BYTES + 1)
    }


def test_chunks_contain_exactly_the_byte_ngrams_of_source_text():
    lengths = (
        0,
        3,
        CHUNK_BYTES - 1,
        CHUNK_BYTES,
        CHUNK_BYTES + 1,
        2 * CHUNK_BYTES,
        5_000,
    )
    texts = [
        np.random.default_rng(length).bytes(length).hex()[:length] for length in lengths
    ]
    chunks, counts = split_into_chunks(pa.array(texts))
    for text, text_chunks in zip(
        texts, np.split(chunks, np.cumsum(counts)[:-1]), strict=True
    ):
        ngrams = set().union(
            *(runs(chunk.tobytes().rstrip(b"\xff")) for chunk in text_chunks)
        )
        assert len(text_chunks) and ngrams == runs(text.encode())


def test_mark_repeats_matches_brute_force_search():
    chunks, _ = split_into_chunks(
        pa.array([prose(1), "one one two two été été", *EDGE_CASE_TEXTS[1:]])
    )
    for chunk, marked in zip(map(bytes, chunks), mark_repeats(chunks)):
        expected = bytearray(chunk)
        for end in range(ECHO_BYTES, len(chunk.rstrip(b"\xff")) + 1):
            start = end - ECHO_BYTES
            if chunk[start:end] in chunk[max(start - ECHO_REACH, 0) : end - 1]:
                expected[end - 1] = ECHO
        assert bytes(marked) == expected


def test_learns_to_classify_repeated_words_as_low_quality(spark):
    def duplicate_words(text: str) -> str:
        return " ".join(f"{word} {word}" for word in text.split())

    # Synthetic prose; every other document has each word duplicated.
    docs = documents(
        spark,
        [prose(n) if n % 2 else duplicate_words(prose(n, 40)) for n in range(160)],
    )
    labels = docs.filter("doc_id < 100").selectExpr("doc_id", "doc_id % 2 AS quality")
    trained_network = fit_quality_network(docs, labels, steps=100)
    held_out_rows = collect_sorted(
        with_quality_score(docs.filter("doc_id >= 100"), trained_network)
    )
    assert [row["predicted"] for row in held_out_rows] == [0, 1] * 30


def test_learns_to_detect_local_defects_in_long_texts(spark):
    # Synthetic prose; in every other document, only the prefix is deliberately corrupted.
    prefixes = [prose(n, 30) if n % 2 else spoiled(n + 1, 30) for n in range(160)]
    docs = documents(
        spark, [f"{text} {prose(n + 500, 800)}" for n, text in enumerate(prefixes)]
    )
    labels = docs.filter("doc_id < 100").selectExpr("doc_id", "doc_id % 2 AS quality")
    trained_network = fit_quality_network(docs, labels, steps=100)
    held_out_rows = collect_sorted(
        with_quality_score(docs.filter("doc_id >= 100"), trained_network)
    )
    assert [row["predicted"] for row in held_out_rows] == [0, 1] * 30


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_network = ByteNetwork.untrained(rng, 0.5)
    network = ByteNetwork(
        *(layer + rng.normal(0, 0.1, layer.shape) for layer in initial_network)
    )
    chunks, counts = split_into_chunks(pa.array([prose(1), spoiled(1), "tiny"]))
    labels = np.array([1.0, 0.0, 1.0])
    weights = np.array([1.0, 2.0, 0.5])

    def compute_loss(**overrides: np.ndarray) -> float:
        probabilities = network._replace(**overrides).probabilities(chunks, counts)
        return -np.mean(
            weights * np.log(np.where(labels, probabilities, 1 - probabilities))
        )

    gradients = network.gradients(chunks, counts, labels, weights)
    for name, layer, gradient in zip(network._fields, network, gradients):
        step = rng.normal(0, 1e-7, layer.shape)
        loss_delta = (
            compute_loss(**{name: layer + step}) - compute_loss(**{name: layer - step})
        ) / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3), name


def test_classifies_unseen_documents_using_full_text(spark, network):
    high_quality = [*map(prose, range(500, 520)), spoiled(1, 60) + prose(2, 200_000)]
    low_quality = [
        *map(spoiled, range(520, 540)),
        prose(2, 2_000) + spoiled(1, 200_000),
    ]
    rows = collect_sorted(
        with_quality_score(documents(spark, high_quality + low_quality), network)
    )
    assert [row["predicted"] for row in rows] == [1] * 21 + [0] * 21


def test_scores_edge_case_rows_and_preserves_columns(spark, network):
    docs = with_extra_columns(documents(spark, EDGE_CASE_TEXTS), "score", "predicted")
    scored_df = with_quality_score(docs.union(docs).coalesce(1), network)
    assert scored_df.columns == ["doc_id", "text", "a.b", "score", "predicted"]
    scores = [row["score"] for row in collect_sorted(scored_df)]
    assert scores[::2] == pytest.approx(scores[1::2]) and scores[0] == pytest.approx(
        scores[2]
    )
    assert len(scores) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores
    )


def test_score_is_one_half_without_labels_and_threshold_is_inclusive(spark):
    docs, labels = make_labelled_docs(spark, 3)
    untrained_network = fit_quality_network(docs, labels.limit(0))
    rows = collect_sorted(with_quality_score(docs, untrained_network, threshold=0.5))
    assert {(row["score"], row["predicted"]) for row in rows} == {(0.5, 1)}
    assert with_quality_score(docs.limit(0), untrained_network).count() == 0
