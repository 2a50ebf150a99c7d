"""Test encoding and decoding against SentencePiece and a reference BPE implementation."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    prose,
    table,
    with_extra_columns,
)
from tripflow.llm.pieces import PieceModel, with_decoded_text, with_piece_ids
from tripflow.llm.prefix_table import PrefixEncoder

HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
EDGE_CASE_FRAGMENTS = [" ", "   ", "▁", "\n", "\r", "the", "ing", "=", "-", "0"]
EDGE_CASE_FRAGMENTS += ["<s>", "<0x41>", "é", "\U00010348"]
TEXT_STRATEGY = st.text() | st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40
).map("".join)


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel.load(model_file)


@pytest.fixture(scope="module")
def encode(model):
    return model.encoder()


@HYPOTHESIS_SETTINGS
@given(
    merges=st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(-3, 0)),
    text=st.text("ab", max_size=30),
)
def test_prefix_encoder_matches_reference_bpe_including_tied_scores(merges, text):
    scores = {"a": 0, "b": 0} | merges
    parts = list(text)
    while candidates := [
        n for n in range(len(parts) - 1) if parts[n] + parts[n + 1] in scores
    ]:
        best = max(candidates, key=lambda n: scores[parts[n] + parts[n + 1]])
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    encoder = PrefixEncoder(dict(enumerate(scores.items())), byte_ids=[])
    assert [list(scores)[piece_id] for piece_id in encoder.encode(text)] == parts


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_encode_and_decode_match_sentencepiece(library, model, encode, texts):
    ids = encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [
        library.decode(piece_ids) for piece_ids in ids.to_pylist()
    ]


def test_encode_matches_sentencepiece_for_all_pieces_and_repeated_spaces(
    library, encode
):
    texts = [
        library.id_to_piece(piece_id) for piece_id in range(library.get_piece_size())
    ]
    texts += [
        f"{boundary}{' ' * length}{boundary}"
        for length in range(70)
        for boundary in ("", "a", "\n")
    ]
    assert encode(pa.array(texts)).to_pylist() == library.encode(texts)


@HYPOTHESIS_SETTINGS
@given(
    ids=st.lists(
        st.integers(0, 300) | st.sampled_from([1, 2, 3 + 0xC3, 3 + 0xA9]), max_size=8
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(library, model, ids):
    assert model.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids)
    ]


def test_round_trips_edge_case_and_long_texts(spark, library, model):
    docs = documents(spark, [*EDGE_CASE_TEXTS, prose(0, 200_000), " " * 20_000])
    docs = with_extra_columns(docs.union(docs), "ids", "decoded")
    rows = collect_sorted(with_decoded_text(with_piece_ids(docs, model), model))
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) + 4
    for row in rows:
        assert row["ids"] == library.encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "") and row["a.b"] == "stray"


def test_handles_null_ids_and_empty_input(spark, model):
    ids_df = table(
        spark, "doc_id long, ids array<int>", [(0, None), (1, [None, 264]), (2, [])]
    )
    assert [
        row["decoded"] for row in collect_sorted(with_decoded_text(ids_df, model))
    ] == ["", "a", ""]
    assert collect_sorted(with_piece_ids(documents(spark, []), model)) == []
