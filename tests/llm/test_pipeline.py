"""Test the pipeline end to end on a corpus with known documents for each stage to drop."""

import pytest

import corpus_pipeline
from tests.comparing import collect_dicts
from tests.llm.corpus import (
    documents,
    make_labelled_docs,
    prose,
    spoiled,
    table,
    with_extra_columns,
)
from tripflow.llm.pieces import PieceModel, with_decoded_text

pytestmark = pytest.mark.usefixtures("model_file")

BENCHMARK_TEXT = prose(900, 25)
INJECTED_DOCS = [
    (1_000, prose(1_000, 200)),
    (1_000, prose(1_000, 200)),
    (1_001, prose(1_000, 200)),
    (1_002, prose(1_000, 195)),
    (1_003, spoiled(1_003)),
    (1_004, prose(1_004, 40)),
    (1_005, f"{prose(1_005)} {BENCHMARK_TEXT} {prose(1_006)}"),
    (1_006, None),
    (1_007, ""),
    (1_008, prose(1_008, 100_000)),
    (None, prose(1_009)),
]
EXTRA_COLUMNS = ("score", "predicted", "kept", "rule", "n_words", "doc", "ids", "count")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir, (docs, labels) = tmp_path_factory.mktemp("corpus"), make_labelled_docs(
        spark
    )
    docs = with_extra_columns(
        docs.union(table(spark, "doc_id long, text string", INJECTED_DOCS)),
        *EXTRA_COLUMNS,
    )
    benchmark = table(spark, "item_id long, text string", [(1, BENCHMARK_TEXT)])
    for name, df in {
        "documents": docs,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        df.coalesce(2).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_docs_and_preserves_other_rows(
    spark, data_dir, tmp_path
):
    encoded_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    previous_rows, ids_by_stage = (
        collect_dicts(spark.read.parquet(f"{data_dir}/documents.parquet")),
        [],
    )
    for name, _ in corpus_pipeline.STAGES[:-1]:
        rows = collect_dicts(spark.read.parquet(f"{tmp_path}/{name}"))
        assert all(row in previous_rows for row in rows)
        previous_rows = rows
        ids_by_stage.append(sorted((row["doc_id"] for row in rows), key=str))

    clean_ids = [n for n in range(150) if n % 3] + [1_000, 1_008, None]
    assert 1_003 not in ids_by_stage[0] and 1_004 in ids_by_stage[0]
    assert ids_by_stage[1] == sorted([*clean_ids, 1_000, 1_001, 1_002, 1_005], key=str)
    assert ids_by_stage[2] == sorted([*clean_ids, 1_005], key=str)
    assert ids_by_stage[3] == sorted(clean_ids, key=str)
    decoded_rows = collect_dicts(with_decoded_text(encoded_df, PieceModel.load()))
    assert {(row["doc_id"], row["decoded"]) for row in decoded_rows} == {
        (row["doc_id"], row["text"]) for row in previous_rows
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, data_dir, name, stage):
    assert collect_dicts(stage(spark, documents(spark, []), data_dir)) == []
