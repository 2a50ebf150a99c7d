"""Score document quality with a byte-level convolutional network."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripflow.llm.batches import with_text_columns
from tripflow.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    split_into_chunks,
    mark_repeats,
    train_network,
)
from tripflow.llm.sampling import balanced_sample, collect_examples


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    steps: int = 400,
    seed: int = 0,
) -> ByteNetwork:
    """Train a classifier for ``labels.quality`` (0 or 1) on at most ``max_examples`` documents.

    Like scoring, training uses every chunk of a document, so the sampled texts must fit in driver
    memory. Null labels are skipped and rows are deduplicated. If there are no labels, the network
    scores every text 0.5.
    """

    def serialize_chunks(texts: pa.Array) -> dict[str, list[bytes]]:
        chunks, counts = split_into_chunks(texts)
        chunks_by_doc = np.split(mark_repeats(chunks), np.cumsum(counts)[:-1])
        return {"chunks": [doc_chunks.tobytes() for doc_chunks in chunks_by_doc]}

    sample = balanced_sample(docs, labels, "quality", max_examples)
    examples = collect_examples(
        with_text_columns(sample, serialize_chunks, "chunks binary"), "chunks"
    )
    chunks = [
        np.frombuffer(doc_bytes, np.uint8).reshape(-1, CHUNK_BYTES)
        for doc_bytes in examples["chunks"].to_pylist()
    ]
    targets = (examples["label"].to_numpy() != 0).astype(float)
    return train_network(chunks, targets, examples["weight"].to_numpy(), steps, seed)


def with_quality_score(
    docs: DataFrame, network: ByteNetwork, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if ``score >= threshold``).

    The full ``text`` is the only input, and null is scored as an empty string. All rows are
    preserved, including duplicates, and no shuffle is required.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        chunks, counts = split_into_chunks(texts)
        scores = network.probabilities(mark_repeats(chunks), counts)
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return with_text_columns(docs, score_batch, "score double, predicted int")
