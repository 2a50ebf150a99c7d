"""Language identification with a string kernel.

The kernel counts the distinct character n-grams, up to a maximum length, that two texts share. It
is normalized so that a text's similarity to itself is 1. Kernel ridge regression fits a one-vs-rest
decision function per language within the span of a few landmark texts (the Nystroem method of
Williams and Seeger, 2001).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import matrix_to_list_array, with_text_columns
from tripflow.llm.sampling import balanced_sample, collect_examples
from tripflow.workspace import cached

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NgramFeaturizer:
    """Extracts kernel features: 64-bit hashes of n-grams of 1 to ``longest`` characters."""

    longest: int = 5

    def features(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct n-gram hashes of each text."""
        for text in pc.utf8_lower(texts).to_pylist():
            code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
            hashes = [np.full(len(code_points) + 1, _GOLDEN_RATIO_64)]
            for offset in range(self.longest):
                hashes.append(
                    (hashes[-1][:-1] ^ code_points[offset:]) * _GOLDEN_RATIO_64
                )
            sorted_hashes = np.sort(np.concatenate(hashes[1:]))
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]


def _select_feature_rows(
    features: np.ndarray, ngrams: pd.Index, matrix: np.ndarray
) -> np.ndarray:
    """Select the ``matrix`` rows for ``features``, skipping any not in its ``ngrams`` index."""
    indices = ngrams.get_indexer(features)
    return matrix.take(indices[indices >= 0], axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` has one row per entry in ``ngrams`` and one column per language. It is the product
    of the landmark features and their coefficients, precomputed so that scoring does not have to
    compare a text with each landmark.
    """

    spectrum: NgramFeaturizer
    languages: tuple[str, ...]
    ngrams: pd.Index
    weights: np.ndarray

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Compute the decision score of each language for each text."""
        scores = np.zeros((len(texts), len(self.languages)))
        for row, features in zip(scores, self.spectrum.features(texts)):
            weights = _select_feature_rows(features, self.ngrams, self.weights)
            row[:] = np.full(len(weights), len(features) ** -0.5, np.float32) @ weights
        return scores

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each text's top-scoring language and its share of the total positive score."""
        if not self.languages:
            return {
                "lang_pred": np.full(len(texts), UNDETERMINED),
                "score": np.zeros(len(texts)),
            }
        scores = self.outputs(texts)
        clipped = np.maximum(scores, 1e-9)
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages)[scores.argmax(axis=1)]
        return {
            "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
            "score": np.where(
                has_letter, clipped.max(axis=1) / clipped.sum(axis=1), 0
            ).round(4),
        }


def _collect_landmark_features(
    sample: DataFrame, spectrum: NgramFeaturizer, num_landmarks: int
) -> list[np.ndarray]:
    """Collect the features of the first texts by ``draw``. The texts stay on the executors."""

    def serialize_features(texts: pa.Array) -> dict[str, list[bytes]]:
        return {"features": [hashes.tobytes() for hashes in spectrum.features(texts)]}

    max_draw = (
        sample.select("draw")
        .orderBy("draw")
        .limit(num_landmarks)
        .agg(F.max("draw"))
        .first()[0]
    )
    features_df = with_text_columns(
        sample.where(F.col("draw") <= max_draw), serialize_features, "features binary"
    )
    buffers = collect_examples(features_df, "features")["features"].to_pylist()
    return [np.frombuffer(buffer, np.uint64) for buffer in buffers]


class _LandmarkIndex:
    """An inverted index from each n-gram to a bitmap of the landmark texts that contain it.

    N-grams that appear in no landmark do not contribute to the kernel.
    """

    def __init__(self, spectrum: NgramFeaturizer, features: Sequence[np.ndarray]):
        self.spectrum = spectrum
        self.ngrams = pd.Index(pd.unique(np.concatenate(features)))
        self.scales = np.array([len(hashes) ** -0.5 for hashes in features])
        self.bits = np.zeros((len(self.ngrams), -(-len(features) // 8)), np.uint8)
        for index, hashes in enumerate(features):
            self.bits[self.ngrams.get_indexer(hashes), index // 8] |= 0x80 >> index % 8

    def kernels(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute the kernel between each text and each landmark."""
        kernel_matrix = np.zeros((len(texts), len(self.scales)), np.float32)
        for row, features in zip(kernel_matrix, self.spectrum.features(texts)):
            bits = _select_feature_rows(features, self.ngrams, self.bits)
            shared_counts = np.unpackbits(bits, axis=1, count=len(row)).sum(
                axis=0, dtype=np.int32
            )
            row[:] = shared_counts * self.scales * len(features) ** -0.5
        return {"kernels": matrix_to_list_array(kernel_matrix)}


def _ridge_coefficients(
    kernel_matrix: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve for the landmark coefficients. Landmark rows must come first in ``kernel_matrix``."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel_matrix[: kernel_matrix.shape[1]].astype(float)
    )
    above_tolerance = eigenvalues > 1e-4
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    projected = kernel_matrix @ whitening
    gram = projected.T @ projected + ridge * np.eye(projected.shape[1])
    return whitening @ np.linalg.solve(gram, projected.T @ targets)


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 8_000,
    landmarks: int = 256,
    ridge: float = 0.1,
    spectrum: NgramFeaturizer = NgramFeaturizer(),
) -> LanguageModel:
    """Fit a ``lang`` classifier on the full ``text`` of at most ``max_examples`` documents.

    Documents with a null id, a null language or no letters are ignored, and duplicate rows count
    once. If no documents remain, the returned model has no languages.
    """
    sample = balanced_sample(docs, docs, "lang", max_examples).where(
        F.col("text").rlike(_LETTER)
    )
    with cached(sample):
        features = _collect_landmark_features(sample, spectrum, landmarks)
        if not features:
            return LanguageModel(
                spectrum, (), pd.Index([]), np.zeros((0, 0), np.float32)
            )
        landmark_index = _LandmarkIndex(spectrum, features)
        kernels_df = with_text_columns(
            sample, landmark_index.kernels, "kernels array<float>"
        )
        examples = collect_examples(kernels_df, "kernels")

    languages, class_indices = np.unique(examples["label"], return_inverse=True)
    kernel_matrix = (
        pc.list_flatten(examples["kernels"]).to_numpy().reshape(-1, len(features))
    )
    coefficients = _ridge_coefficients(
        kernel_matrix, np.eye(len(languages))[class_indices], ridge
    )
    weights = np.zeros((len(landmark_index.ngrams), len(languages)), np.float32)
    for hashes, scale, coefficient in zip(
        features, landmark_index.scales, coefficients
    ):
        weights[landmark_index.ngrams.get_indexer(hashes)] += scale * coefficient
    return LanguageModel(spectrum, tuple(languages), landmark_index.ngrams, weights)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), based only on the full ``text``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken alphabetically. All rows are preserved, including duplicates, and no
    shuffle is needed.
    """
    return with_text_columns(docs, model.predict, "lang_pred string, score double")
