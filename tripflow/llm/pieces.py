"""Tokenize and detokenize text with a SentencePiece byte-pair encoding (BPE) model.

The ``sentencepiece`` package is only used to load the model. Executors use ``PrefixEncoder``.
"""

import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.columns import pushdown_barrier
from tripflow.llm.batches import (
    to_list_array,
    limit_arrow_batch_size,
    sanitize_text,
    utf8_bytes,
)
from tripflow.llm.prefix_table import PrefixEncoder

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
WORD_CACHE_BYTES = 80 * 2**20
_BYTES_PER_ENTRY = 120
_CONTINUATION_BYTES = slice(0x80, 0xC0)
# Maps the surrogates that ``surrogateescape`` produces for invalid bytes to U+FFFD.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")
# Detects unsupported model types and normalization rules, which encode this text differently.
_PROBE_TEXT = (
    " Unbelievable  ﬁndings:\tcafé Ａ 12345 internationalization\n\U00010348 "
)


@dataclass(frozen=True, repr=False)
class PieceModel:
    """A SentencePiece vocabulary: normal pieces, byte fallback ids and each id's decoded bytes.

    Space markers are stored as plain spaces. ``openings`` holds each id's decoded bytes at the
    start of a text, without the dummy prefix space added during encoding.
    """

    pieces: dict[int, tuple[str, float]]
    byte_ids: list[int]
    surfaces: pa.Array
    openings: pa.Array

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

        The model must use BPE with byte fallback and no text normalization.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = {}
        byte_ids = {}
        surfaces = []
        initial_surfaces = []
        for piece_id in range(processor.get_piece_size()):
            text = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surface = initial_surface = bytes.fromhex(text[3:-1])
                byte_ids[surface] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surface = initial_surface = processor.decode([piece_id]).encode()
            else:
                text = text.replace(SPACE_MARK, " ")
                pieces[piece_id] = text, processor.get_score(piece_id)
                surface = text.encode()
                initial_surface = text.removeprefix(" ").encode()
            surfaces.append(surface)
            initial_surfaces.append(initial_surface)
        sorted_byte_ids = [piece_id for _, piece_id in sorted(byte_ids.items())]
        model = cls(
            pieces, sorted_byte_ids, pa.array(surfaces), pa.array(initial_surfaces)
        )
        expected = [processor.encode(_PROBE_TEXT)]
        if (
            len(byte_ids) != 256
            or model.encoder()(pa.array([_PROBE_TEXT])).to_pylist() != expected
        ):
            raise ValueError(
                f"{path} is no byte-pair model of unchanged text with byte fallback"
            )
        return model

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes texts to lists of token ids, caching results per word."""
        word_cache = _WordCache(PrefixEncoder(self.pieces, self.byte_ids))
        separable = _separable_pairs(text for text, _ in self.pieces.values())

        def encode(texts: pa.Array) -> pa.Array:
            words, text_offsets = _pretokenize(texts, separable)
            words = words.dictionary_encode()
            distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
            packed_ids = pa.array(
                [word_cache[word] for word in distinct_words], pa.large_binary()
            )
            data, offsets = utf8_bytes(packed_ids.take(words.indices))
            ids = data.view(np.int32)
            return to_list_array(ids, np.diff(offsets[text_offsets]) // ids.itemsize)

        return encode

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids, skipping null ids. A null list yields an empty string."""
        is_valid = id_lists.flatten().is_valid()
        ids = id_lists.flatten().filter(is_valid)
        has_text = pc.binary_length(self.surfaces).take(ids).to_numpy() > 0
        row_indices = (
            pc.list_parent_indices(id_lists).filter(is_valid).to_numpy()[has_text]
        )
        is_first = np.diff(row_indices, prepend=-1) > 0
        all_surfaces = pa.concat_arrays([self.surfaces, self.openings])
        data, offsets = utf8_bytes(
            all_surfaces.take(ids.to_numpy()[has_text] + is_first * len(self.surfaces))
        )
        # Split at control ids so that bytes on either side never combine into one character.
        starts = np.flatnonzero(
            is_first | (np.diff(np.flatnonzero(has_text), prepend=0) > 1)
        )
        segments = [
            _decode_utf8(segment.tobytes())
            for segment in np.split(data, offsets[starts])[1:]
        ]
        counts = np.bincount(row_indices[starts], minlength=len(id_lists))
        return pc.binary_join(
            to_list_array(pa.array(segments, pa.string()), counts), ""
        )


class _WordCache(dict):
    """Cache of packed token ids per word, populated on a miss and cleared when full."""

    def __init__(self, encoder: PrefixEncoder):
        self._encoder, self._bytes = encoder, 0

    def __missing__(self, word: str) -> bytes:
        if self._bytes > WORD_CACHE_BYTES:
            self.clear()
            self._bytes = 0
        packed_ids = self[word] = array("i", self._encoder.encode(word)).tobytes()
        self._bytes += _BYTES_PER_ENTRY + 2 * len(word) + len(packed_ids)
        return packed_ids


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.intp) << 8 | data[1:]


def _separable_pairs(pieces: Iterable[str]) -> np.ndarray:
    """Return a mask of the byte pairs that never occur within a UTF-8 character or a piece."""
    separable = np.ones((256, 256), bool)
    separable[:, _CONTINUATION_BYTES] = False
    separable.flat[
        _byte_pairs(np.frombuffer(b"\xff".join(map(str.encode, pieces)), "u1"))
    ] = False
    return separable.ravel()


def _pretokenize(texts: pa.Array, separable: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries no piece can span, returning the words and per-text word offsets.

    A space is prepended to every non-empty text.
    """
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
    )
    data, offsets = utf8_bytes(pc.replace_substring(prefixed, SPACE_MARK, " "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = separable[_byte_pairs(data)]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def with_piece_ids(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``, without BOS or EOS tokens.

    Null or empty text yields an empty array. Runtime is linear in text length, even for a single
    very long word. All rows are preserved, including duplicates, and no shuffle is required.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.encoder(), batches)

    return docs.withColumn("ids", pushdown_barrier(encode(sanitize_text("text"))))


def with_decoded_text(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``decoded`` column with the text for ``ids``, or an empty string if ``ids`` is null.

    Control ids produce no output, and each invalid UTF-8 byte decodes to U+FFFD. An
    out-of-vocabulary id raises an error.
    """
    limit_arrow_batch_size(df.sparkSession)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return model.decode(id_lists)

    return df.withColumn("decoded", decode("ids"))
