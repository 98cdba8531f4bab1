"""SentencePiece vocabulary loading, and pre-tokenization at boundaries that no piece spans."""

from __future__ import annotations

import os
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import SparkSession

from chartveil.errors import ConfigurationError
from chartveil.sources.locations import PathLike

SPACE = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 32 * 2**20
# Larger batches benefit more from pre-token deduplication.
TOKENIZER_BATCH_BYTES = 8 * 2**20

# Byte classes: one per ASCII byte, one for the space marker, and one for all other characters.
OTHER_KIND, SPACE_KIND, N_KINDS = 128, 129, 130


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens for a batch of texts.

    Text ``n`` consists of ``distinct[uses[offsets[n] : offsets[n + 1]]]``.
    """

    distinct: list[str]
    uses: np.ndarray
    offsets: np.ndarray


def read_model(spark: SparkSession, path: PathLike | None = None) -> bytes:
    """Read a model from any Spark-readable path, or from ``$TOKENIZER_DIR`` by default.

    The model is serialized with the tasks, so executors do not need access to the file.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError(
                "Name a SentencePiece model, or set TOKENIZER_DIR."
            )
        with open(
            os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
        ) as file:
            model = file.read(MAX_MODEL_BYTES + 1)
    else:
        model = bytes(
            spark.read.format("binaryFile").load(os.fspath(path)).first().content
        )
    if len(model) > MAX_MODEL_BYTES:
        raise ConfigurationError(f"A model may have {MAX_MODEL_BYTES} bytes at most.")
    return model


class Vocabulary:
    """A model's regular pieces with their ``ids`` and ``scores``, plus any byte fallback pieces."""

    def __init__(self, model: bytes) -> None:
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        all_ids = list(range(sp.get_piece_size()))
        self.pieces = sp.id_to_piece(all_ids)
        self.byte_ids = {
            int(self.pieces[n][3:5], 16): n for n in filter(sp.is_byte, all_ids)
        }
        self.control_ids = set(filter(sp.is_control, all_ids))
        special_ids = {sp.unk_id(), *self.byte_ids.values(), *self.control_ids}
        self.ids = {
            piece: n for n, piece in enumerate(self.pieces) if n not in special_ids
        }
        self.scores = dict(
            zip(self.ids, sp.get_score(list(self.ids.values())), strict=True)
        )
        byte_classes, offsets, _ = _classify_bytes(self.ids)
        interior = np.setdiff1d(np.arange(len(byte_classes)), offsets)
        self._may_cut = np.ones((N_KINDS, N_KINDS), bool)
        self._may_cut[byte_classes[interior - 1], byte_classes[interior]] = False
        self._may_cut[OTHER_KIND, OTHER_KIND] = self._may_cut[
            SPACE_KIND, SPACE_KIND
        ] = False

    def pre_tokens(self, texts: Iterable[str]) -> PreTokens:
        """Apply the model's normalization and split texts into independently encodable pre-tokens.

        Text is split between any two bytes whose classes are never adjacent within a piece. In
        typical models, that is before spaces, around digits, and between words and punctuation.
        """
        byte_classes, offsets, data = _classify_bytes(
            map(self.library.normalize, texts)
        )
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = self._may_cut[byte_classes[:-1], byte_classes[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        tokens = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        return PreTokens(
            tokens.dictionary.to_numpy(zero_copy_only=False).tolist(),
            tokens.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )


def _classify_bytes(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Concatenate texts as UTF-8 and return the byte classes, text offsets and raw bytes."""
    encoded = [text.encode() for text in texts]
    data = b"".join(encoded)
    space_marker = SPACE.encode()
    # Byte 255 never occurs in UTF-8, so it is a safe sentinel for the space marker's bytes.
    class_table = bytes([*range(128), *[OTHER_KIND] * 127, SPACE_KIND])
    byte_classes = data.replace(space_marker, b"\xff" * len(space_marker)).translate(
        class_table
    )
    return (
        np.frombuffer(byte_classes, np.uint8),
        np.cumsum([0, *map(len, encoded)]),
        data,
    )
