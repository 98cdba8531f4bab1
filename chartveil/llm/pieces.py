"""Encode and decode text with a SentencePiece BPE model.

Each distinct pre-token in an Arrow batch is encoded once, by merging adjacent pairs in score
order. Every result is validated against the sentencepiece library before the batch is emitted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.llm.batches import (
    BATCH_BYTES,
    TextFunction,
    map_characters,
    map_texts,
    slice_by_size,
)
from chartveil.llm.pair_agenda import NO_PIECE, BatchPairMerger, merge_pairs
from chartveil.llm.vocabulary import SPACE, TOKENIZER_BATCH_BYTES, Vocabulary

# Pre-tokens up to this many characters use the vectorized merger; longer ones merge individually.
MAX_SHORT_PRE_TOKEN_LENGTH = 32

_IDS = pa.list_(pa.int32())
# Appending this protobuf message to a model disables its character map, dummy prefix and trimming.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_STRAY_BYTE = re.compile("[\udc80-\udcff]")


class Encoder:
    """Encodes batches of texts as piece ids, raising on any mismatch with the library.

    Every merged pre-token is validated, along with the first full text of each batch. With
    ``check_all``, every text is validated, which takes several times as long as encoding.
    """

    def __init__(self, model: bytes, check_all: bool = False) -> None:
        self.vocabulary = Vocabulary(model)
        self._merger = sentencepiece.SentencePieceProcessor(
            model_proto=model + _NO_NORMALIZATION
        )
        self._checked_texts = slice(None if check_all else 1)
        self._side_by_side = BatchPairMerger(
            self.vocabulary.ids, self.vocabulary.scores
        )

    def __call__(self, texts: list[str]) -> pa.Array:
        distinct, indices, offsets = self.vocabulary.pre_tokens(texts)
        merged = self._merge(distinct)
        _check_matches_library(
            merged, pa.array(self._merger.encode(distinct, num_threads=1), _IDS)
        )
        ordered = merged.take(indices)
        encoded = pa.ListArray.from_arrays(
            ordered.offsets.take(offsets), ordered.values
        )
        _check_matches_library(
            encoded[self._checked_texts].to_pylist(),
            self.vocabulary.library.encode(texts[self._checked_texts], num_threads=1),
        )
        return encoded

    def _merge(self, pre_tokens: list[str]) -> pa.ListArray:
        ids = self.vocabulary.ids
        scores = self.vocabulary.scores
        char_ids = map_characters(
            "".join(pre_tokens), lambda char: ids.get(char, NO_PIECE) + 1
        )
        char_ids = char_ids.astype(np.int32) - 1
        lengths = np.fromiter(map(len, pre_tokens), int)
        starts = np.cumsum(lengths) - lengths
        is_known = np.minimum.reduceat(char_ids, starts) != NO_PIECE
        is_batchable = is_known & (lengths <= MAX_SHORT_PRE_TOKEN_LENGTH)
        batched = np.flatnonzero(is_batchable)
        fallback = np.flatnonzero(~is_batchable)

        fallback_ids = (
            self._with_fallback(merge_pairs(pre_tokens[i], scores)) for i in fallback
        )
        positions = [fallback]
        results = [pa.array(map(list, fallback_ids), _IDS)]
        for rows, pieces in self._side_by_side.merge(
            char_ids, starts[batched], lengths[batched]
        ):
            positions.append(batched[rows])
            offsets = np.arange(0, pieces.size + 1, pieces.shape[1])
            results.append(pa.ListArray.from_arrays(offsets, pieces.ravel()))
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(positions)))

    def _with_fallback(self, pieces: list[str]) -> Iterator[int]:
        """Yield piece ids. A run of unknowns uses byte fallback if available, else one unk id."""
        vocabulary = self.vocabulary
        for are_known, run in groupby(pieces, vocabulary.ids.__contains__):
            if are_known:
                yield from map(vocabulary.ids.get, run)
            elif vocabulary.byte_ids:
                yield from map(vocabulary.byte_ids.get, "".join(run).encode())
            else:
                yield vocabulary.library.unk_id()


class Decoder:
    """Decodes batches of piece ids, validating the first text of each against the library."""

    def __init__(self, model: bytes) -> None:
        self._vocabulary = vocabulary = Vocabulary(model)
        unk_id = vocabulary.library.unk_id()
        surfaces = {
            n: piece.replace(SPACE, " ").encode() for piece, n in vocabulary.ids.items()
        }
        # A control id breaks a byte sequence, so byte 255 is reserved as its sentinel. A literal
        # 255 maps to 254, which is equally invalid in UTF-8.
        surfaces |= {
            n: bytes([min(byte, 254)]) for byte, n in vocabulary.byte_ids.items()
        }
        surfaces |= dict.fromkeys(vocabulary.control_ids, b"\xff")
        surfaces[unk_id] = vocabulary.library.decode([unk_id]).encode()
        # Null ids map to an extra, empty entry at the end.
        self._surfaces = pa.array(
            [surfaces.get(n, b"") for n in range(len(vocabulary.pieces) + 1)]
        )
        self._adds_space = vocabulary.library.normalize("a") != "a"

    def __call__(self, encoded: pa.ListArray) -> list[str]:
        ids = encoded.flatten().fill_null(len(self._vocabulary.pieces))
        row_offsets = np.cumsum([0, *encoded.value_lengths().to_numpy()])
        _, starts, data = self._surfaces.take(ids).buffers()
        starts, ids = np.frombuffer(starts, np.int32), ids.to_numpy()
        texts = [
            _decode_utf8(data[starts[first] : starts[stop]])[
                self._added_spaces(ids[first:stop]) :
            ]
            for first, stop in pairwise(row_offsets)
        ]
        first_ids = encoded[0].values.drop_null().to_pylist()
        _check_matches_library(texts[0], self._vocabulary.library.decode(first_ids))
        return texts

    def _added_spaces(self, ids: np.ndarray) -> int:
        pieces = self._vocabulary.pieces
        content_ids = (
            n for n in ids if n < len(pieces) and n not in self._vocabulary.control_ids
        )
        first_piece = next((pieces[n] for n in content_ids), "")
        return int(self._adds_space and first_piece.startswith(SPACE))


def _decode_utf8(data: pa.Buffer) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        without_controls = str(data, "utf-8", "surrogateescape").replace("\udcff", "")
        return _STRAY_BYTE.sub("\ufffd", without_controls)


def _check_matches_library(actual: object, expected: object) -> None:
    if actual != expected:
        raise ValueError(
            "The result differs from the sentencepiece library's. The model must be of the merge "
            "type, without user-defined pieces."
        )


def encode_pieces(
    documents: DataFrame, model: bytes, text: str = "text", check_all: bool = False
) -> DataFrame:
    """Add an ``ids`` column with the piece ids of each full text, without BOS or EOS ids.

    Null or empty text yields an empty array. Duplicate rows are preserved, and an existing ``ids``
    column is overwritten. Does not shuffle.
    """
    ids = map_texts(
        text, lambda: Encoder(model, check_all), "array<int>", TOKENIZER_BATCH_BYTES
    )
    return documents.withColumn("ids", ids)


def round_trip_pieces(
    documents: DataFrame, model: bytes, text: str = "text"
) -> DataFrame:
    """Fuse ``encode_pieces`` and ``decode_pieces`` to use one Python worker per task, not two."""

    def make_round_trip() -> TextFunction:
        encoder, decoder = Encoder(model), Decoder(model)

        def round_trip(texts: list[str]) -> pa.Array:
            ids = encoder(texts)
            return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

        return round_trip

    result = map_texts(
        text,
        make_round_trip,
        "struct<ids: array<int>, decoded: string>",
        TOKENIZER_BATCH_BYTES,
    )
    return documents.withColumns({name: result[name] for name in ("ids", "decoded")})


def decode_pieces(encoded: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """Decode piece ids into a ``decoded`` column, overwriting it if it exists.

    A null array is treated as empty. Null ids and control ids produce no text, and each invalid
    UTF-8 byte decodes to U+FFFD. An out-of-vocabulary id raises an error.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for batch in batches:
            for rows in slice_by_size(batch.value_lengths().to_numpy(), BATCH_BYTES):
                yield pa.array(decoder(batch[rows]), pa.string())

    id_array = F.coalesce(F.col(ids), F.array()).cast("array<int>")
    return encoded.withColumn("decoded", F.arrow_udf(decode, "string")(id_array))
