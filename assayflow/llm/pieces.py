"""SentencePiece encoding and decoding, using Viterbi search over a unigram language model (Kudo, 2018)."""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from assayflow.functions.segments import offsets_of, ranges, run_offsets
from assayflow.llm.arrays import (
    to_arrow_binary,
    to_arrow_lists,
    factorize,
    from_arrow_binary,
)
from assayflow.llm.double_array import DoubleArrayTrie
from assayflow.llm.texts import (
    SPACE,
    map_chunks,
    broadcast_with_worker_cache,
    select_text_columns,
)

WHITESPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_SURFACE = " \N{DOUBLE QUESTION MARK} "
# Subtracted from the lowest piece score to score out-of-vocabulary characters.
UNKNOWN_PENALTY = 10.0
# This byte never occurs in UTF-8, so no piece can span it.
_SEPARATOR_BYTE = 0xFF


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with log scores. The whitespace marker is stored internally as a plain space.

    A literal marker in the input is therefore encoded with byte fallback and preserved on decoding.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.LargeBinaryArray
    unknown_id: int
    byte_ids: np.ndarray | None
    has_phrases: bool

    @classmethod
    def from_proto(cls, proto: bytes) -> "PieceModel":
        """Load pieces and scores from a serialized SentencePiece model, regardless of its training algorithm."""
        model = SentencePieceProcessor(model_proto=proto)
        surfaces = [b""] * len(model)
        pieces = {}
        byte_ids = {}
        for piece_id in range(len(model)):
            if model.is_byte(piece_id):
                surfaces[piece_id] = bytes(
                    [int(model.id_to_piece(piece_id).strip("<>"), 16)]
                )
                byte_ids[surfaces[piece_id]] = piece_id
            elif model.is_unknown(piece_id):
                surfaces[piece_id] = UNKNOWN_SURFACE.encode()
            elif not model.is_control(piece_id) and not model.is_unused(piece_id):
                surfaces[piece_id] = (
                    model.id_to_piece(piece_id).replace(WHITESPACE_MARKER, " ").encode()
                )
                pieces[surfaces[piece_id]] = piece_id
        scores = np.array([model.get_score(piece_id) for piece_id in range(len(model))])
        scores[model.unk_id()] = scores.min() - UNKNOWN_PENALTY
        return cls(
            DoubleArrayTrie.of(pieces),
            scores,
            pa.array(surfaces, pa.large_binary()),
            model.unk_id(),
            (
                np.array([piece_id for _, piece_id in sorted(byte_ids.items())])
                if len(byte_ids) == 256
                else None
            ),
            any(b" " in piece.lstrip(b" ") for piece in pieces),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids, prefixing non-empty texts with a marker. Each distinct word is segmented once."""
        data, offsets = from_arrow_binary(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], SPACE)
        offsets = offsets + offsets_of(is_nonempty)
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self.has_phrases:
            is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        codes, words = factorize(to_arrow_binary(data, boundaries))
        ids_per_word = self._segmented(words).take(codes)
        return to_arrow_lists(
            ids_per_word.values,
            ids_per_word.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def decode(self, ids: pa.ListArray) -> pa.LargeBinaryArray:
        """Decode token ids to bytes and strip the leading marker. Null and out-of-range ids map to the unknown piece."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.scores)), flat_ids, self.unknown_id
        )
        data, piece_offsets = from_arrow_binary(self.surfaces.take(valid_ids))
        texts = to_arrow_binary(
            data, piece_offsets[offsets_of(ids.value_lengths().fill_null(0).to_numpy())]
        )
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )

    def _lattice(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every matching piece, plus an unknown piece per out-of-vocabulary character."""
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        unknown_lengths = np.zeros(len(data), np.int8)
        unknown_lengths[char_starts] = np.diff(char_starts, append=len(data))
        edges = []
        for starts, length, ids in self.trie.matches(data, char_starts):
            unknown_lengths[starts[unknown_lengths[starts] == length]] = 0
            edges.append((starts, starts + length, ids))
        starts = np.flatnonzero(unknown_lengths)
        edges.append(
            (
                starts,
                starts + unknown_lengths[starts],
                np.full(len(starts), self.unknown_id),
            )
        )
        return tuple(map(np.concatenate, zip(*edges)))

    def _segmented(self, words: pa.Array) -> pa.ListArray:
        data, offsets = from_arrow_binary(words)
        data = np.insert(data, offsets[1:], _SEPARATOR_BYTE)
        starts, ends, ids = self._lattice(data)
        path = viterbi_path(starts, ends, self.scores[ids], len(data))
        path = path[data[starts[path]] != _SEPARATOR_BYTE]
        starts = starts[path]
        ends = ends[path]
        ids = ids[path]
        if self.byte_ids is not None:
            piece_counts = np.where(ids == self.unknown_id, ends - starts, 1)
            starts = ranges(starts, piece_counts)
            ids = np.repeat(ids, piece_counts)
            ids = np.where(ids == self.unknown_id, self.byte_ids[data[starts]], ids)
        return to_arrow_lists(
            ids.astype(np.int32),
            np.searchsorted(starts, offsets + np.arange(len(offsets))),
        )


def viterbi_path(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the ordered edge indices of the highest-scoring path from 0 to `size`. Ties prefer the longer last edge.

    Positions that no edge spans are cut points, which every path visits. The segments between them are independent,
    so each step of the search is vectorized across all segments.
    """
    crossing_counts = np.cumsum(
        np.bincount(starts + 1, minlength=size + 1)
        - np.bincount(ends, minlength=size + 1)
    )
    cut_points = np.flatnonzero(crossing_counts == 0)
    steps = starts - np.repeat(cut_points[:-1], np.diff(cut_points))[starts]
    edge_order = np.argsort(
        steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
    )

    best_scores = np.full(size + 1, -np.inf)
    backpointers = np.zeros(size + 1, np.intp)
    for step, edges in enumerate(
        np.split(edge_order, run_offsets(steps[edge_order])[1:-1])
    ):
        path_scores = scores[edges] + (best_scores[starts[edges]] if step else 0)
        is_better = path_scores > best_scores[ends[edges]]
        edges = edges[is_better]
        best_scores[ends[edges]], backpointers[ends[edges]] = (
            path_scores[is_better],
            edges,
        )

    visited = np.zeros(size + 1, bool)
    positions = cut_points[1:]
    while len(positions):
        visited[positions] = True
        positions = starts[backpointers[positions]]
        positions = positions[crossing_counts[positions] > 0]
    return backpointers[visited]


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `ids`, `n_tokens` and `is_lossless` (whether the text round-trips).

    `model_path` is read by the calling process. Texts are not normalised. Out-of-vocabulary characters use byte
    fallback, or the unknown piece if the model has no byte pieces. Null and empty texts produce no ids. Rows are
    encoded independently without a shuffle, so duplicate rows and null document ids are preserved.
    Texts are never truncated, other columns are ignored regardless of name, and empty input returns no rows.
    """
    get_model = broadcast_with_worker_cache(
        docs.sparkSession, Path(model_path).read_bytes(), PieceModel.from_proto
    )

    def encode(batch: pa.RecordBatch) -> dict:
        ids = get_model().encode(batch["text"])
        is_lossless = pc.equal(
            get_model().decode(ids), batch["text"].cast(pa.large_binary())
        )
        n_tokens = ids.value_lengths().cast(pa.int64())
        return {
            "doc_id": batch["doc_id"],
            "ids": ids,
            "n_tokens": n_tokens,
            "is_lossless": is_lossless,
        }

    schema = "doc_id long, ids array<int>, n_tokens long, is_lossless boolean"
    return map_chunks(select_text_columns(docs), encode, schema)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`.

    Null or empty `ids` decode to an empty string, control pieces are dropped, and invalid UTF-8 becomes U+FFFD.
    """
    get_model = broadcast_with_worker_cache(
        encoded.sparkSession, Path(model_path).read_bytes(), PieceModel.from_proto
    )

    def decode(ids: pa.Array) -> pa.Array:
        return get_model().decode(ids).cast(pa.binary())

    decoded_bytes: Column = arrow_udf(decode, "binary")("ids")
    return encoded.select(
        "doc_id", make_valid_utf8(decoded_bytes.cast("string")).alias("text")
    )
