from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from assayflow.llm.double_array import DoubleArrayTrie
from assayflow.llm.pieces import (
    WHITESPACE_MARKER,
    PieceModel,
    decode_documents,
    encode_documents,
)
from assayflow.llm.queries import SENTENCEPIECE_MODEL, tokenizer_path
from tests.llm.corpus import count_rows_by_value, edge_case_rows, generate_text, table

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \nethrsaé漢😀▁", "ing", "tion", "<s>", "<0x41>"]
)
TEXTS = st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8")).map("".join)


@pytest.fixture(scope="module")
def proto() -> bytes:
    return Path(tokenizer_path(SENTENCEPIECE_MODEL)).read_bytes()


@pytest.fixture(scope="module")
def model(proto) -> PieceModel:
    return PieceModel.from_proto(proto)


@pytest.fixture(scope="module")
def library(proto) -> SentencePieceProcessor:
    """Return a SentencePiece processor with the same vocabulary. The appended bytes set the model type to unigram."""
    return SentencePieceProcessor(model_proto=proto + b"\x12\x02\x18\x01")


@pytest.fixture(scope="module")
def plain_viterbi(library):
    vocab = {
        library.id_to_piece(piece_id).replace(WHITESPACE_MARKER, " "): piece_id
        for piece_id in range(259, len(library))
    }

    def encode(text: str) -> list[int]:
        text, best = text and f" {text}", [(0.0, [])]
        for end in range(1, len(text) + 1):
            matches = [
                (start, vocab[text[start:end]])
                for start in range(end)
                if text[start:end] in vocab
            ]
            paths = [
                (
                    best[start][0] + library.get_score(piece_id),
                    [*best[start][1], piece_id],
                )
                for start, piece_id in matches
            ]
            if text[end - 1] not in vocab:
                paths.append(
                    (
                        best[-1][0] - 1e9 - 10,
                        best[-1][1] + [3 + byte for byte in text[end - 1].encode()],
                    )
                )
            best.append(max(paths, key=lambda path: path[0]))
        return best[-1][1]

    return encode


@given(
    st.lists(st.text("abcé\0", min_size=1, max_size=5), unique=True),
    st.text("abcé\0", max_size=30),
)
def test_trie_finds_all_key_occurrences(keys, text):
    values = {key.encode(): i for i, key in enumerate(keys)}
    data = text.encode() + b"\xff"
    matches = DoubleArrayTrie.of(values).matches(
        np.frombuffer(data, np.uint8), np.arange(len(data))
    )
    actual = {
        (start, length, value)
        for starts, length, matched_values in matches
        for start, value in zip(starts, matched_values)
    }
    occurrences = (
        (start, key)
        for key in values
        for start in range(len(data))
        if data.startswith(key, start)
    )
    assert actual == {(start, len(key), values[key]) for start, key in occurrences}


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, min_size=1, max_size=4), st.booleans())
def test_encoding_matches_reference_viterbi_and_round_trips(
    model, plain_viterbi, texts, has_phrases
):
    ids = replace(model, has_phrases=has_phrases).encode(pa.array(texts))
    assert ids.to_pylist() == list(map(plain_viterbi, texts))
    assert model.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encoding_matches_sentencepiece(model, library):
    # Use short texts because SentencePiece accumulates scores in single precision.
    texts = [
        generate_text(6, seed)
        for seed in range(200)
        if " ñ" not in f" {generate_text(6, seed)}"
    ] + ["Hello,\n", "a😀"]
    ids = model.encode(pa.array(texts)).to_pylist()
    assert ids == library.encode(texts)
    assert library.decode(ids) == texts


def test_oov_character_maps_to_unknown_id_without_byte_fallback(model):
    assert replace(model, byte_ids=None).encode(pa.array(["a\U0010ffff"]))[0].as_py()[
        1:
    ] == [model.unknown_id]


def test_edge_case_rows_round_trip(spark):
    encoded_df = encode_documents(
        table(spark, edge_case_rows()), tokenizer_path(SENTENCEPIECE_MODEL)
    )
    assert encoded_df.where("NOT is_lossless OR n_tokens <> size(ids)").isEmpty()
    decoded_df = decode_documents(encoded_df, tokenizer_path(SENTENCEPIECE_MODEL))
    assert count_rows_by_value(decoded_df, "doc_id", "text") == Counter(
        (doc_id, text or "") for doc_id, text in edge_case_rows()
    )


def test_decode_handles_null_control_and_invalid_ids(spark, library):
    rows = [
        (1, None),
        (2, [1, library.piece_to_id("▁the"), 2]),
        (3, [3 + 0xC3]),
        (4, [3 + 0x41, None, 10**6]),
    ]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"),
        tokenizer_path(SENTENCEPIECE_MODEL),
    )
    assert dict(decoded_df.collect()) == {1: "", 2: "the", 3: "\ufffd", 4: "A ⁇  ⁇ "}


def test_empty_input(spark):
    path = tokenizer_path(SENTENCEPIECE_MODEL)
    assert decode_documents(encode_documents(table(spark, []), path), path).isEmpty()
