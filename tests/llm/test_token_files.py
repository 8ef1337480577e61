import shutil
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from assayflow.llm import simple8b
from assayflow.llm.queries import WORD_TOKENIZER, tokenizer_path
from assayflow.llm.token_files import (
    CachingEncoder,
    TokenFile,
    TokenFileWriter,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import edge_case_rows, generate_text, table


def greedy_selectors(ids: list[int]) -> list[int]:
    selectors = []
    for block in (
        ids[i : i + simple8b.IDS_PER_BLOCK]
        for i in range(0, len(ids), simple8b.IDS_PER_BLOCK)
    ):
        while block:
            layouts = list(
                enumerate(
                    zip(
                        simple8b.SELECTOR_COUNTS.tolist(),
                        simple8b.SELECTOR_BITS.tolist(),
                    )
                )
            )[1:]
            candidates = [
                i
                for i, (count, bits) in layouts
                if count <= len(block) and max(block[:count]) < 2**bits
            ]
            selectors += candidates[:1] or [simple8b.ESCAPE_SELECTOR, 15]
            block = block[simple8b.SELECTOR_COUNTS[selectors[-1]] :]
    return selectors


@settings(deadline=None, max_examples=80)
@given(
    st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=6),
    st.integers(0, 99),
)
def test_simple8b_packs_greedily_and_blocks_decode_independently(runs, seed):
    rng = np.random.default_rng(seed)
    ids = np.concatenate(
        [
            np.empty(0, np.uint64),
            *(rng.integers(0, 2**bits, n, np.uint64) for bits, n in runs),
        ]
    )
    words, block_offsets = simple8b.encode(ids)
    assert (words >> 60).tolist() == greedy_selectors(ids.tolist())
    assert np.array_equal(simple8b.decode(words), ids)
    for i, block_words in enumerate(np.split(words, block_offsets[1:])):
        assert np.array_equal(
            simple8b.decode(block_words),
            ids[i * simple8b.IDS_PER_BLOCK :][: simple8b.IDS_PER_BLOCK],
        )


def test_token_file_supports_range_reads_and_detects_truncation():
    ids = np.random.default_rng(0).integers(0, 50_000, 5000, np.uint32)
    sink = pa.BufferOutputStream()
    writer = TokenFileWriter(sink)
    writer.add(pa.array([None, 4], pa.int64()), ids[:1500], np.array([1, 1499]))
    writer.add(pa.array([6], pa.int64()), ids[1500:], np.array([3500]))
    writer.finish()
    buffer = sink.getvalue()
    token_file = TokenFile(pa.BufferReader(buffer))
    assert (token_file.doc_ids.to_pylist(), token_file.offsets.tolist()) == (
        [None, 4, 6],
        [0, 1, 1500, 5000],
    )
    for start, stop in [(0, 5000), (1023, 1025), (1024, 2048), (4999, 5000), (7, 7)]:
        assert np.array_equal(token_file.ids(start, stop), ids[start:stop])
    with pytest.raises(ValueError):
        TokenFile(pa.BufferReader(buffer[8:]))


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(tokenizer_path(request.param))
    return tokenizer, CachingEncoder(tokenizer.to_str())


EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t.,'sAbΣİ1\u0301\u00a0\x1c", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>"]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8")).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_caching_encoder_matches_tokenizer(encoders, texts):
    tokenizer, encoder = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_round_trip_returns_rows_in_doc_id_order_and_ignores_orphan_files(
    spark, tmp_path
):
    rows = [
        (doc_id * 37 % 101, generate_text(doc_id * 3, doc_id)) for doc_id in range(101)
    ] + edge_case_rows()
    output_dir = tmp_path / "a folder"
    write_token_files(
        table(spark, rows),
        str(output_dir),
        tokenizer_path(WORD_TOKENIZER),
        end_id=1,
        file_ids=5000,
    )
    files = sorted(output_dir.glob("*.s8b"))
    assert len(files) > 5
    shutil.copy(files[0], output_dir / "ids-000000-0000-lost.s8b")

    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    expected = Counter(
        (i, *tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for i, text in rows
    )
    assert (
        Counter((row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in actual)
        == expected
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0] + [row.n_tokens for row in actual]
    )[:-1].tolist()


def test_round_trip_handles_empty_input(spark, tmp_path):
    write_token_files(
        table(spark, []), str(tmp_path), tokenizer_path(WORD_TOKENIZER), end_id=1
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
