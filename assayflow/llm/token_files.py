"""Read and write binary files of token ids for training, ordered by document id.

A file is a sequence of little-endian 64-bit words:

    data: the concatenated token ids of its documents, encoded with Simple-8b
    block index: the word offset of each block of ids, then the end offset of the last block
    document index: doc_id, a validity flag for doc_id and the token count of each document
    footer: the counts of packed words, blocks and documents, then `MAGIC`

Tasks write uniquely named files, and Spark then commits a manifest that lists them in order. Only listed
files are read, so orphaned files from failed or retried tasks are harmless.
"""

import itertools
import os
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

from assayflow.functions.segments import offsets_of
from assayflow.llm import simple8b
from assayflow.llm.arrays import (
    to_arrow_binary,
    factorize,
    from_arrow_binary,
    reduce_segments,
)
from assayflow.llm.texts import (
    Words,
    chunk_slices,
    chunks,
    broadcast_with_worker_cache,
    select_text_columns,
)
from assayflow.operators.ordering import add_running_totals, compute_slice_boundaries
from assayflow.sources import storage

MAGIC = int.from_bytes(b"S8BIDS01", "little")
MANIFEST = "manifest"
IDS_PER_FILE = 2**26
WORD_CACHE_SIZE = 400_000
ENCODE_CHUNK_BYTES = 4 * 2**20
DECODE_CHUNK_IDS = 2**19

# If a tokenizer encodes this text identically as a whole and word by word, it ignores the separators between words.
_PROBE_TEXT = "  Two  words,\tit's 12.5%... (a.b),, then\r\n\n\x0bCafé x.- and <|endoftext|>, end. "


def _punctuation_split_points(data: np.ndarray) -> np.ndarray:
    """Mark splits between a letter and a full stop or comma. Without them the vocabulary would triple."""
    return ((data[:-1] | 0x20) - ord("a") < 26) & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )


class CachingEncoder:
    """Wrapper around a `tokenizers` tokenizer that caches token ids per word when its configuration allows it."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._known = {}
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = pa.array([_PROBE_TEXT])
        self._by_words = np.array_equal(
            self._word_by_word(probe)[0], self._whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, without special tokens, and the per-text offsets."""
        return self._word_by_word(texts) if self._by_words else self._whole(texts)

    def _id_bytes(self, texts: list[str]) -> list[bytes]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        data = np.fromiter(itertools.chain.from_iterable(ids), np.uint32).view(np.uint8)
        return (
            to_arrow_binary(data, 4 * offsets_of(list(map(len, ids))))
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._id_bytes([text.as_py()])[0] for text in texts]
        data, offsets = from_arrow_binary(pa.array(encoded, pa.large_binary()))
        return data.view(np.uint32), offsets // 4

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts, _punctuation_split_points)
        codes, vocabulary = factorize(words.strings())
        unique_words = vocabulary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._known.get, unique_words), object, len(unique_words))
        misses = np.flatnonzero(np.equal(ids, None))
        ids[misses] = np.array(
            self._id_bytes([word.decode() for word in unique_words[misses]]), object
        )
        if len(self._known) > WORD_CACHE_SIZE:
            # Frequent words are seen early, so keep the older half of the cache and evict the rest.
            self._known = dict(
                itertools.islice(self._known.items(), WORD_CACHE_SIZE // 2)
            )
        self._known.update(
            (word, encoded)
            for word, encoded in zip(unique_words[misses], ids[misses])
            if len(word) < 64
        )

        encoded_words = pa.array(ids, pa.large_binary()).take(codes)
        data, offsets = from_arrow_binary(encoded_words)
        return data.view(np.uint32), offsets_of(
            reduce_segments(np.add, np.diff(offsets), words.offsets) // 4
        )


class TokenFileWriter:
    """Writer that appends documents to an open token file, packing each block as it fills."""

    def __init__(self, stream: pa.NativeFile):
        self.n_ids = self.n_documents = self._n_words = 0
        self._stream = stream
        self._unpacked = np.empty(0, np.uint32)
        self._blocks = []
        self._documents = []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append documents, given their concatenated token `ids`."""
        self._documents.append(
            np.column_stack([doc_ids.fill_null(0), doc_ids.is_valid(), lengths])
        )
        self.n_ids, self.n_documents = self.n_ids + len(ids), self.n_documents + len(
            lengths
        )
        ids = np.concatenate([self._unpacked, ids])
        full_blocks, self._unpacked = np.split(
            ids, [len(ids) - len(ids) % simple8b.IDS_PER_BLOCK]
        )
        self._pack(full_blocks)

    def finish(self) -> None:
        """Flush the last block, then write the indexes and the footer."""
        self._pack(self._unpacked)
        block_offsets = np.concatenate([*self._blocks, [self._n_words]])
        for table in (
            block_offsets,
            *self._documents,
            [self._n_words, len(block_offsets) - 1, self.n_documents, MAGIC],
        ):
            self._stream.write(np.asarray(table, "<i8").tobytes())

    def _pack(self, ids: np.ndarray) -> None:
        words, block_offsets = simple8b.encode(ids)
        self._blocks.append(self._n_words + block_offsets)
        self._n_words += len(words)
        self._stream.write(words.astype("<u8").tobytes())


class TokenFile:
    """Random-access reader for an open token file. Document `d` has id `doc_ids[d]` and starts at `offsets[d]`."""

    def __init__(self, file: pa.NativeFile):
        self._file, size = file, file.size() // 8
        n_words, n_blocks, n_documents, magic = (
            self._read(size - 4, 4).tolist() if size >= 4 else (0, 0, 0, 0)
        )
        if magic != MAGIC or size != n_words + n_blocks + 3 * n_documents + 5:
            raise ValueError("this is not a complete token file")
        self._blocks = self._read(n_words, n_blocks + 1)
        doc_ids, has_id, lengths = (
            self._read(n_words + n_blocks + 1, 3 * n_documents).reshape(-1, 3).T
        )
        self.doc_ids = pa.array(doc_ids, mask=has_id == 0)
        self.offsets = offsets_of(lengths)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions [`start`, `stop`), reading only the blocks that contain them."""
        first_block, offset = divmod(start, simple8b.IDS_PER_BLOCK)
        begin, end = self._blocks[[first_block, -(-stop // simple8b.IDS_PER_BLOCK)]]
        return simple8b.decode(self._read(begin, end - begin).view("<u8"))[
            offset : offset + stop - start
        ]

    def _read(self, word_offset: int, n_words: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(8 * n_words, 8 * word_offset), "<i8")


def _resolve_filesystem(directory: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(directory, safe=":/@").replace("s3a://", "s3://", 1)
    )


def write_token_files(
    docs: DataFrame,
    directory: str,
    tokenizer_path: str,
    end_id: int,
    file_ids: int = IDS_PER_FILE,
) -> None:
    """Tokenize all texts, append `end_id` to each, and write them in `doc_id` order to files of about `file_ids` ids.

    `tokenizer_path` is read on the driver. `directory` must not contain a manifest yet, and executors must be able
    to access it through PyArrow. A null or empty text yields only `end_id`. Texts are never truncated or split
    across files. Every row is written: null ids sort first, and duplicate ids are ordered by a hash of the text.
    Other columns are ignored regardless of their names, and an empty input produces no rows.
    """
    spark, directory = docs.sparkSession, storage.qualify_path(
        docs.sparkSession, directory
    )
    get_encoder = broadcast_with_worker_cache(
        spark, Path(tokenizer_path).read_text(encoding="utf-8"), CachingEncoder
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), partition_id = (
            _resolve_filesystem(directory),
            TaskContext.get().partitionId(),
        )
        pending_chunks = chunks(batches, min(ENCODE_CHUNK_BYTES, file_ids))
        for file_idx, first_chunk in enumerate(pending_chunks):
            name = f"ids-{partition_id:06d}-{file_idx:04d}-{uuid.uuid4().hex}.s8b"
            fs.create_dir(root)
            with fs.open_output_stream(f"{root}/{name}") as stream:
                writer = TokenFileWriter(stream)
                for chunk in itertools.chain([first_chunk], pending_chunks):
                    ids, offsets = get_encoder().encode(chunk["text"])
                    writer.add(
                        chunk["doc_id"],
                        np.insert(ids, offsets[1:], end_id),
                        np.diff(offsets) + 1,
                    )
                    if writer.n_ids >= file_ids:
                        break
                writer.finish()
            totals = {"n_documents": [writer.n_documents], "n_ids": [writer.n_ids]}
            yield pa.record_batch(
                {"place": [partition_id << 32 | file_idx], "file": [name]} | totals
            )

    sort_keys = ("doc_id", xxhash64("text"))
    sorted_docs = (
        select_text_columns(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    manifest = sorted_docs.mapInArrow(
        write_partition, "place long, file string, n_documents long, n_ids long"
    )
    manifest.write.parquet(f"{directory}/{MANIFEST}")


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (its token offset across all files), `n_tokens` and `ids`.

    `ids` is binary, with four little-endian bytes per id, and can be read with `numpy.frombuffer`.
    """
    directory = storage.qualify_path(spark, directory)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(directory)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{entry['file']}") as handle:
                file = TokenFile(handle)
                for doc_slice in chunk_slices(np.diff(file.offsets), DECODE_CHUNK_IDS):
                    offsets = file.offsets[doc_slice.start : doc_slice.stop + 1]
                    data = (
                        file.ids(offsets[0], offsets[-1]).astype("<u4").view(np.uint8)
                    )
                    ids = to_arrow_binary(data, 4 * (offsets - offsets[0])).cast(
                        pa.binary()
                    )
                    spans = {
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                    yield pa.record_batch(
                        {"doc_id": file.doc_ids[doc_slice]} | spans | {"ids": ids}
                    )

    manifest = spark.read.parquet(f"{directory}/{MANIFEST}")
    totals = add_running_totals(
        manifest, [], "place", ["n_ids"], compute_slice_boundaries(manifest, "place")
    )
    file_offsets = totals.selectExpr(
        "file", "running_n_ids - n_ids AS start"
    ).repartition(max(manifest.count(), 1))
    return file_offsets.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
