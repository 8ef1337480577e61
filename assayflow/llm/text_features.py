"""Text features for ranking: character and word statistics, repetition, and a hashed bag of words."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assayflow.functions.segments import ranges
from assayflow.llm.arrays import factorize, from_arrow_binary, segment_ids
from assayflow.llm.texts import Words, hash_strings

# Bytes not listed here, including non-ASCII bytes, form one additional class.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".",
    ",",
    "!?",
    "#*$%&",
    "|<>",
)
# Lower bounds of the word length histogram bins, in characters.
WORD_LENGTH_BINS = (1, 3, 5, 8, 12, 20)
# Minimum word counts, each of which yields a binary feature.
TEXT_LENGTH_BINS = (1, 5, 10, 20, 50, 100)
MAX_NGRAM_SIZE = 3
WORD_BUCKETS = 32

NUM_STYLE_FEATURES = (
    len(BYTE_CLASSES)
    + 1
    + len(WORD_LENGTH_BINS)
    + len(TEXT_LENGTH_BINS)
    + MAX_NGRAM_SIZE
    + 2
)
NUM_FEATURES = NUM_STYLE_FEATURES + WORD_BUCKETS

_BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (i for i, chars in enumerate(BYTE_CLASSES) if chr(byte) in chars),
            len(BYTE_CLASSES),
        )
        for byte in range(256)
    ]
)


def _sqrt_frequencies(
    offsets: np.ndarray, bin_ids: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return the square root of each bin's relative frequency per text, so rare and common bins have similar noise."""
    counts = np.bincount(
        segment_ids(offsets) * n_bins + bin_ids, minlength=(len(offsets) - 1) * n_bins
    ).reshape(-1, n_bins)
    return np.sqrt(counts / np.maximum(np.diff(offsets), 1)[:, None])


def _repetition_features(words: Words, codes: np.ndarray) -> np.ndarray:
    """For each text, return the share of its most frequent word and the duplicate n-gram fraction for each n."""
    text_ids = segment_ids(words.offsets)
    n_texts = len(words.counts)
    prefix_codes = text_ids.copy()
    max_counts = np.zeros(n_texts, np.int64)
    duplicate_fractions = []
    for prefix_len in range(MAX_NGRAM_SIZE):
        starts = ranges(
            words.offsets[:-1], n_ngrams := np.maximum(words.counts - prefix_len, 0)
        )
        ngram_codes, distinct = factorize(
            prefix_codes[starts] << 32 | codes[starts + prefix_len]
        )
        prefix_codes[starts], ngram_to_text = ngram_codes, np.empty(
            len(distinct), np.int64
        )
        ngram_to_text[ngram_codes] = text_ids[starts]
        duplicate_fractions.append(
            (n_ngrams - np.bincount(ngram_to_text, minlength=n_texts))
            / np.maximum(n_ngrams, 1)
        )
        if not prefix_len:
            np.maximum.at(max_counts, ngram_to_text, np.bincount(ngram_codes))
    return np.column_stack(
        [max_counts / np.maximum(words.counts, 1), *duplicate_fractions]
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return `NUM_FEATURES` values between 0 and about 1 for each text. They depend only on that full text."""
    (data, offsets), words = from_arrow_binary(texts), Words.of(pc.ascii_lower(texts))
    codes, vocabulary = factorize(words.strings())
    length_bin = (
        np.searchsorted(
            WORD_LENGTH_BINS,
            pc.utf8_length(vocabulary.cast(pa.large_string())),
            "right",
        )
        - 1
    )
    bucket = (hash_strings(vocabulary) % WORD_BUCKETS).astype(np.int64)
    blocks = [
        _sqrt_frequencies(offsets, _BYTE_CLASS_LOOKUP[data], len(BYTE_CLASSES) + 1),
        _sqrt_frequencies(words.offsets, length_bin[codes], len(WORD_LENGTH_BINS)),
        words.counts[:, None] >= TEXT_LENGTH_BINS,
        np.log1p(words.counts) / 10,
        _repetition_features(words, codes),
        _sqrt_frequencies(words.offsets, bucket[codes], WORD_BUCKETS),
    ]
    return np.column_stack(blocks).astype(np.float32)
