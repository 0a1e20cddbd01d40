"""Hashed word unigram and bigram features for the importance model."""

import string

import numpy as np

from depotmart.llm.buffers import (
    HASH_MULTIPLIER,
    Texts,
    byte_lookup_table,
    concat_ranges,
)

# A token is a run of letters and digits, or a run of punctuation. Non-ASCII counts as letters.
_SPACE, _PUNCTUATION, _LETTER = range(3)
_BYTE_CLASS_TABLE = np.full(256, _LETTER, np.uint8)
_BYTE_CLASS_TABLE[byte_lookup_table(string.punctuation.encode())] = _PUNCTUATION
_BYTE_CLASS_TABLE[byte_lookup_table(string.whitespace.encode())] = _SPACE
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# Tokens use a polynomial hash: the sum of each byte times the weight of its position in the token.
_POSITION_WEIGHTS = np.cumprod(np.full(256, HASH_MULTIPLIER))


def hash_ngrams(texts: Texts, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram, lowercasing ASCII letters.

    Unigrams and bigrams each get half of the buckets, so collisions with the many rare bigrams do
    not mask an informative word. All bigrams whose last token repeats one of the previous two tokens
    share one bucket, because the words being repeated vary from one repetitive text to the next.
    """
    byte_classes = _BYTE_CLASS_TABLE.take(texts.data)
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    sizes = np.diff(boundaries)
    weighted = _POSITION_WEIGHTS.take(
        concat_ranges(0, sizes) & 255
    ) * _LOWERCASE_TABLE.take(texts.data)
    is_token = byte_classes[starts] != _SPACE
    unigrams = np.diff(np.cumsum(weighted)[boundaries[1:] - 1], prepend=np.uint64(0))[
        is_token
    ]
    unigrams = (unigrams ^ unigrams >> 32) * HASH_MULTIPLIER

    token_counts = np.diff(np.searchsorted(starts[is_token], texts.offsets))
    doc_idx = np.repeat(np.arange(len(token_counts)), token_counts)
    same_doc = doc_idx[1:] == doc_idx[:-1]
    is_repeat = unigrams[1:] == unigrams[:-1]
    is_repeat[1:] |= (unigrams[2:] == unigrams[:-2]) & same_doc[:-1]
    bigrams = np.where(
        is_repeat, 0, (unigrams[:-1] >> 29 ^ unigrams[1:]) * HASH_MULTIPLIER
    )[same_doc]
    shift = 65 - bucket_bits
    bigram_offset = 1 << (bucket_bits - 1)
    buckets = np.concatenate((unigrams >> shift, (bigrams >> shift) + bigram_offset))
    return np.concatenate((doc_idx, doc_idx[1:][same_doc])), buckets.view(np.int64)
