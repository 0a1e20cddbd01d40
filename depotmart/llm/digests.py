"""Locality-sensitive document digests, based on TLSH (Oliver, Cheng and Chen, 2013).

A five-byte window slides over the text, and six byte triplets from each window are hashed into 128
buckets. The digest encodes the log-scaled text length, two ratios between the quartiles of the
bucket counts, and the quartile of each bucket. Similar texts get similar digests.

Texts are left-padded, so even a single byte has a digest, and null text is treated as empty.
Digests depend only on the text: every row gets one, even if its id is null or duplicated, and
identical texts get identical digests. Long texts are not truncated, extra columns are ignored
regardless of name, and empty input produces empty output.
"""

from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotmart.llm import corpus
from depotmart.llm.buffers import HASH_MULTIPLIER, CHUNK_BYTES, Texts, sliding_uint64

BUCKETS = 128

# Maximum contribution of each digest component to the distance.
_LENGTH_POINTS = 48
_RATIO_POINTS = 12
_BUCKET_POINTS = 6
MAX_DIGEST_DISTANCE = _LENGTH_POINTS + 2 * _RATIO_POINTS + BUCKETS * _BUCKET_POINTS

_HEADER_BYTES = 3
_LENGTH_STEP = 1.2
_PADDING = 4

# Each triplet is the window's last byte plus two of the previous four, with its own hash multiplier.
_TRIPLET_MASKS = [
    np.uint64(0xFF << 8 * _PADDING | 0xFF << 8 * first | 0xFF << 8 * second)
    for first, second in combinations(range(_PADDING), 2)
]
_MULTIPLIERS = np.cumprod(np.full(len(_TRIPLET_MASKS), HASH_MULTIPLIER))


def digest(text: Column) -> Column:
    """Return the digest of ``text`` as a 70-character hex string."""
    return F.lower(F.hex(F.arrow_udf(_compute_digests, "binary")(text)))


def compute_document_digests(docs_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the digest of its text as ``fingerprint``."""
    return docs_df.select(corpus.doc_id(), digest(corpus.text()).alias("fingerprint"))


def digest_distance(left: Column, right: Column) -> Column:
    """Return the distance between digests, from 0 to ``MAX_DIGEST_DISTANCE``; null if either is null.

    Each bucket contributes its absolute quartile difference, except that a difference of 3 adds 6.
    """

    def header_diff(byte_offset: int) -> Column:
        return F.abs(
            _parse_hex_field(left, byte_offset, 1)
            - _parse_hex_field(right, byte_offset, 1)
        )

    distance_terms = [
        F.least(4 * header_diff(0), F.lit(_LENGTH_POINTS)),
        *(
            F.least(F.shiftright(header_diff(offset), 3), F.lit(_RATIO_POINTS))
            for offset in (1, 2)
        ),
        *(
            _bucket_distance(
                _parse_hex_field(left, offset, 4), _parse_hex_field(right, offset, 4)
            )
            for offset in range(_HEADER_BYTES, _HEADER_BYTES + BUCKETS // 4, 4)
        ),
    ]
    return F.when(left.isNotNull() & right.isNotNull(), reduce(add, distance_terms))


def digest_similarity(left: Column, right: Column) -> Column:
    """Rescale ``digest_distance`` to a similarity from 0 to 1 (equal). Unrelated texts are near 0.8."""
    return 1 - digest_distance(left, right) / MAX_DIGEST_DISTANCE


def _parse_hex_field(hex_digest: Column, byte_offset: int, num_bytes: int) -> Column:
    return F.conv(
        F.substring(hex_digest, 2 * byte_offset + 1, 2 * num_bytes), 16, 10
    ).cast("bigint")


def _bucket_distance(left: Column, right: Column) -> Column:
    """Return the total distance over 16 buckets whose quartiles are packed as 2-bit codes."""
    low_bit_mask = 0x55555555
    diff_bits = left.bitwiseXOR(right)
    low = diff_bits.bitwiseAND(low_bit_mask)
    high = F.shiftright(diff_bits, 1).bitwiseAND(low_bit_mask)
    both = low.bitwiseAND(high)
    # Both bits differ between quartiles 0 and 3, but also between the adjacent quartiles 1 and 2.
    adjacent = both.bitwiseAND(left.bitwiseXOR(F.shiftright(left, 1)))
    popcount = F.bit_count
    return (
        popcount(low) + 2 * popcount(high) + 3 * popcount(both) - 5 * popcount(adjacent)
    )


def _compute_digests(texts: pa.Array) -> pa.Array:
    texts = Texts.of(texts)
    counts = np.zeros((len(texts.sizes), BUCKETS), np.int64)
    for row_slice, chunk in texts.runs():
        counts[row_slice] = _count_triplets(chunk)
    quartiles = np.sort(counts, axis=1)[:, BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    codes = sum((counts > quartile[:, None]).view(np.uint8) for quartile in quartiles.T)
    log_length = np.log1p(texts.sizes) / np.log(_LENGTH_STEP)
    ratios = 255 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    body = (
        codes[:, ::4] << 6 | codes[:, 1::4] << 4 | codes[:, 2::4] << 2 | codes[:, 3::4]
    )
    packed = np.column_stack((log_length, ratios, body)).astype(np.uint8)
    return pa.array(map(bytes, packed), pa.binary())


def _count_triplets(texts: Texts) -> np.ndarray:
    num_texts = len(texts.sizes)
    padded = np.insert(texts.data, np.repeat(texts.offsets[:-1], _PADDING), 0)
    # Assign each window to the text it ends in. Windows ending in padding go to a discarded extra row.
    segment_rows = np.column_stack(
        (np.full(num_texts, num_texts), np.arange(num_texts))
    ).astype(np.int32)
    segment_sizes = np.column_stack((np.full(num_texts, _PADDING), texts.sizes))
    row_offsets = np.repeat(segment_rows.ravel() * BUCKETS, segment_sizes.ravel())[
        _PADDING:
    ]
    counts = np.zeros((num_texts + 1) * BUCKETS, np.int64)
    for start in range(0, len(row_offsets), CHUNK_BYTES):
        chunk_row_offsets = row_offsets[start : start + CHUNK_BYTES].astype(np.uint64)
        windows = sliding_uint64(padded[start : start + CHUNK_BYTES + _PADDING])[
            : len(chunk_row_offsets)
        ]
        for mask, multiplier in zip(_TRIPLET_MASKS, _MULTIPLIERS, strict=True):
            bucket = windows & mask
            bucket *= multiplier
            bucket >>= 65 - BUCKETS.bit_length()
            bucket += chunk_row_offsets
            counts += np.bincount(bucket.view(np.int64), minlength=len(counts))
    return counts.reshape(-1, BUCKETS)[:-1]
