"""Near-duplicate detection using 64-bit SimHash fingerprints and bit-sliced comparison.

Text is split on ASCII whitespace and A-Z is lowercased. A fingerprint bit is set if it is set in
more than half of the XXH64 hashes of the text's word shingles (Charikar, 2002). Fingerprints within
Hamming distance ``radius`` share an edge, and each connected component is a near-duplicate group.

Fingerprints are deduplicated first, then bucketed so that every close pair shares at least one
bucket (Manku et al., 2007). Within a bucket they are stored as bit planes, so one machine word
updates 64 distances at once. Each task emits only a spanning forest of its edges.

Edge cases:

- A text shorter than a shingle is treated as a single shingle.
- A null text or one with no words has fingerprint zero and is matched like any other.
- Duplicate rows belong to the same group.
- A null id is used as the component id only if the group has no non-null id.
- A bit with exactly half of the votes is 0.
- Long texts are hashed without truncation.
- Other columns are ignored, regardless of their names.
- Empty input produces an empty result.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotmart.errors import SettingError
from depotmart.llm import corpus
from depotmart.llm.buffers import (
    Texts,
    bounded_slices,
    sizes_to_offsets,
    concat_ranges,
    align_batches_to_groups,
)
from depotmart.llm.components import find_connected_components, union_components
from depotmart.llm.corpus import IDENTITY_COLUMNS
from depotmart.operators.frames import alias_columns, spread
from depotmart.sources.scratch import ScratchSpace

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
SEED = 42

# Buckets are split into tiles of about this many fingerprints; a task compares a pair of tiles.
TILE_ROWS = 2048

_FINGERPRINT_BITS = 64
_ALL_BITS_MASK = np.uint64(2**_FINGERPRINT_BITS - 1)
_BLOCK_BATCH_SIZE = 1 << 14
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash fingerprint of a text as a signed 64-bit integer."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for row_slice, chunk in Texts.of(texts).runs():
            fingerprints[row_slice] = _majority_bits(
                *_shingle_hashes(chunk, shingle_words)
            )
        return pa.array(fingerprints)

    return F.arrow_udf(compute_fingerprints, "bigint")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Assign each input row to a near-duplicate group.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest id), ``is_first``
    (true for the group's representative document) and the identity columns.
    """
    fingerprint = simhash(corpus.text(), shingle_words).alias("fingerprint")
    hashed_df = corpus.stage(
        docs.select(corpus.doc_id(), fingerprint, *corpus.identity_columns())
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "doc_hash")
    with ScratchSpace(docs.sparkSession) as scratch:
        distinct_df = hashed_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first")
        )
        distinct_df = corpus.stage(distinct_df, scratch)
        edges_df = find_near_duplicate_edges(
            distinct_df.select("fingerprint"), scratch, radius, tile_rows
        )
        roots_df = find_connected_components(edges_df, scratch).withColumnRenamed(
            "node", "fingerprint"
        )
        labeled_df = distinct_df.join(roots_df, "fingerprint", "left")
        labeled_df = corpus.stage(
            labeled_df.withColumn("root", F.coalesce("root", "fingerprint")), scratch
        )
        representatives_df = corpus.stage(
            labeled_df.groupBy("root").agg(F.min("first").alias("first")), scratch
        )
        groups_df = corpus.stage(
            labeled_df.drop("first").join(representatives_df, "root").drop("root")
        )
    return hashed_df.join(groups_df, "fingerprint").select(
        "doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("first") == sort_key).alias("is_first"),
        *IDENTITY_COLUMNS,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep the row with the smallest id in each group, returning it once even if duplicated."""
    groups_df = find_near_duplicate_groups(docs, shingle_words, radius)
    representatives_df = corpus.stage(
        groups_df.filter("is_first").select(IDENTITY_COLUMNS).distinct()
    )
    distinct_df = corpus.with_identity(docs).dropDuplicates(IDENTITY_COLUMNS)
    return distinct_df.join(representatives_df, IDENTITY_COLUMNS, "left_semi").select(
        "doc.*"
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    scratch: ScratchSpace,
    radius: int = HAMMING_RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return enough edges to connect every pair of fingerprints within ``radius``.

    ``fingerprints_df`` must already be deduplicated and staged.
    """
    if not 0 <= radius < _FINGERPRINT_BITS:
        raise SettingError(f"radius must be between 0 and {_FINGERPRINT_BITS - 1}")
    fingerprint = F.col("fingerprint")
    masks = bucket_masks(fingerprints_df.count(), radius, tile_rows)
    bucket_keys = F.transform(
        F.lit(masks), lambda mask: F.xxhash64(mask, fingerprint.bitwiseAND(mask))
    )
    bucketed_df = fingerprints_df.select(
        "fingerprint", F.explode(bucket_keys).alias("bucket")
    )
    tile_counts = bucketed_df.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_rows).alias("tiles")
    )
    bucketed_df = bucketed_df.join(
        corpus.stage(tile_counts.filter("tiles > 2"), scratch), "bucket", "left"
    )

    # Each pair of tiles in a bucket forms a cell, so a default two-tile bucket is a single cell.
    tile_counts = F.coalesce("tiles", F.lit(2))
    tile = F.pmod(F.xxhash64(fingerprint), tile_counts)
    other_tiles = F.array_remove(F.sequence(F.lit(0), tile_counts - 1), tile)
    bucketed_df = bucketed_df.withColumn("other", F.explode(other_tiles))
    cell = F.xxhash64("bucket", F.least(tile, "other"), F.greatest(tile, "other"))
    is_primary_cell = F.col("other") == (tile + 1) % tile_counts
    cells_df = bucketed_df.select(
        "fingerprint",
        *alias_columns({"cell": cell, "tile": tile, "at_home": is_primary_cell}),
    )
    # Sort deterministically so that a retried task reproduces the same spanning forest.
    cells_df = spread(cells_df, ["cell"]).sortWithinPartitions(
        "cell", "tile", "fingerprint"
    )
    return cells_df.mapInArrow(
        partial(_find_cell_edges, radius), "node bigint, root bigint"
    )


def bucket_masks(num_fingerprints: int, radius: int, bucket_rows: int) -> list[int]:
    """Return signed bit masks such that any two close fingerprints match under at least one.

    With the bits split into ``radius + key_bands`` bands, fingerprints within ``radius`` agree on
    at least ``key_bands`` of them. Any value of ``key_bands`` finds every edge; this uses the
    smallest that keeps the average bucket size at or below ``bucket_rows``.
    """
    key_bands = 1
    while num_fingerprints > bucket_rows * 2 ** (
        _FINGERPRINT_BITS * key_bands / (radius + key_bands)
    ):
        key_bands += 1
    bounds = [
        _FINGERPRINT_BITS * band // (radius + key_bands)
        for band in range(radius + key_bands + 1)
    ]
    band_masks = [2**high - 2**low for low, high in zip(bounds, bounds[1:])]
    masks = np.array(
        [sum(subset) for subset in combinations(band_masks, key_bands)], np.uint64
    )
    return masks.view(np.int64).tolist()


def match_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected ``lanes`` of one block of 64 fingerprints.

    ``planes[bit, block]`` holds that bit of a block's fingerprints. Returns the indices of the
    queries with at least one lane within ``radius``, and the masks of the matching lanes. Counters
    are initialized to overflow at ``radius + 1`` differences, and a block is pruned as soon as it
    has no active lanes.
    """
    counter_bits = max(3, radius.bit_length())
    initial_count = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(queries), _ALL_BITS_MASK * (initial_count >> digit & 1))
        for digit in range(counter_bits)
    ]
    query_indices = np.arange(len(queries))
    for first_bit in range(0, _FINGERPRINT_BITS, 8):
        carries = [
            planes[bit][blocks] ^ -(queries >> bit & 1)
            for bit in range(first_bit, first_bit + 8)
        ]
        for digit in range(counter_bits):
            counters[digit], carries = _carry_save_add(counters[digit], carries)
        lanes = lanes & ~carries[0]
        active = np.flatnonzero(lanes)
        query_indices, queries, blocks, lanes, *counters = (
            values[active]
            for values in (query_indices, queries, blocks, lanes, *counters)
        )
    return query_indices, lanes


def _carry_save_add(
    total: np.ndarray, addends: list[np.ndarray]
) -> tuple[np.ndarray, list]:
    """Add equal-weight bits in pairs, returning the sum and the carries of the next weight."""
    if len(addends) == 1:
        return total ^ addends[0], [total & addends[0]]
    carries = []
    for left, right in zip(addends[::2], addends[1::2], strict=True):
        partial_sum = left ^ right
        carries.append(left & right | total & partial_sum)
        total = total ^ partial_sum
    return total, carries


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64 bit planes, each with one word per 64 fingerprints."""
    bits = _bits(np.pad(fingerprints, (0, -len(fingerprints) % _FINGERPRINT_BITS)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(
        -1, _FINGERPRINT_BITS
    )


def _find_cell_edges(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, "cell"):
        signed_fingerprints = batch["fingerprint"].to_numpy()
        rows = np.arange(len(batch))
        fingerprints = signed_fingerprints.view(np.uint64)
        roots = rows.copy()
        planes = to_bit_planes(fingerprints)
        begin, end = _comparison_ranges(batch)
        block_counts = np.where(
            begin < end,
            (end - 1) // _FINGERPRINT_BITS - begin // _FINGERPRINT_BITS + 1,
            0,
        )
        for row_slice in bounded_slices(block_counts, _BLOCK_BATCH_SIZE):
            row = np.repeat(rows[row_slice], block_counts[row_slice])
            block = concat_ranges(
                begin[row_slice] // _FINGERPRINT_BITS, block_counts[row_slice]
            )
            lanes = _lane_mask_from(
                begin[row] - block * _FINGERPRINT_BITS
            ) & ~_lane_mask_from(end[row] - block * _FINGERPRINT_BITS)
            matches, lanes = match_lanes_within_radius(
                planes, fingerprints[row], block, lanes, radius
            )
            match_idx, lane = np.nonzero(_bits(lanes))
            union_components(
                roots,
                row[matches[match_idx]],
                block[matches[match_idx]] * _FINGERPRINT_BITS + lane,
            )
        non_roots = np.flatnonzero(roots != rows)
        yield pa.record_batch(
            {
                "node": signed_fingerprints[non_roots],
                "root": signed_fingerprints[roots[non_roots]],
            }
        )


def _comparison_ranges(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each row, the range of preceding rows in its cell to compare against.

    A tile can appear in several cells, so it is compared with itself only in its primary cell,
    where ``at_home`` is true.
    """
    cell = batch["cell"].to_numpy()
    tile = batch["tile"].to_numpy()
    rows = np.arange(len(batch))
    begin = np.searchsorted(cell, cell)
    is_tile_start = (rows == begin) | (tile != np.roll(tile, 1))
    return begin, np.where(
        batch["at_home"], rows, np.maximum.accumulate(rows * is_tile_start)
    )


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < _FINGERPRINT_BITS,
        _ALL_BITS_MASK << first_lane.clip(0, _FINGERPRINT_BITS - 1).astype(np.uint64),
        0,
    )


def _shingle_hashes(texts: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all texts and the shingle count per text."""
    words_per_text = [text.lower().split() for text in texts.to_arrow().to_pylist()]
    joined = b"".join(b" ".join(words) + b" " for words in words_per_text if words)
    word_ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
    word_counts = np.array([len(words) for words in words_per_text])
    width = word_counts.clip(1, shingle_words)
    shingle_counts = word_counts - width + 1
    first_word = concat_ranges(sizes_to_offsets(word_counts)[:-1], shingle_counts)
    last_word = first_word + np.repeat(width, shingle_counts) - 1
    slices = map(
        slice,
        np.append(0, word_ends + 1)[first_word].tolist(),
        word_ends[last_word].tolist(),
    )
    hashes = map(xxhash.xxh64_intdigest, map(joined.__getitem__, slices), repeat(SEED))
    return np.fromiter(hashes, "<u8", len(first_word)), shingle_counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each text's hashes, using per-byte histograms."""
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    votes = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    has_majority = 2 * np.hstack(votes) > counts[:, None]
    return np.packbits(has_majority, axis=1, bitorder="little").view("<i8").ravel()
