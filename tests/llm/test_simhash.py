import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from depotmart.llm import simhash
from depotmart.llm.components import find_connected_components
from depotmart.sources.scratch import ScratchSpace
from tests.llm.texts import documents, generate_text
from tests.support import collect_sorted_rows


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def brute_force_groups(fingerprints: dict[int, int], radius: int = 4) -> dict[int, int]:
    roots = {node: node for node in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if distance(fingerprints[left], fingerprints[right]) <= radius:
            low, high = sorted((roots[left], roots[right]))
            roots |= {node: low for node, root in roots.items() if root == high != low}
    return roots


def flipped(value: int, bits) -> int:
    return (value ^ sum(1 << bit for bit in bits) ^ 2**63) % 2**64 - 2**63


def test_fingerprints_and_groups_match_brute_force(spark):
    base_text = generate_text(1, 900)
    texts = [
        *(f"{base_text} {generate_text(seed, seed)}" for seed in range(30)),
        *(generate_text(seed, 50) for seed in range(40, 50)),
        *(generate_text(2, 20_000), "One two", "oNE\t\x0b TWO\n"),
        *("É b c d e", "é b c d e", "a\xa0b\x1cc"),
        *("a a a a a b", None, "", " \r\n"),
    ]
    expected = dict(enumerate(map(fingerprint, texts)))
    actual = simhash.find_near_duplicate_groups(
        documents(spark, enumerate(texts))
    ).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == expected
    assert {row.doc_id: row.component_id for row in actual} == brute_force_groups(
        expected
    )
    assert sum(row.component_id == 0 for row in actual) > 5


def test_tiling_skewed_buckets_preserves_connected_components(spark):
    rng = random.Random(5)
    values = {flipped(0, rng.sample(range(36, 64), 7)) for _ in range(500)}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    with ScratchSpace(spark) as scratch:
        edges_df = simhash.find_near_duplicate_edges(
            fingerprints_df, scratch, tile_rows=70
        )
        roots = dict(find_connected_components(edges_df, scratch).collect())
    expected = brute_force_groups({value: value for value in values})
    assert roots == {node: root for node, root in expected.items() if node != root}
    assert 100 < len(roots) < len(values) - 10


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(6).sample(range(-500, 500), 200)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (900, 900)], "a bigint, b bigint"
    )
    with ScratchSpace(spark) as scratch:
        roots = collect_sorted_rows(find_connected_components(edges_df, scratch))
    assert roots == [(node, min(nodes)) for node in sorted(nodes)[1:]]


@pytest.mark.parametrize("radius", [0, 3, 4, 7, 8, 20])
def test_bit_sliced_hamming_distance_matches_brute_force(radius):
    rng = random.Random(radius)
    values = [
        flipped(77, rng.sample(range(64), rng.randint(0, radius + 1)))
        for _ in range(100)
    ]
    fingerprints = np.array(values).view(np.uint64)
    query_ids = np.repeat(np.arange(100), 2)
    block_ids = np.tile([0, 1], 100)
    lane_masks = np.array([2**64 - 1, 2**36 - 1], np.uint64)[block_ids]
    planes = simhash.to_bit_planes(fingerprints)
    indices, lane_masks = simhash.match_lanes_within_radius(
        planes, fingerprints[query_ids], block_ids, lane_masks, radius
    )
    actual = {
        (query_ids[index], 64 * block_ids[index] + lane)
        for index, mask in zip(indices, lane_masks.tolist())
        for lane in range(64)
        if mask >> lane & 1
    }
    pairs = ((a, b) for a in range(100) for b in range(100))
    assert actual == {
        (a, b) for a, b in pairs if distance(values[a], values[b]) <= radius
    }


@given(
    st.sets(st.integers(0, 63), max_size=4), st.sampled_from([0, 10**5, 10**9, 10**12])
)
def test_fingerprints_within_radius_share_a_bucket_for_any_corpus_size(
    bits, num_fingerprints
):
    masks = simhash.bucket_masks(num_fingerprints, 4, simhash.TILE_ROWS)
    assert any(flipped(0, bits) & mask == 0 for mask in masks)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    a, b, c = (generate_text(seed, 200) for seed in range(3))
    rows = [
        (7, a),
        (7, a),
        (9, a),
        (None, a),
        (None, b),
        (None, b),
        (7, c),
        (3, None),
        (2, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert set(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == {
        (7, a),
        (None, b),
        (7, c),
        (2, ""),
    }
    assert deduplicated_df.count() == 4


def test_drop_near_duplicates_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
