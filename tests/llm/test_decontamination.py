import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from depotmart.llm import decontamination
from depotmart.llm.decontamination import ItemMatcher, LeakSettings
from depotmart.llm.edit_distance import min_substring_distance, min_substring_distances
from tests.llm.texts import documents, generate_text
from tests.support import collect_sorted_rows


def brute_force_distance(pattern, text) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    """Return the text with random character insertions, deletions and substitutions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "c", "c" + text[pos]]) + text[pos + 1 :]
    return text


def make_benchmark_df(spark, rows):
    df = spark.createDataFrame(rows, "item_id bigint, text string")
    return df.selectExpr("*", "'extra' AS doc_id", "'extra' AS distance")


@settings(max_examples=200, deadline=None)
@given(
    st.text("abc", min_size=1, max_size=30),
    st.integers(1, 5),
    st.text("abc", max_size=120),
)
def test_myers_distance_matches_brute_force(base_pattern, n_repeats, text):
    pattern = (base_pattern * n_repeats).encode()
    text = text.encode()
    assert min_substring_distance(pattern, text) == brute_force_distance(pattern, text)
    text_batch = np.frombuffer(text, np.uint8)[None, :]
    batch_distances = min_substring_distances(
        [b"x", pattern[:64]], np.array([1]), text_batch
    )
    assert batch_distances.tolist() == [brute_force_distance(pattern[:64], text)]


@pytest.mark.parametrize("error_rate", [0.0, 0.02, 0.1, 0.25])
def test_search_finds_all_matches_within_error_rate(error_rate):
    rng = random.Random(1)

    def random_text(min_length: int, max_length: int) -> str:
        return "".join(rng.choices("abc", k=rng.randint(min_length, max_length)))

    items = [random_text(8, 100) for _ in range(12)]
    texts = [
        random_text(0, 20 * (variant % 2))
        + apply_random_edits(
            item, rng.randint(0, int(1.5 * error_rate * len(item)) + 1), rng
        )
        + random_text(0, 10 * (variant % 3))
        for item in items
        for variant in range(6)
    ]
    actual = {}
    matcher = ItemMatcher(enumerate(items), LeakSettings(error_rate, min_bytes=8))
    for doc_idx, item_id, distance in matcher.search(texts):
        actual[doc_idx, item_id] = min(
            distance, actual.get((doc_idx, item_id), distance)
        )
    expected = {
        (doc_idx, item_id): distance
        for doc_idx, text in enumerate(texts)
        for item_id, pattern in enumerate(items)
        if (distance := brute_force_distance(pattern, text))
        <= int(error_rate * len(pattern))
    }
    assert actual == expected and len(expected) > 20


def test_flags_contaminated_documents_and_keeps_clean_ones(spark):
    first, second, third = (generate_text(seed, 30) for seed in (1, 2, 3))
    items = [
        (1, first),
        (1, first),
        (2, second),
        (None, third),
        (4, "ba"),
        (5, None),
        (6, second),
    ]
    benchmark_df = make_benchmark_df(spark, items)
    rows = [
        (1, f"{generate_text(10, 20_000)} {first}"),
        (2, second.upper().replace(" ", ",\n")),
        (3, f"{first[:60]}xyz{first[60:]} and {third}"),
        (4, first[: len(first) // 2] + generate_text(11, 50)),
        *[(5, first)] * 2,
        (6, None),
        (7, ""),
        (None, generate_text(12, 50)),
        (None, first),
    ]
    docs_df = documents(spark, rows)
    small_block_settings = LeakSettings(block_bytes=400)
    flags = collect_sorted_rows(
        decontamination.flag_contaminated(docs_df, benchmark_df, small_block_settings)
    )
    assert [
        (doc_id, list(map(tuple, leaks))) for doc_id, flagged, leaks in flags if flagged
    ] == [
        (None, [(1, 0)]),
        (1, [(1, 0)]),
        (2, [(2, 0), (6, 0)]),
        (3, [(None, 0), (1, 3)]),
        *[(5, [(1, 0)])] * 2,
    ]
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and len(flags) == len(rows)
    assert collect_sorted_rows(clean_df, "doc_id") == [(None,), (4,), (6,), (7,)]


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 30))]
    docs_df = documents(spark, rows)
    benchmark_df = make_benchmark_df(spark, rows)
    assert collect_sorted_rows(
        decontamination.flag_contaminated(docs_df, benchmark_df.limit(0))
    ) == [(1, False, [])]
    assert (
        collect_sorted_rows(
            decontamination.flag_contaminated(docs_df.limit(0), benchmark_df)
        )
        == []
    )
