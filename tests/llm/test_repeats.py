import random
from collections import Counter
from itertools import groupby

import pytest

from depotmart.errors import SettingError
from depotmart.llm import corpus, repeats
from depotmart.llm.suffix_index import (
    SORTED_SCAN_CONF,
    MatchSettings,
    SuffixIndex,
    merge_levels,
    merge_scan,
)
from depotmart.session import configured
from tests.llm.texts import documents, generate_text
from tests.support import get_query_plan, collect_sorted_rows


def brute_force_spans(
    texts: list[str | None], window_size: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    windows_by_doc = [
        [data[pos : pos + window_size] for pos in range(len(data) - window_size + 1)]
        for data in encoded
    ]
    window_counts = Counter(window for windows in windows_by_doc for window in windows)
    spans = []
    for data, windows in zip(encoded, windows_by_doc):
        covered = bytearray(len(data))
        for pos, window in enumerate(windows):
            if window_counts[window] > 1:
                covered[pos : pos + window_size] = b"\1" * window_size
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(data)), covered.__getitem__)
            if is_covered
        ]
        spans.append([(run[0], run[-1] + 1) for run in runs])
    return spans


def collect_spans_by_id(docs_df, spans_df) -> dict[int, list[tuple[int, int]]]:
    rows = (
        corpus.with_identity(docs_df).join(spans_df, corpus.IDENTITY_COLUMNS).collect()
    )
    return {row.doc.doc_id: list(map(tuple, row.spans)) for row in rows}


def test_removal_matches_brute_force(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 30_000)
    ascii_text = "".join(random.Random(3).choices("abcdefgh", k=400))
    texts = [
        f"{generate_text(4, 40)} {passage} {generate_text(5, 40)}",
        passage + generate_text(6, 10),
        long_text,
        long_text[50_000:60_000],
        *[generate_text(7, 80)] * 3,
        f"{generate_text(8, 50)}|{generate_text(9, 5)}|{generate_text(8, 50)}",
        *(f"{sep}{ascii_text[:200]}{sep}{ascii_text[200:399]}{sep}" for sep in "12"),
        "a" * 201,
        "b" * 200,
        "xyz" * 3000,
        # The first two would match the third if matches could cross document boundaries.
        *(
            generate_text(10, 50)[:140],
            generate_text(10, 50)[140:],
            generate_text(10, 50),
        ),
        *("short", "short", "", None),
    ]
    docs_df = documents(spark, enumerate(texts))
    actual = {
        row.doc_id: row for row in repeats.compute_repeat_removals(docs_df).collect()
    }
    expected = brute_force_spans(texts, 200)
    assert expected[8] == [(1, 201)] and expected[10:12] == [[(0, 201)], []]
    assert len(actual) == len(texts)
    for doc_id, (text, spans) in enumerate(zip(texts, expected)):
        data = bytearray((text or "").encode())
        assert (actual[doc_id].n_bytes, list(map(tuple, actual[doc_id].spans))) == (
            len(data),
            spans,
        )
        for start, end in reversed(spans):
            del data[start:end]
        assert actual[doc_id].kept == data


def test_skewed_groups_are_split_without_losing_matches(spark, tmp_path):
    rng = random.Random(11)
    texts = [
        "".join(rng.choices("ab", [3, 1], k=rng.randint(0, 150))) for _ in range(150)
    ]
    docs_df = documents(spark, enumerate(texts))
    index = SuffixIndex(spark, tmp_path, MatchSettings(match_bytes=20, depth=3))
    index.add(docs_df)
    expected = {
        doc_id: spans
        for doc_id, spans in enumerate(brute_force_spans(texts, 20))
        if spans
    }
    assert len(expected) > 50
    assert (
        collect_spans_by_id(
            docs_df, repeats.find_repeated_spans(index, docs_df, group_rows=8)
        )
        == expected
    )


def test_index_updates_incrementally_and_merges_levels_geometrically(spark, tmp_path):
    early_passage = generate_text(20, 60)
    late_passage = generate_text(21, 60)
    endings = [
        f"{early_passage}|{late_passage}",
        early_passage,
        generate_text(22, 60),
        late_passage,
    ]
    texts = [
        f"{generate_text(30 + batch, 1100)}{batch}{ending}"
        for batch, ending in enumerate(endings)
    ]
    docs_df = documents(spark, enumerate(texts))
    levels = []
    for batch in range(4):
        index = SuffixIndex(spark, tmp_path, buckets=3)
        index.add(docs_df.filter(f"doc_id = {batch}"))
        levels.append(list(index.levels))
    assert list(map(len, levels)) == [1, 1, 2, 1] and index.batches == 4

    all_spans = brute_force_spans(texts, 200)
    incremental_spans = collect_spans_by_id(
        docs_df, repeats.find_repeated_spans(index, docs_df, since=3)
    )
    assert incremental_spans == {0: all_spans[0][1:], 3: all_spans[3]}

    with configured(spark, SORTED_SCAN_CONF):
        for merge_fn in (merge_scan, merge_levels):
            plan = get_query_plan(merge_fn(*map(index.read, levels[2])))
            assert (
                "SortMergeJoin" in plan
                and "Exchange" not in plan
                and "Sort [" not in plan
            )
    with pytest.raises(SettingError):
        SuffixIndex(spark, tmp_path, MatchSettings(match_bytes=100))


def test_stripping_preserves_valid_utf8_and_columns(spark):
    passage = generate_text(40, 60)
    duplicate_text = generate_text(41, 60)
    # The two accented letters share their first UTF-8 byte, so the span ends inside a character.
    rows = [(1, f"one{passage}é!"), (None, f"two{passage}è?"), (None, passage)]
    rows += [(4, None), (5, "")]
    docs_df = documents(spark, [*rows, (6, duplicate_text), (6, duplicate_text)])
    stripped_df = repeats.strip_repeated_passages(docs_df, batches=2)
    assert stripped_df.columns == docs_df.columns
    assert collect_sorted_rows(stripped_df, "doc_id", "text", "spans") == [
        (doc_id, text, "extra")
        for doc_id, text in [
            (None, "two?"),
            (1, "one!"),
            (4, None),
            (5, ""),
            (6, duplicate_text),
            (6, duplicate_text),
        ]
    ]


def test_empty_table(spark):
    assert (
        repeats.compute_repeat_removals(documents(spark, []), batches=2).collect() == []
    )
