import math
from itertools import combinations

from pyspark.sql import functions as F

from depotmart.llm import digests
from tests.llm.texts import documents, generate_text
from tests.support import collect_sorted_rows


def brute_force_digest(text: str | None) -> str:
    data = bytes(4) + (text or "").encode()
    counts = [0] * 128
    for exponent, pair in enumerate(combinations(range(4), 2), start=1):
        multiplier = pow(0x9E3779B97F4A7C15, exponent, 2**64)
        for pos in range(len(data) - 4):
            triplet = sum(data[pos + offset] << 8 * offset for offset in (*pair, 4))
            counts[triplet * multiplier % 2**64 >> 57] += 1
    quartiles = [sorted(counts)[rank] for rank in (31, 63, 95)]
    log_length = int(math.log(len(data) - 3, 1.2))
    header = bytes(
        [log_length, *(255 * q // max(quartiles[2], 1) for q in quartiles[:2])]
    )
    codes = "".join(str(sum(count > q for q in quartiles)) for count in counts)
    return f"{header.hex()}{int(codes, 4):064x}"


def brute_force_digest_distance(left: str, right: str) -> int:
    length_diff, *ratio_diffs = (
        abs(a - b) for a, b in zip(bytes.fromhex(left[:6]), bytes.fromhex(right))
    )
    code_diffs = (
        abs((int(left, 16) >> shift & 3) - (int(right, 16) >> shift & 3))
        for shift in range(0, 256, 2)
    )
    bucket_distance = sum(6 if diff == 3 else diff for diff in code_diffs)
    return (
        min(4 * length_diff, 48)
        + sum(min(diff // 8, 12) for diff in ratio_diffs)
        + bucket_distance
    )


def test_digests_match_brute_force(spark):
    texts = [
        generate_text(1, 300),
        generate_text(1, 300),
        generate_text(2, 25_000),
        "a",
        "b",
        "",
        None,
        "é" * 40,
        "\0\0",
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "a")]
    actual = digests.compute_document_digests(
        documents(spark, rows).coalesce(1)
    ).collect()
    assert list(map(tuple, actual)) == [
        (doc_id, brute_force_digest(text)) for doc_id, text in rows
    ]


def test_distance_matches_brute_force_and_is_bounded(spark):
    sample_digests = [
        brute_force_digest(generate_text(seed, 3**seed)) for seed in range(7)
    ] + ["0" * 70, "f" * 70]
    pairs = [(left, right) for left in sample_digests for right in sample_digests] + [
        (sample_digests[0], None)
    ]
    df = spark.createDataFrame(pairs, "a string, b string")
    df = df.select(digests.digest_distance(F.col("a"), F.col("b")))
    actual = [row[0] for row in df.collect()]
    assert actual == [
        *(brute_force_digest_distance(*pair) for pair in pairs[:-1]),
        None,
    ]
    assert max(actual[:-1]) == digests.MAX_DIGEST_DISTANCE


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text = generate_text(1, 600)
    replacement = generate_text(2, 600)
    edits = [
        (n_chars, text[: len(text) - n_chars] + replacement[:n_chars])
        for n_chars in (0, 40, 1500, len(text))
    ]
    edited_df = spark.createDataFrame(edits, "cut int, text string")
    similarity = digests.digest_similarity(
        digests.digest(F.lit(text)), digests.digest(F.col("text"))
    )
    identical, small_edit, large_edit, replaced = (
        row[1] for row in collect_sorted_rows(edited_df.select("cut", similarity))
    )
    assert 1 == identical > small_edit > large_edit > replaced > 0


def test_empty_table(spark):
    assert digests.compute_document_digests(documents(spark, [])).collect() == []
