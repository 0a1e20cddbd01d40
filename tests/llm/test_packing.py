import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from depotmart.llm import packing
from depotmart.llm.packing import PackingSettings
from depotmart.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.texts import documents, generate_text

BYTE_BPE = resolve_tokenizer_path("byte_bpe_50k.json")
FRAGMENTS = [*" \n\t\x1c\x85\xa0 　'.1é水🙂s", "  ", "'ll", " the", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def validate_and_count_tokens(rows, capacity: int) -> list[int]:
    """Return each sequence's token count, asserting its pieces are contiguous and within capacity."""
    token_counts = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    assert max(token_counts.values()) <= capacity
    return list(token_counts.values())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
@example(" " * 1_100_000 + "x")
def test_encoder_matches_reference_tokenizer(encoders, text):
    encoder, tokenizer = encoders
    assert (
        encoder.encode(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_encoder_and_tokenizer_agree_on_character_classes():
    encoder = Encoder(Path(BYTE_BPE).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x34000)])
    text = "".join(f"{character}'s\n\n{character}" for character in characters)
    assert encoder.encode(text).tolist() == tokenizer.encode(text).ids


def test_best_fit_selects_tightest_bin():
    assert packing.best_fit_decreasing(np.array([1, 4, 7, 5]), 10).tolist() == [
        1,
        1,
        0,
        1,
    ]


def test_layout_covers_every_token_exactly_once(spark):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    texts = [generate_text(seed, 25 * seed) for seed in range(40)]
    texts += [
        generate_text(99, 180_000),
        " a" * 2047,
        " a" * 2048,
        " a" * 4095,
        None,
        "same",
        "same",
    ]
    rows = packing.pack_layout(
        documents(spark, enumerate(texts)).coalesce(1), BYTE_BPE
    ).collect()
    for doc_id, text in enumerate(texts):
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        boundaries = [0, *reversed(range(len(token_ids), 0, -2048))]
        assert sorted(row[1:5] for row in rows if row.doc_id == doc_id) == [
            (piece_idx, start, end - start, zlib.crc32(token_ids[start:end]))
            for piece_idx, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    token_counts = validate_and_count_tokens(rows, 2048)
    assert len(token_counts) <= sum(token_counts) / 2048 + 2


def test_tree_packing_merges_underfilled_leaf_bins(spark):
    rng = random.Random(1)
    lengths = [(item_id, rng.randint(1, 12)) for item_id in range(500)]
    pieces_df = spark.createDataFrame(
        lengths, schema := "item bigint, length int"
    ).repartition(40)
    small_node_settings = PackingSettings(capacity=1000, node_items=16, fan_in=4)
    sequences = packing.pack_pieces(
        pieces_df, iter, schema, small_node_settings
    ).collect()
    assert (
        sorted(tuple(piece) for sequence in sequences for piece in sequence.pieces)
        == lengths
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences) <= 5
    for sequence in sequences:
        end_offsets = np.cumsum([piece.length for piece in sequence.pieces]).tolist()
        assert (
            sequence.offsets == [0, *end_offsets[:-1]]
            and sequence.n_tokens == end_offsets[-1] <= 1000
        )


def test_sequences_contain_token_ids_of_their_pieces(spark):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    rows = [
        (1, generate_text(1, 70)),
        (2, generate_text(2, 5)),
        (2, generate_text(2, 5)),
        (None, generate_text(3, 9)),
        (4, None),
    ]
    token_ids = {
        doc_id: tokenizer.encode(text or "").ids + [7] for doc_id, text in rows
    }
    docs_df = documents(spark, rows)
    sequences = packing.pack_sequences(
        docs_df, BYTE_BPE, 7, PackingSettings(capacity=64)
    ).collect()
    for sequence in sequences:
        pieces = zip(sequence.doc_ids, sequence.starts, sequence.lengths)
        assert sequence.ids == [
            n
            for doc_id, start, length in pieces
            for n in token_ids[doc_id][start : start + length]
        ]
        assert len(sequence.ids) == sequence.n_tokens <= 64
    assert sum(sequence.n_tokens for sequence in sequences) == sum(
        len(token_ids[doc_id]) for doc_id, _ in rows
    )


def test_empty_table(spark):
    assert packing.pack_layout(documents(spark, []), BYTE_BPE).collect() == []
