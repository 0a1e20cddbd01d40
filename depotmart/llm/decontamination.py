"""Detect benchmark items that have leaked into documents, using approximate substring matching.

Items and documents are lowercased, and each run of ASCII whitespace or punctuation is collapsed to
one space. An item of m bytes matches a substring of a document if they differ by at most
k = floor(m * ``error_rate``) byte insertions, deletions or substitutions. If the item is split into
k + 1 pieces, at least one must match exactly, so an exact search for the pieces finds every
candidate. Candidates are then verified with Myers' algorithm.

Verification has two steps (Navarro and Baeza-Yates, 1999). By the same pigeonhole argument, some
section of g consecutive pieces has at most g - 1 edits. Sections fit in a machine word, so false
positives are filtered out in bulk before any full item is compared.

Null and empty texts never match. A null ``item_id`` is reported as null, and a duplicate one is
reported once with its minimum distance. Duplicate documents get the same result. Long texts and
items are not truncated, extra columns are ignored regardless of name, and empty input produces no
leaks.
"""

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotmart.errors import SettingError
from depotmart.llm import corpus
from depotmart.llm.buffers import (
    Texts,
    bounded_slices,
    sizes_to_offsets,
    concat_ranges,
    with_columns,
)
from depotmart.llm.corpus import IDENTITY_COLUMNS, IDENTITY_SCHEMA
from depotmart.llm.edit_distance import (
    WORD_BITS,
    min_substring_distance,
    min_substring_distances,
)
from depotmart.operators.frames import union_all

_LEAK_SCHEMA = f"{IDENTITY_SCHEMA}, item_id bigint, distance bigint"
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

_PIECES_PER_SECTION = 4
_SEARCH_BATCH_BYTES = 1 << 21
_HIT_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class LeakSettings:
    """Leak detection settings. ``error_rate`` is the maximum number of edits per byte of an item.

    Items shorter than ``min_bytes``, such as "yes", are skipped because they match by chance. The
    benchmark is sent to tasks in blocks of about ``block_bytes``, with one corpus scan per block.
    """

    error_rate: float = 0.1
    min_bytes: int = 20
    block_bytes: int = 1 << 20

    def __post_init__(self):
        if not 0 <= self.error_rate < 1 or self.min_bytes < 1:
            raise SettingError(
                "error_rate must be from 0 to below 1, and min_bytes positive"
            )


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the identity columns, ``item_id`` and edit ``distance`` of each document-item match."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("bigint"), corpus.text()
    ).distinct()
    total_bytes = items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_blocks = -(-total_bytes // settings.block_bytes)
    texts_df = docs_df.select(*corpus.identity_columns(), corpus.text())
    leak_dfs = []
    for block in range(num_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        matcher = ItemMatcher(block_df.collect(), settings)
        leak_dfs.append(
            corpus.stage(texts_df.mapInArrow(matcher.search_batches, _LEAK_SCHEMA))
        )
    return (
        union_all(leak_dfs)
        .groupBy(*IDENTITY_COLUMNS, "item_id")
        .agg(F.min("distance").alias("distance"))
    )


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``leaks`` (``item_id``, ``distance``) for each row."""
    leaks = F.sort_array(F.collect_list(F.struct("item_id", "distance"))).alias("leaks")
    leaks = (
        find_leaks(docs_df, benchmark_df, settings).groupBy(IDENTITY_COLUMNS).agg(leaks)
    )
    joined_df = docs_df.select(corpus.doc_id(), *corpus.identity_columns()).join(
        leaks, IDENTITY_COLUMNS, "left"
    )
    return joined_df.select(
        "doc_id",
        F.col("leaks").isNotNull().alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the rows of ``docs_df`` that contain no benchmark item."""
    contaminated_df = corpus.stage(
        find_leaks(docs_df, benchmark_df, settings).select(IDENTITY_COLUMNS).distinct()
    )
    return (
        corpus.with_identity(docs_df)
        .join(contaminated_df, IDENTITY_COLUMNS, "left_anti")
        .select("doc.*")
    )


def normalize(text: str) -> bytes:
    """Lowercase and encode ``text``, collapsing ASCII whitespace and punctuation to single spaces."""
    return b" ".join(text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split())


class ItemMatcher:
    """Matches a block of benchmark items using an Aho-Corasick automaton built from their pieces.

    A piece can occur more than once. ``_places`` has one row per occurrence, grouped by piece: the
    item index, the offset of the piece's last byte in that item, the same two values for the
    section, and the section's maximum edit distance.
    """

    def __init__(self, items: Iterable[tuple[int | None, str]], settings: LeakSettings):
        ids_by_pattern = defaultdict(list)
        for item_id, text in items:
            if len(pattern := normalize(text)) >= settings.min_bytes:
                ids_by_pattern[pattern].append(item_id)
        self._patterns = list(ids_by_pattern)
        self._ids = list(ids_by_pattern.values())
        self._budgets = [
            int(len(pattern) * settings.error_rate) for pattern in self._patterns
        ]
        self._sections: list[bytes] = []
        postings = defaultdict(list)
        for item_idx, (pattern, max_edits) in enumerate(
            zip(self._patterns, self._budgets, strict=True)
        ):
            for bounds in _section_boundaries(len(pattern), max_edits + 1):
                for start, end in pairwise(bounds):
                    posting = (
                        item_idx,
                        end - 1,
                        len(self._sections),
                        end - 1 - bounds[0],
                        len(bounds) - 2,
                    )
                    postings[pattern[start:end]].append(posting)
                self._sections.append(pattern[bounds[0] : bounds[-1]][:WORD_BITS])
        self._places = np.array(
            [posting for group in postings.values() for posting in group], np.int64
        )
        self._first_place = sizes_to_offsets(list(map(len, postings.values())))
        self._automaton = ahocorasick.Automaton()
        for piece_idx, piece in enumerate(postings):
            self._automaton.add_word(piece.decode("latin-1"), piece_idx)
        self._automaton.make_automaton()

    def search_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Search batches of documents, yielding each match's identity, item id and distance."""
        for batch in batches:
            for row_slice, chunk in Texts.of(batch["text"]).runs(_SEARCH_BATCH_BYTES):
                if leaks := list(self.search(chunk.decoded())):
                    doc_idx, item_id, distance = (
                        pa.array(column, pa.int64()) for column in zip(*leaks)
                    )
                    matched_docs = batch.select(IDENTITY_COLUMNS)[row_slice].take(
                        doc_idx
                    )
                    yield with_columns(matched_docs, item_id=item_id, distance=distance)

    def search(self, texts: list[str]) -> Iterator[tuple[int, int | None, int]]:
        """Yield the text index, item id and edit distance for each matching region of a text."""
        if not self._patterns:
            return
        texts = list(map(normalize, texts))
        candidate_starts = defaultdict(set)
        for doc_idx, item_idx, start in self._candidates(texts):
            candidate_starts[doc_idx, item_idx].add(start)
        for (doc_idx, item_idx), starts in candidate_starts.items():
            pattern = self._patterns[item_idx]
            max_edits = self._budgets[item_idx]
            for start, end in _merge_search_regions(
                sorted(starts), max_edits, len(pattern) + max_edits
            ):
                distance = min_substring_distance(
                    pattern, texts[doc_idx][max(start, 0) : end]
                )
                if distance <= max_edits:
                    yield from (
                        (doc_idx, item_id, distance) for item_id in self._ids[item_idx]
                    )

    def _candidates(self, texts: list[bytes]) -> Iterator[list[int]]:
        """Yield text index, item index and estimated start for piece hits whose section matches."""
        concatenated = b"".join(texts)
        text_buffer = Texts(
            np.frombuffer(concatenated, np.uint8),
            sizes_to_offsets(list(map(len, texts))),
        )
        hits = np.fromiter(
            self._automaton.iter(concatenated.decode("latin-1")),
            np.dtype((np.int64, 2)),
        )
        max_shift = _PIECES_PER_SECTION - 1
        window_size = max(map(len, self._sections)) + 2 * max_shift
        padding = window_size + max(map(len, self._patterns))
        windows = sliding_window_view(np.pad(text_buffer.data, padding), window_size)
        posting_starts = self._first_place[hits[:, 1]]
        counts = np.diff(self._first_place)[hits[:, 1]]
        for hit_slice in bounded_slices(counts, _HIT_BATCH_SIZE):
            last_byte = np.repeat(hits[hit_slice, 0], counts[hit_slice])
            postings = self._places[
                concat_ranges(posting_starts[hit_slice], counts[hit_slice])
            ]
            item_idx, item_offset, section_idx, section_offset, max_edits = postings.T
            unique_sections, pattern_indices = np.unique(
                section_idx, return_inverse=True
            )
            hit_windows = windows[padding + last_byte - section_offset - max_shift]
            patterns = [self._sections[idx] for idx in unique_sections]
            is_match = (
                min_substring_distances(patterns, pattern_indices, hit_windows)
                <= max_edits
            )
            doc_idx = text_buffer.owner(last_byte)
            candidates = np.column_stack(
                (
                    doc_idx,
                    item_idx,
                    last_byte - item_offset - text_buffer.offsets[doc_idx],
                )
            )
            yield from candidates[is_match].tolist()


def _section_boundaries(length: int, num_pieces: int) -> Iterator[list[int]]:
    """Split a pattern evenly into pieces and sections, and yield each section's piece boundaries.

    Each section either fits in a machine word or contains a single piece.
    """
    bounds = [length * piece // num_pieces for piece in range(num_pieces + 1)]
    max_section_pieces = min(
        max(WORD_BITS // -(-length // num_pieces), 1), _PIECES_PER_SECTION
    )
    num_sections = -(-num_pieces // max_section_pieces)
    for first, last in pairwise(
        num_pieces * section // num_sections for section in range(num_sections + 1)
    ):
        yield bounds[first : last + 1]


def _merge_search_regions(
    starts: list[int], before: int, after: int
) -> list[list[int]]:
    """Expand sorted positions into intervals and merge those that overlap."""
    regions: list[list[int]] = []
    for start in starts:
        if regions and start - before <= regions[-1][1]:
            regions[-1][1] = start + after
        else:
            regions.append([start - before, start + after])
    return regions
