"""Incremental suffix index of a corpus, stored as log-structured sorted levels.

Each new batch gets a suffix array, which is merge-scanned against the existing levels and then
stored as a new level. Levels of the same size class are merged (Bentley and Saxe, 1980), so there
are at most log2(n) levels and each suffix is rewritten at most log2(n) times.

The suffix arrays are sparse. Each window of ``match_bytes`` is represented by its minimizer: the
suffix starting in it whose first ``depth`` bytes have the lowest hash (winnowing; Schleimer et al.,
2003). Identical windows select the same suffix, so every long match appears as two suffixes with a
common prefix, while only about one position in 85 is stored.

Each level is a Parquet table, bucketed by prefix and sorted in suffix order within each bucket.
Scans and merges are therefore sort-merge joins that neither shuffle nor sort their inputs.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import count
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotmart.errors import SettingError
from depotmart.llm import corpus
from depotmart.llm.bucketed import BucketSpec
from depotmart.llm.buffers import (
    HASH_MULTIPLIER,
    CHUNK_BYTES,
    Texts,
    sliding_uint64,
    with_columns,
)
from depotmart.llm.corpus import IDENTITY_COLUMNS, IDENTITY_SCHEMA
from depotmart.operators.frames import union_all
from depotmart.session import configured, parallelism
from depotmart.sources import files
from depotmart.sources.scratch import ScratchSpace

# Location of a suffix: the windows it represents span ``size`` bytes of the document from
# ``start``, and the suffix begins at offset ``lead`` within that span.
LOCATION_COLUMNS = [*IDENTITY_COLUMNS, "start", "size", "lead"]
LOCATION_SCHEMA = f"{IDENTITY_SCHEMA}, start bigint, size bigint, lead bigint"

# ``shared`` flags all suffixes with a common prefix; ``first`` flags each prefix's representative.
_SUFFIX_ARRAY_SCHEMA = (
    f"{LOCATION_SCHEMA}, prefix binary, first boolean, shared boolean"
)
_MATCH_SCHEMA = f"{LOCATION_SCHEMA}, prefix_hash bigint"

SORTED_SCAN_CONF = {
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


@dataclass(frozen=True)
class MatchSettings:
    """Minimum match length (``match_bytes``) and suffix sort key length (``depth``), in bytes.

    ``depth`` does not affect results. A higher value makes the index larger but passes fewer short
    matches to the exact check.
    """

    match_bytes: int = 200
    depth: int = 32

    def __post_init__(self):
        if not 1 <= self.depth <= self.match_bytes:
            raise SettingError("depth must be between 1 and match_bytes")

    @property
    def max_lead(self) -> int:
        """Maximum offset of a minimizer within its window."""
        return self.match_bytes - self.depth


class IndexLevel(NamedTuple):
    """A stored suffix array and the number of distinct prefixes in it."""

    folder: str
    prefixes: int

    @property
    def size_class(self) -> int:
        return self.prefixes.bit_length()


class SuffixIndex:
    """Suffix index stored under ``root``, resumed from an earlier run if one exists.

    The settings and the number of ``buckets`` are fixed by the first batch. A batch is committed
    only once its manifest is written, so a failed batch can safely be retried. Levels superseded by
    a merge are deleted if this instance wrote them; older ones are left for the owner to clean up.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: MatchSettings = MatchSettings(),
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self.settings = settings
        self.buckets = buckets or parallelism(spark)
        self.levels: list[IndexLevel] = []
        self._matches: list[str] = []
        self._written: set[str] = set()
        num_batches = next(
            n for n in count() if not files.exists(spark, self._manifest(n + 1))
        )
        if num_batches:
            manifest = json.loads(
                files.read_text_file(spark, self._manifest(num_batches))
            )
            if manifest["settings"] != asdict(settings):
                raise SettingError(
                    f"the index at {root} was built with {manifest['settings']}"
                )
            self.buckets = manifest["buckets"]
            self._matches = manifest["matches"]
            self.levels = [IndexLevel(*level) for level in manifest["levels"]]

    @property
    def batches(self) -> int:
        """Number of committed batches."""
        return len(self._matches)

    def add(self, docs: DataFrame) -> None:
        """Index a batch of new documents and record prefix matches within it and with the index."""
        with configured(self.spark, corpus.LOW_DISK_USAGE_CONF | SORTED_SCAN_CONF):
            with ScratchSpace(self.spark) as scratch:
                runs_df = scratch.stage(build_sorted_runs(docs, self.settings))
                new_level = self._store(
                    _merge_runs(runs_df.filter("first"), self.buckets)
                )
                match_dfs = [
                    runs_df.filter("NOT first"),
                    self.read(new_level).filter("shared"),
                ]
                match_dfs += [
                    merge_scan(self.read(new_level), self.read(level))
                    for level in self.levels
                ]
                match_folder = f"matches-{uuid4().hex}"
                columns = [*LOCATION_COLUMNS, F.xxhash64("prefix").alias("prefix_hash")]
                union_all(df.select(columns) for df in match_dfs).write.parquet(
                    self._path(match_folder)
                )

            levels = list(self.levels)
            while levels and levels[-1].size_class <= new_level.size_class:
                new_level = self._store(
                    merge_levels(self.read(levels.pop()), self.read(new_level))
                )
        self._commit([*levels, new_level], [*self._matches, match_folder])

    def shared_suffixes(self, since: int = 0) -> DataFrame:
        """Return the ``LOCATION_COLUMNS`` of each suffix that shares its prefix with another.

        The result may contain duplicates. If ``since`` is given, only prefixes that occur in that
        batch (zero-based) or a later one are included.
        """
        shared_df = self._read_matches(self._matches)
        if since:
            recent_df = (
                self._read_matches(self._matches[since:])
                .select("prefix_hash")
                .distinct()
            )
            shared_df = shared_df.join(
                corpus.stage(recent_df), "prefix_hash", "left_semi"
            )
        return shared_df.select(LOCATION_COLUMNS)

    def read(self, level: IndexLevel) -> DataFrame:
        """Read a level's suffixes, exposing their bucketing and sort order to Spark."""
        return self._bucketing.read(
            self.spark, self._path(level.folder), _SUFFIX_ARRAY_SCHEMA
        )

    @property
    def _bucketing(self) -> BucketSpec:
        return BucketSpec(self.buckets, ["prefix"], ["prefix"])

    def _store(self, suffixes_df: DataFrame) -> IndexLevel:
        folder = f"level-{uuid4().hex}"
        self._written.add(folder)
        self._bucketing.write(suffixes_df, self._path(folder))
        stored_df = self.spark.read.schema(_SUFFIX_ARRAY_SCHEMA).parquet(
            self._path(folder)
        )
        return IndexLevel(folder, stored_df.filter("first").count())

    def _commit(self, levels: list[IndexLevel], match_folders: list[str]) -> None:
        manifest = {
            "settings": asdict(self.settings),
            "buckets": self.buckets,
            "levels": levels,
            "matches": match_folders,
        }
        files.create_text_file_atomically(
            self.spark, self._manifest(len(match_folders)), json.dumps(manifest)
        )
        self.levels, self._matches = levels, match_folders
        for folder in self._written - {level.folder for level in levels}:
            fs, path = files.resolve_path(self.spark, self._path(folder))
            fs.delete(path, True)
            self._written.remove(folder)

    def _read_matches(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(_MATCH_SCHEMA).parquet(*map(self._path, folders))

    def _manifest(self, batches: int) -> str:
        return self._path(f"manifest-{batches}.json")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"


def build_sorted_runs(docs: DataFrame, settings: MatchSettings) -> DataFrame:
    """Build a sparse suffix array for each Arrow batch of documents.

    Only the ``first`` suffix of each prefix needs to be shuffled, which limits skew: a passage that
    appears in every document contributes one row per run to its bucket.
    """
    texts_df = docs.select(*corpus.identity_columns(), corpus.text())
    return texts_df.mapInArrow(partial(_sort_suffixes, settings), _SUFFIX_ARRAY_SCHEMA)


def merge_scan(newer: DataFrame, older: DataFrame) -> DataFrame:
    """Return the representative suffixes from both arrays for each prefix they have in common."""
    joined_df = _key_by_prefix(newer, "newer").join(
        _key_by_prefix(older, "older"), "prefix"
    )
    return joined_df.select("prefix", F.inline(F.array("newer", "older")))


def merge_levels(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Merge two levels into one row per prefix. Their matches have already been recorded."""
    joined_df = _key_by_prefix(older, "older").join(
        _key_by_prefix(newer, "newer"), "prefix", "full"
    )
    merged_df = joined_df.select("prefix", F.coalesce("older", "newer").alias("place"))
    return merged_df.selectExpr("place.*", "prefix", "true AS first", "false AS shared")


def _key_by_prefix(suffixes_df: DataFrame, alias: str) -> DataFrame:
    return (
        suffixes_df.filter("first")
        .select("prefix", F.struct(*LOCATION_COLUMNS).alias(alias))
        .hint("merge")
    )


def _merge_runs(runs_df: DataFrame, buckets: int) -> DataFrame:
    prefix_window = Window.partitionBy("prefix").orderBy(*IDENTITY_COLUMNS, "start")
    is_first = F.row_number().over(prefix_window) == 1
    is_shared = (
        F.col("shared") | ~is_first | F.lead("start").over(prefix_window).isNotNull()
    )
    return runs_df.repartition(buckets, "prefix").withColumns(
        {"first": is_first, "shared": is_shared}
    )


def _sort_suffixes(
    settings: MatchSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = Texts.of(batch["text"])
        sampled = [
            (row_slice.start + doc_idx, start, size, lead)
            for row_slice, chunk in texts.runs()
            for doc_idx, start, size, lead in _sample_suffixes(chunk, settings)
            if len(doc_idx)
        ]
        if not sampled:
            continue
        doc_idx, start, size, lead = map(np.concatenate, zip(*sampled, strict=True))
        prefix_bytes = sliding_window_view(texts.data, settings.depth)[
            texts.offsets[doc_idx] + start + lead
        ]
        prefix = Texts(
            prefix_bytes.ravel(), np.arange(len(doc_idx) + 1) * settings.depth
        ).to_arrow()
        locations = with_columns(
            batch.select(IDENTITY_COLUMNS).take(doc_idx),
            start=start,
            size=size,
            lead=lead,
        )
        suffixes = with_columns(locations, prefix=prefix.cast(pa.binary())).sort_by(
            "prefix"
        )
        same_prefix = np.asarray(
            pc.equal(suffixes["prefix"][1:], suffixes["prefix"][:-1])
        )
        matches_prev = np.append(False, same_prefix)
        matches_next = np.append(same_prefix, False)
        yield with_columns(
            suffixes, first=~matches_prev, shared=matches_prev | matches_next
        )


def _sample_suffixes(
    texts: Texts, settings: MatchSettings
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the text index, start, size and lead of each run of windows with the same minimizer."""
    window_size = settings.match_bytes
    text_ends = texts.offsets[1:]
    # A window starting at or after this offset would extend past the end of its text.
    start_limits = np.maximum(text_ends - window_size + 1, texts.offsets[:-1])
    for base in range(0, len(texts.data) - window_size + 1, CHUNK_BYTES):
        minimizers = base + _select_minimizers(
            texts.data[base : base + CHUNK_BYTES + window_size - 1], settings
        )
        change_points = base + 1 + np.flatnonzero(minimizers[1:] != minimizers[:-1])
        bounds = np.concatenate((change_points, texts.offsets, start_limits))
        bounds = np.unique(bounds.clip(base, base + len(minimizers)))
        doc_idx = texts.owner(bounds[:-1])
        is_valid = bounds[:-1] < start_limits[doc_idx]
        doc_idx = doc_idx[is_valid]
        start = bounds[:-1][is_valid]
        stop = bounds[1:][is_valid]
        size = stop - start + window_size - 1
        yield doc_idx, start - texts.offsets[doc_idx], size, minimizers[
            start - base
        ] - start


def _select_minimizers(data: np.ndarray, settings: MatchSettings) -> np.ndarray:
    """Return the leftmost position with the lowest prefix hash in each window of ``data``."""
    words = sliding_uint64(data)
    num_positions = len(data) - settings.depth + 1
    rank = np.zeros(num_positions, np.uint64)
    for offset in range(0, settings.depth, 8):
        word = words[offset : offset + num_positions]
        excess_bytes = offset + 8 - settings.depth
        rank += (
            word & np.uint64(2 ** (64 - 8 * excess_bytes) - 1)
            if excess_bytes > 0
            else word
        )
        rank *= HASH_MULTIPLIER
    rank &= np.uint64(0xFFFFFFFF00000000)
    rank |= np.arange(num_positions, dtype=np.uint64)
    span = 0
    while span < settings.max_lead:
        step = min(span + 1, settings.max_lead - span)
        rank = np.minimum(rank[:-step], rank[step:])
        span = span + step
    return (rank & np.uint64(0xFFFFFFFF)).view(np.int64)
