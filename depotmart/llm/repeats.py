"""Exact substring deduplication, following Lee et al., "Deduplicating Training Data" (2022).

A byte is removed if it lies in a window of ``match_bytes`` whose content also occurs at any other
position, in another document or the same one, overlapping or not. All occurrences are removed.

The suffix index finds the candidate segments that may contain such a window. Only those segments
are compared byte for byte, by sorting the bytes before and after their shared substring.

A null text is treated as empty, and a text shorter than one window is unchanged. A null id is
treated like any other id. Rows with the same id and text count as one document rather than as
repeats of each other, and all get the same result. Long texts are searched in full, extra columns
are ignored regardless of their names, and empty input produces empty output.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotmart.llm import corpus
from depotmart.llm.bucketed import BucketSpec
from depotmart.llm.buffers import Texts, align_batches_to_groups, with_columns
from depotmart.llm.corpus import IDENTITY_COLUMNS, IDENTITY_SCHEMA
from depotmart.llm.suffix_index import (
    LOCATION_COLUMNS,
    LOCATION_SCHEMA,
    MatchSettings,
    SuffixIndex,
)
from depotmart.operators.frames import with_columns_no_pushdown, spread, union_all
from depotmart.session import parallelism
from depotmart.sources import files
from depotmart.sources.scratch import ScratchSpace

DEFAULT_NUM_BATCHES = 4

# A group with more segments than this is split until each subgroup is small or all identical.
GROUP_ROWS = 1024
_SPLIT_FACTOR = 4
_SEGMENT_BATCH_SIZE = 50_000

_SEGMENT_SCHEMA = f"{LOCATION_SCHEMA}, stretch binary, repeated boolean"
_SPAN_SCHEMA = f"{IDENTITY_SCHEMA}, start bigint, size bigint"


def compute_repeat_removals(
    docs: DataFrame,
    settings: MatchSettings = MatchSettings(),
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal removed ``spans`` and ``kept`` bytes.

    Documents are hash-partitioned into ``batches`` batches, which are indexed sequentially. Using
    more batches shrinks the largest indexing shuffle without changing the result.
    """
    joined = _join_spans(
        *_find_corpus_repeats(docs.select("doc_id", "text"), settings, batches)
    )
    joined = joined.select("doc.doc_id", "doc.text", "spans")
    return joined.select(
        corpus.doc_id(),
        F.octet_length(corpus.text()).cast("bigint").alias("n_bytes"),
        "spans",
        F.arrow_udf(_remove_spans_from_bytes, "binary")(
            corpus.text().cast("binary"), "spans"
        ).alias("kept"),
    )


def strip_repeated_passages(
    docs: DataFrame,
    settings: MatchSettings = MatchSettings(),
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Return ``docs`` with repeated passages removed from ``text``; see ``remove_spans``."""
    return _cut(*_find_corpus_repeats(docs, settings, batches))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``docs`` with the spans from ``find_repeated_spans`` removed from ``text``.

    A character is removed entirely if any of its bytes is, and a document left with no characters
    is dropped. Rows without spans are unchanged, including those with null text.
    """
    return _cut(corpus.with_identity(docs), spans)


def find_repeated_spans(
    index: SuffixIndex, docs: DataFrame, since: int = 0, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Return the maximal repeated byte ``spans`` (``start``, ``end``) of each document that has any.

    ``docs`` must contain every indexed document, because the index stores no text. ``since`` limits
    the search to repeats involving that batch or later ones; the other occurrence can be in any batch.
    """
    return _verify_candidates(
        corpus.with_identity(docs), _places(index, since), index.settings, group_rows
    )


def _find_corpus_repeats(
    docs: DataFrame, settings: MatchSettings, batches: int
) -> tuple[DataFrame, DataFrame]:
    """Return the keyed documents and their spans. Bucketing lets both joins share one text shuffle."""
    spark = docs.sparkSession
    keyed_docs = corpus.with_identity(docs).withColumn(
        "batch", F.pmod("doc_hash", F.lit(batches))
    )
    bucket_spec = BucketSpec(parallelism(spark), IDENTITY_COLUMNS, ["batch"])
    path = files.qualify_path(spark, ScratchSpace(spark).new_path())
    bucket_spec.write(spread(keyed_docs, IDENTITY_COLUMNS), path)
    keyed_docs = bucket_spec.read(spark, path, keyed_docs.schema.toNullable().toDDL())
    with ScratchSpace(spark) as scratch:
        with ScratchSpace(spark) as index_scratch:
            index = SuffixIndex(spark, index_scratch.new_path(), settings)
            for batch_id in range(batches):
                index.add(
                    keyed_docs.filter(F.col("batch") == batch_id).select(
                        "doc.doc_id", "doc.text"
                    )
                )
            candidates = corpus.stage(_places(index), scratch)
        return keyed_docs, _verify_candidates(
            keyed_docs, candidates, settings, GROUP_ROWS
        )


def _places(index: SuffixIndex, since: int = 0) -> DataFrame:
    locations = F.sort_array(F.collect_set(F.struct("start", "size", "lead"))).alias(
        "places"
    )
    return index.shared_suffixes(since).groupBy(IDENTITY_COLUMNS).agg(locations)


def _verify_candidates(
    keyed_docs: DataFrame,
    candidates: DataFrame,
    settings: MatchSettings,
    group_rows: int,
) -> DataFrame:
    """Check the candidate shared-suffix locations against the text and return the repeated spans."""
    texts = keyed_docs.select(*IDENTITY_COLUMNS, "doc.text").dropDuplicates(
        IDENTITY_COLUMNS
    )
    segments = texts.join(candidates, IDENTITY_COLUMNS).mapInArrow(
        _extract_segments, _SEGMENT_SCHEMA
    )
    with ScratchSpace(keyed_docs.sparkSession) as scratch:
        duplicates, unverified = _group_segments(
            segments, settings, group_rows, scratch
        )
        grouped = spread(unverified, ["group"]).sortWithinPartitions("group")
        windows = grouped.mapInArrow(
            partial(_find_repeated_windows, settings), _SPAN_SCHEMA
        )
        return corpus.stage(
            _merge_overlapping_spans(windows.union(duplicates.select(windows.columns)))
        )


def _join_spans(keyed_docs: DataFrame, spans: DataFrame) -> DataFrame:
    joined = keyed_docs.join(spans, IDENTITY_COLUMNS, "left")
    return joined.select("doc", F.coalesce("spans", F.array()).alias("spans"))


def _cut(keyed_docs: DataFrame, spans: DataFrame) -> DataFrame:
    affected_text = F.when(F.size("spans") > 0, F.col("doc.text").cast("binary"))
    kept_text = F.arrow_udf(_remove_spans_from_text, "string")(affected_text, "spans")
    df = with_columns_no_pushdown(
        _join_spans(keyed_docs, spans), {"kept": kept_text}
    ).filter("NOT kept <=> ''")
    updated_doc = F.col("doc").withField("text", F.coalesce("kept", "doc.text"))
    return df.select(updated_doc.alias("doc")).select("doc.*")


def _group_segments(
    segments: DataFrame, settings: MatchSettings, group_rows: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the known duplicate segments, and small groups that co-locate equal windows.

    A window's ``lead`` is the offset of the indexed suffix within it. Windows with similar leads
    share more bytes than just that suffix's prefix, so an oversized group is split into narrower
    bands of leads and regrouped on the longer shared substring.
    """
    duplicates, unverified, band_width = [], [], 1
    while band_width <= settings.max_lead:
        band_width *= _SPLIT_FACTOR
    while True:
        segments = corpus.stage(
            segments.withColumn("group", _group_key(band_width, settings)), scratch
        )
        duplicates.append(segments.filter("repeated"))
        candidates = segments.filter("group IS NOT NULL")
        group_sizes = candidates.groupBy("group").count()
        oversized = corpus.stage(
            group_sizes.filter(F.col("count") > group_rows), scratch
        )
        if band_width == 1 or oversized.isEmpty():
            return union_all(duplicates), union_all([*unverified, candidates])
        unverified.append(candidates.join(oversized, "group", "left_anti"))
        band_width //= _SPLIT_FACTOR
        subsegments = _split_segments(
            candidates.join(oversized, "group", "left_semi"), band_width, settings
        )
        segments = subsegments.mapInArrow(
            partial(map, _mark_duplicate_segments), _SEGMENT_SCHEMA
        )


def _group_key(band_width: int, settings: MatchSettings) -> Column:
    """Hash the bytes shared by every window in the segment's band of leads."""
    lead = F.col("lead")
    low = lead - lead % band_width
    high = F.least(low + band_width - 1, F.lit(settings.max_lead))
    shared_bytes = F.substring(
        "stretch", lead - low + 1, settings.match_bytes - (high - low)
    )
    return F.when(F.col("stretch").isNotNull(), F.xxhash64(low, shared_bytes))


def _split_segments(
    segments: DataFrame, band_width: int, settings: MatchSettings
) -> DataFrame:
    """Split each segment into one subsegment per band of ``band_width`` leads."""
    first_lead = F.col("lead")
    last_lead = first_lead - (F.col("size") - settings.match_bytes)
    band_starts = F.sequence(
        last_lead - last_lead % band_width, first_lead, F.lit(band_width)
    )
    lead = F.least(first_lead, F.col("low") + band_width - 1)
    size = lead - F.greatest(last_lead, "low") + settings.match_bytes
    columns = {
        "start": F.col("start") + first_lead - lead,
        "size": size,
        "lead": lead,
        "stretch": F.substring("stretch", first_lead - lead + 1, size),
    }
    return (
        segments.withColumn("low", F.explode(band_starts))
        .withColumns(columns)
        .select(*LOCATION_COLUMNS, "stretch")
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(*IDENTITY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("end", F.col("start") + F.col("size"))
        .withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy(*IDENTITY_COLUMNS, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(IDENTITY_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = Texts.of(batch["text"])
        data = memoryview(texts.data)
        doc_idx = pc.list_parent_indices(batch["places"]).to_numpy()
        start, size, lead = map(np.asarray, batch["places"].flatten().flatten())
        locations = with_columns(
            batch.select(IDENTITY_COLUMNS).take(doc_idx),
            start=start,
            size=size,
            lead=lead,
        )
        bounds = texts.offsets[doc_idx, None] + np.column_stack((start, start + size))
        for offset in range(0, len(locations), _SEGMENT_BATCH_SIZE):
            batch_slice = slice(offset, offset + _SEGMENT_BATCH_SIZE)
            segment_bytes = [
                bytes(data[begin:end]) for begin, end in bounds[batch_slice].tolist()
            ]
            yield _mark_duplicate_segments(
                with_columns(locations[batch_slice], stretch=segment_bytes)
            )


def _mark_duplicate_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Mark identical segments as ``repeated``. Only the first keeps its bytes, for later comparison."""
    codes = segments["stretch"].dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    is_first = first_indices[codes] == np.arange(len(codes))
    segment_bytes = pc.if_else(is_first, segments["stretch"], None)
    return with_columns(segments, stretch=segment_bytes, repeated=counts[codes] > 1)


class _SortedByteRows:
    """Lexicographically sorted byte rows with their longest common prefix (LCP) array."""

    def __init__(self, rows: np.ndarray):
        rows = np.ascontiguousarray(rows)
        order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel())
        rows = rows[order]
        mismatches = rows[1:] != rows[:-1]
        lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1])
        self._rank = np.argsort(order)
        self._common = np.append(0, lcp)
        self.longest_match = np.maximum(self._common, np.append(lcp, 0))[self._rank]

    def classes(self, rows: np.ndarray, prefix_length: int) -> np.ndarray:
        """Return a class id for each index in ``rows``, equal where the first ``prefix_length`` bytes match."""
        return np.cumsum(self._common < prefix_length)[self._rank[rows]]


def _find_repeated_windows(
    settings: MatchSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spans of repeated windows. Windows are equal if they match on both sides of the suffix start."""
    window_size = settings.match_bytes
    for batch in align_batches_to_groups(batches, "group"):
        segments = Texts.of(batch["stretch"])
        start = batch["start"].to_numpy()
        first_lead = batch["lead"].to_numpy()
        suffix_pos = segments.offsets[:-1] + first_lead
        windows = sliding_window_view(np.pad(segments.data, window_size), window_size)
        before = _SortedByteRows(windows[suffix_pos][:, ::-1])
        after = _SortedByteRows(windows[suffix_pos + window_size])
        min_leads = np.maximum(
            first_lead - (segments.sizes - window_size),
            window_size - after.longest_match,
        )
        max_leads = np.minimum(first_lead, before.longest_match)

        is_repeated = np.zeros((len(batch), settings.max_lead + 1), bool)
        for lead in range(settings.max_lead + 1):
            rows = np.flatnonzero((min_leads <= lead) & (lead <= max_leads))
            window_keys = before.classes(rows, lead) << 32 | after.classes(
                rows, window_size - lead
            )
            _, inverse, counts = np.unique(
                window_keys, return_inverse=True, return_counts=True
            )
            is_repeated[rows, lead] = counts[inverse] > 1

        row_idx, run_edges = np.nonzero(
            np.diff(is_repeated, axis=1, prepend=False, append=False)
        )
        row_idx = row_idx[::2]
        low = run_edges[::2]
        high = run_edges[1::2] - 1
        yield with_columns(
            batch.select(IDENTITY_COLUMNS).take(row_idx),
            start=start[row_idx] + first_lead[row_idx] - high,
            size=high - low + window_size,
        )


def _slices_outside_spans(text: bytes, spans: list[dict[str, int]]) -> list[bytes]:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return [text[start:end] for start, end in zip(starts, ends, strict=True)]


def _remove_spans_from_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    parts = (
        _slices_outside_spans(text.as_py(), doc_spans.as_py())
        for text, doc_spans in zip(texts, spans, strict=True)
    )
    return pa.array(map(b"".join, parts), pa.binary())


def _remove_spans_from_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def strip_spans(text: pa.Scalar, doc_spans: pa.Scalar) -> str | None:
        if not text.is_valid:
            return None
        parts = _slices_outside_spans(text.as_py(), doc_spans.as_py())
        return "".join(part.decode(errors="ignore") for part in parts)

    return pa.array(map(strip_spans, texts, spans), pa.string())
