"""Bin-pack document chunks into training sequences without further truncation.

Best-fit decreasing (Ding et al., "Fewer Truncations Improve Language Modeling", 2024) runs in a
tree whose leaves are the tokenization tasks. Each node packs its items and emits the sequences
that are nearly full. Only the remaining sequences are shuffled and repacked as indivisible items.

Every chunk is placed exactly once, even if its id is null or duplicated; ties in length are broken
by input order. A null or empty text becomes a single end token, and a long text is split so that
every chunk after the first is full. Extra columns are ignored regardless of their names, and empty
input produces empty output.
"""

from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotmart.errors import SettingError
from depotmart.llm import corpus
from depotmart.llm.buffers import sizes_to_offsets, coalesce_batches
from depotmart.llm.tokenizing import DocumentChunker
from depotmart.operators.frames import spread, union_all

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class PackingSettings:
    """Sequences hold ``capacity`` tokens and are final once their fill ratio reaches ``nearly_full``.

    A node packs about ``node_items`` items and has at least ``fan_in`` children. Each child passes up
    to ``node_items // fan_in`` of its least-filled sequences to its parent and finalizes the rest.
    """

    capacity: int = 2048
    nearly_full: float = 0.99
    node_items: int = 8192
    fan_in: int = 4

    def __post_init__(self):
        if self.capacity < 1 or not 2 <= self.fan_in <= self.node_items:
            raise SettingError(
                "capacity must be positive, and fan_in between 2 and node_items"
            )


def pack_layout(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 0,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Return each ``DocumentChunker`` chunk with its ``sequence_id`` and ``offset``, without token ids."""
    chunker = DocumentChunker(tokenizer_path, settings.capacity, end_id, with_ids=False)
    sequences = pack_pieces(
        docs.select(corpus.doc_id(), corpus.text()), chunker, chunker.schema, settings
    )
    exploded = sequences.select(
        "sequence_id", F.inline(F.arrays_zip("pieces", "offsets"))
    )
    return exploded.select("pieces.*", "sequence_id", F.col("offsets").alias("offset"))


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 0,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens`` and the unpadded token ``ids``.

    ``doc_ids``, ``starts`` and ``lengths`` describe its chunks in order, for building attention masks.
    """
    chunker = DocumentChunker(tokenizer_path, settings.capacity, end_id)
    sequences = pack_pieces(
        docs.select(corpus.doc_id(), corpus.text()), chunker, chunker.schema, settings
    )
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.start AS starts",
        "pieces.length AS lengths",
        "flatten(pieces.ids) AS ids",
    )


def pack_pieces(
    df: DataFrame,
    chunk_fn: Callable[[Batches], Batches],
    chunk_schema: str,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Pack the chunks that ``chunk_fn`` produces from each partition's Arrow batches.

    Each chunk must have a ``length`` between 1 and the capacity. Returns each sequence's
    ``sequence_id``, ``n_tokens``, chunks (``pieces``) and their ``offsets``.
    """
    schema = (
        f"sequence_id bigint, n_tokens bigint, pieces array<struct<{chunk_schema}>>, "
        "offsets array<bigint>, open boolean"
    )

    def pack_leaves(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunks in coalesce_batches(chunk_fn(batches), settings.node_items):
            indices = np.arange(len(chunks) + 1)
            singletons = pa.ListArray.from_arrays(indices, chunks.to_struct_array())
            yield _pack_node(indices, chunks["length"].to_numpy(), singletons, settings)

    def pack_parent(children: pa.Table) -> pa.Table:
        [items] = children.sort_by("sequence_id").combine_chunks().to_batches()
        item_ids = items["sequence_id"].to_numpy()
        sizes = items["n_tokens"].to_numpy()
        return pa.table(_pack_node(item_ids, sizes, items["pieces"], settings))

    # Materialize the generated ids so they stay stable across later stages and task retries.
    leaves = df.mapInArrow(pack_leaves, schema)
    level = corpus.stage(
        leaves.withColumn("sequence_id", F.monotonically_increasing_id())
    )
    finalized = []
    while num_nodes := -(-level.filter("open").count() // settings.node_items):
        finalized.append(level.filter("NOT open"))
        node_id = F.pmod(
            F.xxhash64("sequence_id", F.lit(len(finalized))), F.lit(num_nodes)
        )
        parents = spread(
            level.filter("open").withColumn("node", node_id), ["node"]
        ).groupBy("node")
        level = corpus.stage(parents.applyInArrow(pack_parent, schema))
        if num_nodes == 1:
            break
    return union_all([*finalized, level]).drop("open")


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, placing items largest first into the fullest bin they fit in."""
    bin_ids = np.empty(len(sizes), np.int64)
    num_bins = 0
    open_bins: list[tuple[int, int]] = []
    order = np.argsort(-sizes, kind="stable")
    for item_idx, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        best_fit = bisect_left(open_bins, (size, 0))
        remaining, bin_id = (
            open_bins.pop(best_fit)
            if best_fit < len(open_bins)
            else (capacity, num_bins)
        )
        bin_ids[item_idx], num_bins = bin_id, max(num_bins, bin_id + 1)
        if remaining > size:
            insort(open_bins, (remaining - size, bin_id))
    return bin_ids


def _pack_node(
    item_ids: np.ndarray,
    sizes: np.ndarray,
    items: pa.ListArray,
    settings: PackingSettings,
) -> pa.RecordBatch:
    """Pack lists of chunks into sequences, each of which takes the id of its first item."""
    bin_ids = best_fit_decreasing(sizes, settings.capacity)
    chunks = items.take(np.argsort(bin_ids, kind="stable")).flatten()
    n_tokens = np.bincount(bin_ids, sizes).astype(np.int64)
    n_chunks = np.bincount(bin_ids, items.value_lengths()).astype(np.int64)
    offsets = sizes_to_offsets(chunks.field("length"))[:-1] - np.repeat(
        sizes_to_offsets(n_tokens)[:-1], n_chunks
    )

    least_filled = np.argsort(n_tokens, kind="stable")[
        : settings.node_items // settings.fan_in
    ]
    is_open = np.zeros(len(n_tokens), bool)
    is_open[least_filled] = (
        n_tokens[least_filled] < settings.nearly_full * settings.capacity
    )
    return pa.record_batch(
        {
            "sequence_id": item_ids[np.unique(bin_ids, return_index=True)[1]],
            "n_tokens": n_tokens,
            "pieces": pa.ListArray.from_arrays(sizes_to_offsets(n_chunks), chunks),
            "offsets": pa.ListArray.from_arrays(sizes_to_offsets(n_chunks), offsets),
            "open": is_open,
        }
    )
