"""Parallel reader for multiline CSV files of any size that numbers records in file order.

Spark's CSV reader cannot split a file with line breaks in quoted fields, so this module uses the
splittable text reader instead. Whether a line ends inside a quoted field depends only on whether
it started inside one. Each block (file split) is therefore evaluated for both entry states, and a
pass over one summary row per block resolves the actual state. This requires no shuffle of lines.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from depotmart.errors import MalformedCsvError
from depotmart.operators.sheets import ends_in_quotes, is_well_quoted
from depotmart.sources.scratch import ScratchSpace
from depotmart.sources.sheet_folder import CSV_FILE_OPTIONS

_BLOCK_KEYS = ["file", "block"]
_PRECEDING_ROWS = Window.unboundedPreceding, -1


def read_records(spark: SparkSession, path: str, scratch: ScratchSpace) -> DataFrame:
    """Return each record's ``text``, ``row_id``, ``file`` and file modification time ``saved_at``.

    Records are numbered from 1 across all files in path order; headers have a null ``row_id``.
    Empty lines are skipped. A quoted field that is unterminated or has text after its closing quote
    may have consumed other records, so it raises ``MalformedCsvError``.
    """
    with ScratchSpace(spark) as temp_scratch:
        lines = temp_scratch.stage(_read_lines(spark, path))
        blocks = temp_scratch.stage(_resolve_block_states(lines))
        ends_inside = F.max_by("ends_inside", "block").alias("ends_inside")
        if (
            unclosed := blocks.groupBy("file")
            .agg(ends_inside)
            .filter("ends_inside")
            .first()
        ):
            raise MalformedCsvError(f"a quoted cell is never closed in {unclosed.file}")
        records = scratch.stage(
            _assemble_records(lines.join(F.broadcast(blocks), _BLOCK_KEYS))
        )
    if malformed := records.filter("NOT well_quoted").select("file", "row_id").first():
        raise MalformedCsvError(
            f"broken quoting in record {malformed.row_id or 0} of {malformed.file}"
        )
    return records.drop("well_quoted")


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with state columns for both block entry states: outside (0) or in quotes (1)."""
    text = F.col("text")
    lines = spark.read.text(path, lineSep="\n", **CSV_FILE_OPTIONS).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "CAST(_metadata.file_modification_time AS timestamp_ntz) AS saved_at",
        "monotonically_increasing_id() AS line",
        "value AS text",
    )
    flags = {
        "opens": ends_in_quotes(text),
        "stays_open": ~text.contains('"') | ends_in_quotes(F.concat(F.lit('"'), text)),
        "filled": ~text.isin("", "\r"),
    }
    return _propagate_line_states(lines.withColumns(flags))


def _propagate_line_states(lines: DataFrame) -> DataFrame:
    """Add each line's quote state and running record count for both block entry states.

    ``before`` and ``after`` indicate whether a quote is open on each side of the line; ``started``
    counts the records started so far in the block. ``tail`` marks the last line of each block and
    of each Arrow batch.

    This is the equivalent of ``_with_quote_states`` for lines in scan order. A block's lines arrive
    contiguously and in order, so no shuffle, sort or buffering is needed.
    """

    def split_by_block(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        changed = pc.or_(
            *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _BLOCK_KEYS)
        )
        offsets = np.flatnonzero(changed.to_numpy(zero_copy_only=False)) + 1
        return [
            batch[start:end]
            for start, end in pairwise([0, *offsets.tolist(), len(batch)])
        ]

    def compute_states(batches):
        current_block = None
        for chunk in (
            chunk for batch in batches if len(batch) for chunk in split_by_block(batch)
        ):
            if (
                block := [chunk[name][0].as_py() for name in _BLOCK_KEYS]
            ) != current_block:
                current_block = block
                in_quotes = [False, True]
                record_counts = [0, 0]
            opens, stays_open, non_empty = (
                chunk[name].to_numpy(zero_copy_only=False)
                for name in ("opens", "stays_open", "filled")
            )
            index = np.arange(len(chunk))
            flipped = np.cumsum(opens & ~stays_open) % 2 == 1
            last_reset_index = np.maximum.accumulate(
                np.where(opens == stays_open, index, -1)
            )
            reset_state = (opens != flipped)[last_reset_index]
            chunk = chunk.append_column("tail", pa.array(index == index[-1]))
            for entry in (0, 1):
                after = (
                    np.where(last_reset_index < 0, in_quotes[entry], reset_state)
                    != flipped
                )
                before = np.append(in_quotes[entry], after[:-1])
                started = record_counts[entry] + np.cumsum(~before & non_empty)
                in_quotes[entry], record_counts[entry] = after[-1], started[-1]
                for name, values in {
                    "before": before,
                    "after": after,
                    "started": started,
                }.items():
                    chunk = chunk.append_column(f"{name}_{entry}", pa.array(values))
            yield chunk

    input_fields = (f"{name} {dtype}" for name, dtype in lines.dtypes)
    state_fields = (
        f"before_{n} boolean, after_{n} boolean, started_{n} bigint" for n in (0, 1)
    )
    return lines.mapInArrow(
        compute_states, ", ".join([*input_fields, "tail boolean", *state_fields])
    )


def _resolve_block_states(lines: DataFrame) -> DataFrame:
    """Resolve each block's actual ``entry`` state and the number of records started before it."""
    step = F.array("after_0", "after_1")
    started = F.array("started_0", "started_1")
    last = F.max_by(
        F.struct(step.alias("step"), started.alias("started")), "line"
    ).alias("last")
    file_window = Window.partitionBy("file").orderBy("block")
    global_window = Window.orderBy(_BLOCK_KEYS)
    entry = F.col("before")[0].cast("int")
    record_count = F.col("started")[entry]
    has_header = (F.col("in_file") == 0) & (record_count > 0)

    def sum_preceding(count: Column, window: WindowSpec) -> Column:
        return F.coalesce(
            F.sum(count).over(window.rowsBetween(*_PRECEDING_ROWS)), F.lit(0)
        )

    return (
        lines.filter("tail")
        .groupBy(_BLOCK_KEYS)
        .agg(last)
        .select(*_BLOCK_KEYS, "last.*")
        .transform(_with_quote_states, file_window)
        .withColumn("in_file", sum_preceding(record_count, file_window))
        .select(
            *_BLOCK_KEYS,
            entry.alias("entry"),
            F.col("after")[0].alias("ends_inside"),
            "in_file",
            sum_preceding(record_count - has_header.cast("int"), global_window).alias(
                "in_all"
            ),
        )
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into numbered records, shuffling only the lines of multiline records."""
    text = F.col("text")
    before, after, started = (
        F.expr(f"if(entry = 0, {name}_0, {name}_1)")
        for name in ("before", "after", "started")
    )
    row_id = F.col("in_all") + started - (F.col("in_file") == 0).cast("int")
    lines = lines.withColumn("row_id", F.when(F.col("in_file") + started > 1, row_id))
    keys = ["file", "saved_at", "row_id"]
    is_multiline = before | after
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line", "text")))
    without_last_char = F.left(text, F.length(text) - 1)
    single_line_df = lines.filter(~is_multiline & F.col("filled")).select(*keys, text)
    return (
        single_line_df.union(
            lines.filter(is_multiline)
            .groupBy(keys)
            .agg(F.array_join(sorted_lines.text, "\n"))
        )
        .withColumn(
            "text", F.when(text.endswith("\r"), without_last_char).otherwise(text)
        )
        .withColumn("well_quoted", is_well_quoted(text))
    )


def _with_quote_states(rows: DataFrame, order: WindowSpec) -> DataFrame:
    """Compose the ``step`` transitions into the quote state ``before`` and ``after`` each row.

    A transition preserves the state, flips it, or resets it to a fixed value. The current state is
    therefore the most recent reset value, flipped once for each flip since that reset.
    """
    from_outside = F.col("step")[0]
    from_inside = F.col("step")[1]
    flipped = F.col("flipped")
    reset_state = F.when(from_outside == from_inside, from_outside != flipped)
    last_reset_state = F.last(reset_state, ignorenulls=True).over(order)
    after = (
        F.coalesce(last_reset_state, F.lit(entry)) != flipped for entry in (False, True)
    )
    return (
        rows.withColumn(
            "flipped", F.count_if(from_outside & ~from_inside).over(order) % 2 == 1
        )
        .withColumn("after", F.array(*after))
        .withColumn(
            "before", F.coalesce(F.lag("after").over(order), F.lit([False, True]))
        )
        .drop("step", "flipped")
    )
