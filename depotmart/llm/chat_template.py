"""From turns to the text that a model is trained on, with its loss mask, and back again.

No text can pose as a turn marker. A backslash is doubled, and another is put after the first
character of every control string, so ``</s>`` becomes ``<\\/s>``. Dropping them undoes it exactly.

Null turns give a null text and mask, and no turns an empty text. A null role or text is empty.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotmart.errors import SettingError
from depotmart.llm.buffers import sizes_to_offsets
from depotmart.llm.chat_layouts import ASSISTANT, LAYOUTS, Layout, normalize_turns
from depotmart.operators.frames import with_columns_no_pushdown


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``role_start``, its role, ``role_end``, its text and ``turn_end``.

    ``reserved`` names further strings that a tokenizer would take for control tokens. The loss mask
    covers the texts of the ``trained_roles``.
    """

    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: Sequence[str] = ("<s>", "<unk>", "<|endoftext|>")
    trained_roles: Collection[str] = (ASSISTANT,)

    def __post_init__(self):
        controls = self.controls
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise SettingError(
                "a control string needs two characters or more, and no backslash"
            )
        # Otherwise one could be completed, or hidden, by the marker next to a text.
        tails = tuple(
            control[cut:] for control in controls for cut in range(1, len(control))
        )
        contained = sum(inner in outer for inner in controls for outer in controls)
        if contained > len(controls) or any(
            control.startswith(tails) for control in controls
        ):
            raise SettingError("control strings must not overlap or contain each other")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.role_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """The text without any control string."""
        text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
        for control in self.controls:
            text = F.replace(
                text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}")
            )
        return text

    def unescape(self, text: Column) -> Column:
        """The text as it was before ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted text."""

        def turn(written: Column) -> Column:
            role = F.substr(F.substring_index(written, self.role_end, 1), role_offset)
            text = F.substring_index(written, self.role_end, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        role_offset = F.lit(len(self.role_start) + 1)
        written = F.filter(
            F.split(formatted, rf"\Q{self.turn_end}\E"), lambda part: part != ""
        )
        return F.transform(written, turn)

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """All that is under the loss mask, unescaped, with nothing in between."""
        return self.unescape(
            F.arrow_udf(_extract_span_text, "string")(formatted, loss_spans)
        )


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """``format_turns`` of the ``canonical_turns`` of JSON records."""
    return format_turns(
        normalize_turns(records, layouts), template, ("fingerprint", "layout")
    )


def format_turns(
    chats: DataFrame, template: ChatTemplate = ChatTemplate(), carry: Sequence[str] = ()
) -> DataFrame:
    """From ``conv_id`` and ``turns`` to that id, the ``formatted`` text and its ``loss_spans``.

    A span runs from code point ``start``, counted from 0, up to but not including ``end``.
    """

    def written(turn: Column) -> Column:
        start = F.lit(template.role_start)
        end = F.lit(template.role_end)
        return F.struct(
            F.concat(start, template.escape(turn.role), end).alias("head"),
            template.escape(turn.text).alias("text"),
            turn.role.isin(list(template.trained_roles)).alias("trained"),
        )

    def whole(part: Column) -> Column:
        return F.concat(part.head, part.text, F.lit(template.turn_end))

    def span(part: Column, offset: Column) -> Column:
        start = offset + F.length(part.head)
        bounds = F.struct(
            start.alias("start"), (start + F.length(part.text)).alias("end")
        )
        return F.when(part.trained, bounds)

    chats = chats.select("conv_id", *carry, "turns")
    chats = with_columns_no_pushdown(chats, {"turns": F.transform("turns", written)})
    lengths = F.transform("turns", lambda part: F.length(whole(part)))
    chats = chats.withColumn(
        "offsets", F.arrow_udf(_running_offsets, "array<bigint>")(lengths)
    )
    return chats.select(
        "conv_id",
        *carry,
        F.array_join(F.transform("turns", whole), "").alias("formatted"),
        F.array_compact(F.zip_with("turns", "offsets", span)).alias("loss_spans"),
    )


def _running_offsets(lengths: pa.Array) -> pa.Array:
    """The sums of each list's earlier elements, which array functions give only in square time."""
    counts = lengths.value_lengths().fill_null(0).to_numpy()
    bounds = sizes_to_offsets(counts)
    sums = sizes_to_offsets(lengths.flatten().to_numpy())
    offsets = sums[:-1] - np.repeat(sums[bounds[:-1]], counts)
    return pa.ListArray.from_arrays(bounds.astype(np.int32), offsets)


def _extract_span_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def masked(text: str | None, some: list[dict[str, int]] | None) -> str | None:
        return text and "".join(text[span["start"] : span["end"]] for span in some)

    return pa.array(map(masked, texts.to_pylist(), spans.to_pylist()), pa.string())
