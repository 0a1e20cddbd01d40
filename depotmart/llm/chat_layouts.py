"""Normalize chat and instruction records from different JSON layouts into a list of turns.

The nested field paths of a record, such as ``messages[].role``, are hashed into a schema
fingerprint. Each fingerprint maps to one declared ``Layout``, and layouts compile to column
expressions, so supporting a new source only takes a few lines of configuration.

Records that are null, are invalid JSON or match no layout get a null layout and null turns; use
``summarize_layouts`` to find them. A null role or text is treated as empty, and unknown roles are
preserved. Rows are converted independently, without deduplication or truncation, up to Spark's
128 MiB variant size limit. Extra columns are ignored regardless of name, and empty input produces
empty output.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotmart.operators.frames import with_columns_no_pushdown

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

_FINGERPRINT_TYPE = pa.struct({"fingerprint": pa.string(), "layout": pa.string()})


@dataclass(frozen=True)
class Turn:
    """A fixed-role turn read from ``path``, with the ``extra`` field appended after a blank line.

    An ``optional`` turn is omitted if its text is empty.
    """

    role: str
    path: str
    extra: str | None = None
    optional: bool = False

    def required_paths(self) -> set[str]:
        return set() if self.optional else {self.path}

    def turns(self, record: Column) -> Column:
        text = _extract_text(record, self.path)
        if self.extra:
            text = F.concat_ws(
                "\n\n", text, F.nullif(_extract_text(record, self.extra), F.lit(""))
            )
        turns = F.array(_turn_struct(F.lit(self.role), text))
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns


@dataclass(frozen=True)
class Message:
    """A turn whose role is read from the record; ``roles`` maps source roles to standard ones."""

    role_path: str
    text_path: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> set[str]:
        return {self.role_path, self.text_path}

    def turns(self, record: Column) -> Column:
        role = _extract_text(record, self.role_path)
        role_cases = [
            F.when(role == source, target) for source, target in self.roles.items()
        ]
        return F.array(
            _turn_struct(
                F.coalesce(*role_cases, role), _extract_text(record, self.text_path)
            )
        )


@dataclass(frozen=True)
class ForEach:
    """Extracts turns by applying ``parts`` to each element of the array at ``path``."""

    path: str
    parts: Sequence["Turn | Message | Each"]

    def required_paths(self) -> set[str]:
        return {
            f"{self.path}[].{path}"
            for part in self.parts
            for path in part.required_paths()
        }

    def turns(self, record: Column) -> Column:
        elements = _extract_list(record, self.path)
        return F.flatten(
            F.transform(elements, lambda element: _extract_turns(self.parts, element))
        )


@dataclass(frozen=True)
class Layout:
    """A named set of turn extraction rules that matches records containing all required paths."""

    name: str
    parts: Sequence[Turn | Message | ForEach]

    def fits(self, paths: set[str]) -> bool:
        return all(part.required_paths() <= paths for part in self.parts)


_SYSTEM_TURN = Turn(SYSTEM, "system", optional=True)

# Common layouts of public instruction datasets. Order matters: the first match is used.
LAYOUTS = (
    Layout(
        "content_parts",
        [_SYSTEM_TURN, ForEach("messages", [Message("role", "content[].text")])],
    ),
    Layout(
        "messages", [_SYSTEM_TURN, ForEach("messages", [Message("role", "content")])]
    ),
    Layout(
        "speakers",
        [
            _SYSTEM_TURN,
            ForEach(
                "conversations",
                [Message("from", "value", {"human": USER, "gpt": ASSISTANT})],
            ),
        ],
    ),
    Layout(
        "exchanges",
        [
            _SYSTEM_TURN,
            ForEach(
                "dialog.exchanges", [Turn(USER, "prompt"), Turn(ASSISTANT, "response")]
            ),
        ],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            Turn(USER, "instruction", extra="input"),
            Turn(ASSISTANT, "output"),
        ],
    ),
    Layout(
        "prompt_completion",
        [_SYSTEM_TURN, Turn(USER, "prompt"), Turn(ASSISTANT, "completion")],
    ),
    Layout(
        "question_answer",
        [_SYSTEM_TURN, Turn(USER, "question"), Turn(ASSISTANT, "answer")],
    ),
)


def normalize_turns(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse each JSON ``record``, returning ``conv_id``, ``fingerprint``, ``layout`` and ``turns``.

    Each turn is a struct of ``role`` and ``text``.
    """
    schema_info = schema_fingerprint(F.col("record"), layouts).alias("shape")
    parsed_df = records_df.select(
        "conv_id", schema_info, F.try_parse_json("record").alias("record")
    )
    parsed_df = parsed_df.select("conv_id", "shape.*", "record")
    layout_cases = (
        F.when(
            F.col("layout") == layout.name,
            _extract_turns(layout.parts, F.col("record")),
        )
        for layout in layouts
    )
    turns = F.when(F.col("record").isNotNull(), F.coalesce(*layout_cases))
    return with_columns_no_pushdown(parsed_df, {"turns": turns}).drop("record")


def summarize_layouts(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return the ``layout``, ``records`` count and an ``example_id`` for each ``fingerprint``."""
    fingerprints_df = records_df.select(
        "conv_id", schema_fingerprint(F.col("record"), layouts).alias("shape")
    )
    aggregations = F.count("*").alias("records"), F.min("conv_id").alias("example_id")
    return fingerprints_df.groupBy("shape.fingerprint", "shape.layout").agg(
        *aggregations
    )


def collect_turns(turns_df: DataFrame) -> DataFrame:
    """Group rows of ``turn``, ``role`` and ``text`` into an ordered ``turns`` array per ``conv_id``.

    Null turn numbers sort last, ties are broken by role and text, and duplicates are kept.
    A conversation is one training example, so like a document it must fit in a single row.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", role, text))
    )
    turns = F.transform(sorted_turns, lambda row: _turn_struct(row.role, row.text))
    return turns_df.groupBy("conv_id").agg(turns.alias("turns"))


def schema_fingerprint(record: Column, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """Return the ``fingerprint`` of a JSON string's field paths and the matching ``layout``."""

    def detect_layouts(records: pa.Array) -> pa.Array:
        layout_cache: dict[str, str | None] = {}
        results = []
        for record_json in records:
            paths = _parse_field_paths(record_json.as_py())
            fingerprint = xxhash.xxh64_hexdigest(json.dumps(sorted(paths)).encode())
            if fingerprint not in layout_cache:
                matching_layouts = (
                    layout.name for layout in layouts if layout.fits(paths)
                )
                layout_cache[fingerprint] = next(matching_layouts, None)
            results.append((fingerprint, layout_cache[fingerprint]))
        return pa.array(results, _FINGERPRINT_TYPE)

    return F.arrow_udf(detect_layouts, "fingerprint string, layout string")(record)


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """Yield the path of every field in a JSON value, of any type; ``[]`` marks array elements."""
    if isinstance(value, list):
        for element in value:
            yield from field_paths(element, f"{path}[]")
    elif isinstance(value, dict):
        for name, child in value.items():
            child_path = f"{path}.{name}" if path else name
            yield child_path
            yield from field_paths(child, child_path)


def _parse_field_paths(record: str | None) -> set[str]:
    try:
        return set(field_paths(json.loads(record or "null")))
    except (ValueError, RecursionError):
        return set()


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _extract_turns(parts: Sequence[Turn | Message | ForEach], record: Column) -> Column:
    return F.concat(*(part.turns(record) for part in parts))


def _extract_list(record: Column, path: str) -> Column:
    return F.coalesce(
        F.try_variant_get(record, f"$.{path}", "array<variant>"), F.array()
    )


def _extract_text(record: Column, path: str) -> Column:
    """Extract the text at ``path``, concatenating array elements or falling back to a string."""
    outer_path, is_list, inner_path = path.partition("[].")
    plain_text = F.coalesce(
        F.try_variant_get(record, f"$.{outer_path}", "string"), F.lit("")
    )
    if not is_list:
        return plain_text
    elements = F.try_variant_get(record, f"$.{outer_path}", "array<variant>")
    return F.coalesce(
        F.array_join(F.transform(elements, lambda e: _extract_text(e, inner_path)), ""),
        plain_text,
    )
