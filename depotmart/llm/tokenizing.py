"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from depotmart.errors import SettingError
from depotmart.llm.buffers import Texts, sizes_to_offsets, concat_ranges

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_ENCODE_BATCH_BYTES = 1 << 20

# The byte-level pre-tokenizer's split pattern, and the bytes its vocabulary stores unescaped.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# tiktoken's regex engine overflows its stack on runs of about a million characters.
_MAX_RUN_LENGTH = 100_000
_LONG_RUN_PATTERN = re.compile(r"\s{64,}|\S{64,}")


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SettingError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(folder, filename)


class DocumentChunker:
    """Tokenizes batches of ``doc_id`` and ``text`` into chunks of at most ``max_tokens`` ids.

    Each document is encoded as its tokens followed by ``end_id``. It is split only if it exceeds
    ``max_tokens``, in which case every chunk except the first is full. Each output row has
    ``doc_id``, ``piece`` (the zero-based chunk index), ``start``, ``length``, ``ids_crc32`` (the
    checksum of the ids as little-endian 32-bit integers) and, if ``with_ids`` is set, ``ids``.
    ``tokenizer_path`` is a ``tokenizers`` JSON file on the driver.
    """

    def __init__(
        self,
        tokenizer_path: str,
        max_tokens: int,
        end_id: int,
        *,
        with_ids: bool = True,
    ):
        self._encoder = Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
        self._max_tokens = max_tokens
        self._end_id = end_id
        self._with_ids = with_ids
        self.schema = _PIECE_SCHEMA + (", ids array<int>" if with_ids else "")

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in Texts.of(batch["text"]).runs(_ENCODE_BATCH_BYTES):
                yield self._cut(batch["doc_id"][row_slice], texts.decoded())

    def _cut(self, doc_ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
        encoded = [
            np.append(self._encoder.encode(text), self._end_id) for text in texts
        ]
        ids = np.concatenate(encoded).astype("<i4")
        doc_lengths = np.array(list(map(len, encoded)))
        chunk_counts = -(-doc_lengths // self._max_tokens)
        doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
        chunk_idx = concat_ranges(0, chunk_counts)
        end = (
            doc_lengths[doc_idx]
            - (chunk_counts[doc_idx] - 1 - chunk_idx) * self._max_tokens
        )
        length = np.minimum(end, self._max_tokens)
        offsets = sizes_to_offsets(length)
        columns = {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids_crc32": [zlib.crc32(chunk) for chunk in np.split(ids, offsets[1:-1])],
        }
        if self._with_ids:
            columns["ids"] = pa.ListArray.from_arrays(offsets, ids)
        return pa.record_batch(columns)


class Encoder:
    """Encodes text to token ids using a ``tokenizers`` JSON definition.

    A plain byte-level BPE whose ids equal its merge ranks is encoded with tiktoken, which produces
    the same ids several times faster. Other definitions, and the rare texts containing an added
    token or a very long run, fall back to ``tokenizers``. Both backends are initialized lazily.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._definition = definition
        self._added = [token["content"] for token in config["added_tokens"]]
        self._ranks = _ranks(config["model"]) if _is_ranked_byte_bpe(config) else None

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a text without adding special tokens."""
        has_added_token = any(token in text for token in self._added)
        if self._ranks and not has_added_token and _has_short_runs(text):
            return self._by_rank.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _by_rank(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_ranked_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE"):
        return False
    vocab = model["vocab"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    merge_ids = [vocab["".join(pair).replace(" ", "")] for pair in model["merges"]]
    return (
        pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(map(model.get, unsupported_options))
        and {token_id for token, token_id in vocab.items() if len(token) == 1}
        == set(range(256))
        and merge_ids == list(range(256, 256 + len(merge_ids)))
    )


def _ranks(model: dict) -> dict[bytes, int]:
    """Convert a byte-level BPE vocabulary to tiktoken mergeable ranks.

    The vocabulary stores non-printable bytes as consecutive code points starting at U+0100.
    """
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
    )
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
        if token_id < 256 + len(model["merges"])
    }


def _has_short_runs(text: str) -> bool:
    runs = _LONG_RUN_PATTERN.findall(text) if len(text) > _MAX_RUN_LENGTH else ()
    return all(len(run) <= _MAX_RUN_LENGTH for run in runs)
