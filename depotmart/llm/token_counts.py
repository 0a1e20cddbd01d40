"""Linear-time WordPiece token counts, based on Song et al., "Fast WordPiece Tokenization" (2021).

Text is split into words on whitespace, and each punctuation mark is a separate word. Words are
tokenized by greedy longest match against a vocabulary; a word that cannot be tokenized counts as
one unknown token. The pieces are never materialized, and there is no limit on word length.

Edge cases:

- A null or empty text has no tokens.
- Each row is counted independently, even if its id is null or duplicated.
- Long texts are counted without truncation.
- Other columns are ignored, regardless of their names.
- Empty input produces an empty result.
"""

import json
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from depotmart.errors import SettingError
from depotmart.llm import corpus
from depotmart.llm.buffers import bounded_slices, sizes_to_offsets, with_columns

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

# Unicode punctuation and all ASCII symbols.
_PUNCTUATION_CHARS = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(
    rf"[^\p{{White_Space}}{_PUNCTUATION_CHARS}]+|[{_PUNCTUATION_CHARS}]"
)

# Words are deduplicated within batches of this many bytes, so each is tokenized once per batch.
_DEDUP_BATCH_BYTES = 1 << 24

_WORD_START, _INSIDE_WORD, _STUCK = 0, 1, -1


class Vocabulary(NamedTuple):
    """Word-initial and continuation pieces, with their prefix markers stripped."""

    initial: frozenset[str]
    continuing: frozenset[str]

    @classmethod
    def of_pieces(
        cls, pieces: Iterable[str], continuation_prefix: str = "##"
    ) -> "Vocabulary":
        """Build a vocabulary from pieces where ``continuation_prefix`` marks a continuation."""
        pieces = frozenset(pieces)
        prefixed = frozenset(
            piece for piece in pieces if piece.startswith(continuation_prefix)
        )
        return cls(
            pieces - prefixed,
            frozenset(piece.removeprefix(continuation_prefix) for piece in prefixed),
        )

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a SentencePiece ``.model``, a WordPiece ``.json``, or a one-piece-per-line file."""
        if path.endswith(".model"):
            return cls._of_sentencepiece(SentencePieceProcessor(model_file=path))
        content = Path(path).read_text(encoding="utf-8")
        if not path.endswith(".json"):
            return cls.of_pieces(content.split("\n"))
        model = json.loads(content)["model"]
        if model.get("type") != "WordPiece":
            raise SettingError(f"{path} holds no WordPiece vocabulary")
        return cls.of_pieces(model["vocab"], model["continuing_subword_prefix"])

    @classmethod
    def _of_sentencepiece(cls, model: SentencePieceProcessor) -> "Vocabulary":
        """Build a vocabulary from a SentencePiece model.

        SentencePiece marks word-initial pieces rather than continuations, and any single-character
        piece can also start a word.
        """
        pieces = {
            model.id_to_piece(piece_id)
            for piece_id in range(len(model))
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }
        continuing = frozenset(piece for piece in pieces if not piece.startswith("▁"))
        single_chars = frozenset(piece for piece in continuing if len(piece) == 1)
        return cls(
            single_chars | {piece[1:] for piece in pieces - continuing}, continuing
        )


class PieceCounter:
    """Vocabulary trie with failure links that counts pieces without backtracking.

    When a node has no edge for the next character, greedy matching would emit pieces from the start
    of the text matched so far and continue with the remainder. Both are precomputed per node:
    ``pops`` is the number of pieces emitted, and the failure link points to the remainder's node.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(_WORD_START, piece) for piece in vocabulary.initial
        }
        terminal_nodes |= {
            self._insert(_INSIDE_WORD, piece) for piece in vocabulary.continuing
        }
        self._failure, self._pops = [_STUCK] * len(self._edges), [0] * len(self._edges)
        queue = deque((_WORD_START, _INSIDE_WORD))
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                link = (
                    (_INSIDE_WORD, 1)
                    if node in terminal_nodes
                    else self._fall_back(parent, character)
                )
                self._failure[node], self._pops[node] = link
                queue.append(node)

    def count(self, word: str) -> int | None:
        """Return the number of pieces in a non-empty word, or None if it cannot be tokenized."""
        edges = self._edges
        failure = self._failure
        pops = self._pops
        node, num_pieces = _WORD_START, 0
        for character in word:
            while character not in edges[node]:
                num_pieces = num_pieces + pops[node]
                node = failure[node]
                if node == _STUCK:
                    return None
            node = edges[node][character]
        while node != _INSIDE_WORD:
            num_pieces = num_pieces + pops[node]
            node = failure[node]
            if node == _STUCK:
                return None
        return num_pieces

    def tally(self, text: str) -> tuple[int, int, int]:
        """Return a text's word, token and unknown-token counts, in ``COUNT_COLUMNS`` order."""
        piece_counts = list(
            map(self.count, (text,) if text.isalnum() else _WORD_PATTERN.findall(text))
        )
        num_unknown = piece_counts.count(None)
        return (
            len(piece_counts),
            sum(filter(None, piece_counts)) + num_unknown,
            num_unknown,
        )

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _fall_back(self, parent: int, character: str) -> tuple[int, int]:
        node = self._failure[parent]
        pops = self._pops[parent]
        while node != _STUCK and character not in self._edges[node]:
            node, pops = self._failure[node], pops + self._pops[node]
        return (_STUCK, 0) if node == _STUCK else (self._edges[node][character], pops)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each input row.

    Unknown tokens are included in ``n_tokens``.
    """
    schema = ", ".join(f"{name} bigint" for name in ("doc_id", *COUNT_COLUMNS))
    texts_df = docs.select(corpus.doc_id(), corpus.text())
    return texts_df.mapInArrow(
        partial(_count_batches, PieceCounter(vocabulary)), schema
    )


def _count_batches(
    counter: PieceCounter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), _DEDUP_BATCH_BYTES
        ):
            words = pc.ascii_split_whitespace(batch["text"][row_slice])
            encoded = words.flatten().dictionary_encode()
            distinct_words = encoded.dictionary.cast(pa.binary()).to_numpy(
                zero_copy_only=False
            )
            counts_per_word = (
                counter.tally(word.decode(errors="replace")) for word in distinct_words
            )
            counts_per_word = np.fromiter(
                counts_per_word,
                np.dtype((np.int32, len(COUNT_COLUMNS))),
                len(distinct_words),
            )
            codes, offsets = encoded.indices.to_numpy(), words.offsets.to_numpy()
            doc_totals = (
                np.diff(sizes_to_offsets(counts[codes])[offsets])
                for counts in counts_per_word.T
            )
            yield with_columns(
                batch.select(["doc_id"])[row_slice],
                **dict(zip(COUNT_COLUMNS, doc_totals)),
            )
