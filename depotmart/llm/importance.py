"""Quality filtering by importance resampling, based on Xie et al. (2023).

Two bag-of-n-grams models are fitted on hashed features: one on the whole corpus, and one on the
documents labelled as the target. A document's importance weight is its likelihood ratio under the
two models, and k documents are sampled without replacement using the Gumbel top-k trick.

Three refinements make the weights suitable for filtering. Each document is scored out of fold to
prevent label leakage. Log ratios are soft-thresholded to suppress sampling noise. Finally, a
per-n-gram offset (``allowance``) is calibrated on the labelled documents so that a log weight of
zero best separates the target from the rest. By default, k is the number of non-negative log
weights.

A text that is null or has no words has no n-grams and is not penalized. Rows with a null id or
label are unlabelled, and conflicting labels resolve to non-target. Without labels, all rows are
kept. Duplicate rows are all counted and are kept or dropped together, since ties with the k-th key
are kept. Long texts are not truncated, extra columns are ignored regardless of name, and empty
input produces empty output.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotmart.errors import SettingError
from depotmart.llm import corpus
from depotmart.llm.buffers import Texts
from depotmart.llm.corpus import IDENTITY_COLUMNS
from depotmart.llm.ngrams import hash_ngrams

_SCORE_SCHEMA = "n_grams bigint, ratio double"
_COUNT_SCHEMA = "block bigint, counts binary"
_COUNT_BLOCKS = 256

# Pseudocount added to the n-gram count when applying the offset, to avoid penalizing short documents.
_SMOOTHING_NGRAMS = 100

# Sampling keys are fixed-point numbers made up of three 16-bit digits.
_DIGIT_BITS = 16
_KEY_BITS = 48
_FRACTION_BITS = 22


@dataclass(frozen=True)
class ResamplingSettings:
    """Settings for models with ``2 ** bucket_bits`` features, cross-fitted over ``folds`` folds.

    At most ``max_labels`` labels are used, sampled by id hash; the corpus model always counts every
    document. Log ratios are shrunk towards zero by ``standard_errors`` standard errors of their
    counts, plus ``dead_zone`` to absorb topic and language bias in the labels. With both set to 0,
    the weights are the plain likelihood ratios.

    When calibrating the offset, rejecting a target document costs ``rejection_cost`` times as much
    as keeping a non-target one. Log weights are divided by ``temperature`` before adding Gumbel
    noise seeded by ``seed``: 1 is standard resampling, and lower values approach a plain ranking.
    """

    bucket_bits: int = 18
    folds: int = 4
    max_labels: int = 100_000
    standard_errors: float = 2.0
    dead_zone: float = 1.0
    rejection_cost: float = 4.0
    temperature: float = 0.25
    seed: int = 0

    def __post_init__(self):
        if self.folds < 2 or self.bucket_bits < 8 or self.temperature <= 0:
            raise SettingError(
                "need 2 folds, 8 bucket bits and a positive temperature at least"
            )


class ImportanceModel(NamedTuple):
    """Log ratios by fold and bucket, and the per-n-gram offset ``allowance``."""

    log_ratios: np.ndarray
    allowance: float = 0.0

    def tally(self, text: Column) -> Column:
        """Return a struct of the text's ``n_grams`` count and their summed log ``ratio``."""
        score_udf = F.arrow_udf(
            lambda texts, folds: _score_texts(self.log_ratios, texts, folds),
            _SCORE_SCHEMA,
        )
        return score_udf(text, _assign_fold(text, len(self.log_ratios)))

    def log_weight(self, score: Column) -> Column:
        """Return the log importance weight for a score computed by ``tally``."""
        return score.ratio + self.allowance * (score.n_grams + _SMOOTHING_NGRAMS)


def resample(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_size: int | None = None,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_grams``, ``log_weight``, identity columns and ``keep`` flag.

    ``labels_df`` has ``doc_id`` and a boolean ``target`` for a subset of the documents.
    """
    _, weights_df = fit(docs_df, labels_df, settings)
    return gumbel_top_k(weights_df, sample_size, settings)


def filter_resampled(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_size: int | None = None,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return the rows of ``docs_df`` that ``resample`` keeps, rescoring them to avoid a shuffle."""
    model, weights_df = fit(docs_df, labels_df, settings)
    key = _gumbel_key(
        model.log_weight(model.tally(corpus.text())),
        corpus.identity_columns(),
        settings,
    )
    return docs_df.where(key >= _top_k_threshold(weights_df, sample_size, settings))


def fit(
    docs_df: DataFrame,
    labels_df: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> tuple[ImportanceModel, DataFrame]:
    """Return the fitted model and each row's ``doc_id``, ``n_grams``, ``log_weight`` and identity."""
    corpus_df = docs_df.select(
        corpus.doc_id(), *corpus.identity_columns(), corpus.text()
    )
    corpus_df = corpus_df.join(
        F.broadcast(_sample_labels(labels_df, settings)), "doc_id", "left"
    )
    model = ImportanceModel(
        _compute_log_ratios(*_count_ngrams(corpus_df, settings), settings)
    )
    scored_df = corpus.stage(
        corpus_df.withColumn("tally", model.tally(F.col("text"))).drop("text")
    )

    score = F.col("tally")
    rate = F.min(score.ratio / (score.n_grams + _SMOOTHING_NGRAMS)).alias("rate")
    rates_pdf = (
        scored_df.where("target IS NOT NULL")
        .groupBy("doc_id", "target")
        .agg(rate)
        .toPandas()
    )
    ngram_offset = _fit_ngram_offset(
        rates_pdf.rate.to_numpy(), rates_pdf.target.to_numpy(), settings.rejection_cost
    )
    model = model._replace(allowance=ngram_offset)
    log_weight = model.log_weight(score).alias("log_weight")
    return model, scored_df.select(
        "doc_id", "tally.n_grams", log_weight, *IDENTITY_COLUMNS
    )


def gumbel_top_k(
    weights_df: DataFrame, k: int | None, settings: ResamplingSettings
) -> DataFrame:
    """Add a ``keep`` flag that is true for the top ``k`` rows by ``log_weight`` plus Gumbel noise."""
    key = _gumbel_key(F.col("log_weight"), IDENTITY_COLUMNS, settings)
    return weights_df.withColumn(
        "keep", key >= _top_k_threshold(weights_df, k, settings)
    )


def _assign_fold(text: Column, num_folds: int) -> Column:
    """Assign a fold by text hash, so that duplicate texts cannot leak labels across folds."""
    return F.pmod(F.xxhash64(text), F.lit(num_folds))


def _sample_labels(labels_df: DataFrame, settings: ResamplingSettings) -> DataFrame:
    non_null_df = labels_df.select(corpus.doc_id(), "target").dropna()
    deduplicated_df = non_null_df.groupBy("doc_id").agg(
        F.bool_and("target").alias("target")
    )
    return corpus.stage(
        deduplicated_df.orderBy(F.xxhash64("doc_id")).limit(settings.max_labels)
    )


def _count_ngrams(corpus_df: DataFrame, settings: ResamplingSettings) -> np.ndarray:
    """Count n-grams by model (corpus, target), fold and bucket. Tasks emit dense counts in blocks."""
    shape = (2, settings.folds, 1 << settings.bucket_bits)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            is_target = np.asarray(batch["target"].fill_null(False))
            table_offsets = (
                is_target * settings.folds + batch["fold"].to_numpy()
                << settings.bucket_bits
            )
            for row_slice, chunk in Texts.of(batch["text"]).runs():
                doc_idx, bucket = hash_ngrams(chunk, settings.bucket_bits)
                np.add.at(counts.ravel(), table_offsets[row_slice][doc_idx] + bucket, 1)
        counts[0] += counts[1]
        blocks = enumerate(counts.reshape(_COUNT_BLOCKS, -1))
        yield from _blocks_to_batches(
            {block_id: block for block_id, block in blocks if block.any()}
        )

    fold = _assign_fold(F.col("text"), settings.folds).alias("fold")
    partial_counts_df = corpus_df.select("text", fold, "target").mapInArrow(
        count_partition, _COUNT_SCHEMA
    )
    totals = np.zeros(shape, np.int64)
    for row in (
        partial_counts_df.repartition("block")
        .mapInArrow(_sum_count_blocks, _COUNT_SCHEMA)
        .collect()
    ):
        totals.reshape(_COUNT_BLOCKS, -1)[row.block] = np.frombuffer(
            row.counts, np.int64
        )
    return totals


def _sum_count_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block_id, counts in zip(
            batch["block"].to_pylist(), batch["counts"], strict=True
        ):
            sums[block_id] = sums.get(block_id, 0) + np.frombuffer(
                counts.as_buffer(), np.int64
            )
    yield from _blocks_to_batches(sums)


def _blocks_to_batches(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if blocks:
        yield pa.record_batch(
            {"block": list(blocks), "counts": list(map(bytes, blocks.values()))}
        )


def _compute_log_ratios(
    raw: np.ndarray, target: np.ndarray, settings: ResamplingSettings
) -> np.ndarray:
    """Compute the out-of-fold log ratio of target to corpus counts for each fold and bucket.

    Ratios are normalized so that the median target n-gram has a ratio of 1, which prevents length
    alone from increasing a document's score.
    """
    log_ratios = np.zeros(raw.shape, np.float32)
    for fold, (corpus_counts, target_counts) in enumerate(
        zip(raw.sum(0) - raw, target.sum(0) - target)
    ):
        if target_counts.any():
            target_fraction = target_counts / np.maximum(corpus_counts, 1)
            expected = (
                corpus_counts
                * np.quantile(
                    target_fraction, 0.5, weights=target_counts, method="inverted_cdf"
                )
                + 1
            )
            log_ratio = np.log((target_counts + 1) / expected)
            shrinkage = (
                settings.standard_errors / np.sqrt(expected) + settings.dead_zone
            )
            log_ratios[fold] = log_ratio - log_ratio.clip(-shrinkage, shrinkage)
    return log_ratios


def _score_texts(log_ratios: np.ndarray, texts: pa.Array, folds: pa.Array) -> pa.Array:
    bucket_bits = log_ratios.shape[1].bit_length() - 1
    table_offsets = folds.to_numpy() << bucket_bits
    ngram_counts = np.zeros(len(texts), np.int64)
    ratio_sums = np.zeros(len(texts))
    for row_slice, chunk in Texts.of(texts).runs():
        doc_idx, bucket = hash_ngrams(chunk, bucket_bits)
        ngram_counts[row_slice] = np.bincount(doc_idx, None, len(chunk.sizes))
        ratio_sums[row_slice] = np.bincount(
            doc_idx,
            log_ratios.take(table_offsets[row_slice][doc_idx] + bucket),
            len(chunk.sizes),
        )
    return pa.StructArray.from_arrays([ngram_counts, ratio_sums], ["n_grams", "ratio"])


def _fit_ngram_offset(
    rates: np.ndarray, is_target: np.ndarray, rejection_cost: float
) -> float:
    """Return the negated minimum-cost threshold on labelled per-n-gram log ratios, floored at 0."""
    if not len(rates):
        return 0.0
    unique_rates, rank = np.unique(rates, return_inverse=True)
    gains = np.cumsum(np.bincount(rank, np.where(is_target, -rejection_cost, 1.0)))
    thresholds = np.append(
        2 * unique_rates[0], (unique_rates[:-1] + unique_rates[1:]) / 2
    )
    return max(-float(thresholds[np.append(0, gains[:-1]).argmax()]), 0.0)


def _gumbel_key(
    log_weight: Column, identity_columns: Sequence, settings: ResamplingSettings
) -> Column:
    """Build the sampling key. Its noise is a document hash, so it is stable across passes and retries."""
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(settings.seed), *identity_columns), 12
    )
    gumbel_noise = -F.ln(-F.ln((random_bits + 0.5) / 2**52))
    key = (log_weight / settings.temperature + gumbel_noise) * 2**_FRACTION_BITS
    limit = 2 ** (_KEY_BITS - 1)
    return (
        F.least(F.greatest(key, F.lit(-limit)), F.lit(limit - 1)).cast("bigint") + limit
    )


def _top_k_threshold(
    weights_df: DataFrame, k: int | None, settings: ResamplingSettings
) -> int:
    key = _gumbel_key(F.col("log_weight"), IDENTITY_COLUMNS, settings).alias("key")
    k = weights_df.where("log_weight >= 0").count() if k is None else k
    return _kth_largest(weights_df.select(key), k)


def _kth_largest(keys_df: DataFrame, k: int) -> int:
    """Find the k-th largest ``key`` by radix select on fixed-size histograms, avoiding a global sort."""
    if k <= 0:
        return 2**_KEY_BITS
    prefix = 0
    for shift in range(_KEY_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        candidates_df = keys_df.where(
            F.shiftright("key", shift + _DIGIT_BITS) == prefix
        )
        histogram = candidates_df.groupBy(F.shiftright("key", shift)).count().collect()
        for prefix, row_count in sorted(histogram, reverse=True):
            if k <= row_count:
                break
            k -= row_count
    return prefix
