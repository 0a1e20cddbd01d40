"""Queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotmart.llm import (
    decontamination,
    importance,
    packing,
    repeats,
    reputation,
    sharding,
    simhash,
    token_counts,
)
from depotmart.llm.corpus import read_table
from depotmart.llm.tokenizing import resolve_tokenizer_path
from depotmart.llm.urls import ALLOW, BLOCK, Rule
from depotmart.sources.scratch import new_scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
NUM_SHARDS = 8
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def target_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the labelled documents, with ``target`` set for high-quality ones not marked toxic."""
    is_target = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    return read_table(spark, sf_dir, "labels").select(
        "doc_id", is_target.alias("target")
    )


def word_piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown tokens in each document."""
    vocabulary = token_counts.Vocabulary.load(
        resolve_tokenizer_path(COUNTING_VOCABULARY)
    )
    return token_counts.count_tokens(read_table(spark, sf_dir, "documents"), vocabulary)


def quality_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's importance weight and whether resampling keeps it."""
    docs = read_table(spark, sf_dir, "documents")
    resampled = importance.resample(docs, target_labels(spark, sf_dir))
    return resampled.select("doc_id", "keep", "log_weight", "n_grams")


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sequence and offset of each document chunk, packed into 2,048-token sequences."""
    docs = read_table(spark, sf_dir, "documents")
    return packing.pack_layout(docs, resolve_tokenizer_path(PACKING_TOKENIZER))


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return per-document counts and a hash of the remainder."""
    removals = repeats.compute_repeat_removals(read_table(spark, sf_dir, "documents"))
    return removals.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the matched items and their edit distance."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to its host's junk page rate."""
    pages = read_table(spark, sf_dir, "pages")
    labels = pages.select("url", reputation.is_junk_page(F.col("html")).alias("bad"))
    return reputation.classify_urls(
        pages, reputation.compute_host_reputation(labels), URL_RULES
    )


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def virtual_slot_sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to eight byte-balanced shards; ``slot`` is the position within the shard."""
    store = sharding.SlotMapStore(spark, new_scratch_path(spark, "slot-maps"))
    assignments = sharding.shard_documents(
        read_table(spark, sf_dir, "documents"), store, NUM_SHARDS
    )
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
