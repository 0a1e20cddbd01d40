"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is materialized as Parquet and read back as
the next stage's ``docs``, so no stage is recomputed. ``sf_dir`` is a data directory containing the
``documents``, ``labels`` and ``benchmark`` tables.

Every stage except the last preserves its input columns, regardless of their names. Null text is
treated as empty, a null id is a valid id, and empty input produces empty output. Rows with the same
id and text are duplicates, and the near-duplicate stage keeps only one of them.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotmart.llm import decontamination, importance, packing, repeats, simhash
from depotmart.llm.corpus import read_table, stage
from depotmart.llm.queries import PACKING_TOKENIZER, target_labels
from depotmart.llm.tokenizing import resolve_tokenizer_path
from depotmart.session import get_session
from depotmart.sources.scratch import ScratchSpace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that importance resampling rejects as low quality or toxic."""
    return importance.filter_resampled(docs, target_labels(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each SimHash group."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 200 bytes or more, and drop documents left with no text."""
    stripped_df = repeats.strip_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return stripped_df
    return stripped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most 2,048 token ids."""
    return packing.pack_sequences(docs, resolve_tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents, deleting each stage's output once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = ScratchSpace(spark)
    for _, stage_fn in STAGES:
        scratch = ScratchSpace(spark)
        docs = stage(stage_fn(spark, docs, sf_dir), scratch)
        previous_scratch.discard()
        previous_scratch = scratch
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("--data", required=True, help="the data folder")
    parser.add_argument(
        "--output", required=True, help="a new Parquet folder for the sequences"
    )
    args = parser.parse_args(argv)
    run(get_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
