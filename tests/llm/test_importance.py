import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from depotmart.llm import corpus, importance
from depotmart.llm.buffers import Texts
from depotmart.llm.importance import ResamplingSettings
from depotmart.llm.ngrams import hash_ngrams
from depotmart.llm.queries import target_labels
from tests.llm.texts import documents, generate_text
from tests.support import data_dir, get_query_plan, collect_sorted_rows


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, target boolean").withColumn(
        "text", F.lit(1)
    )


def features(*texts: str) -> list[list[int]]:
    doc_indices, buckets = hash_ngrams(Texts.of(pa.array(texts)), 18)
    return [buckets[doc_indices == i].tolist() for i in range(len(texts))]


def test_batched_features_match_per_text_features():
    texts = ["Red fox, red", "red", "", "fox", " \n", "RED\n fox ,red"]
    batched = features(*texts)
    assert batched == [features(text)[0] for text in texts]
    assert list(map(len, batched)) == [7, 1, 0, 1, 0, 7] and batched[0] == batched[5]
    assert batched[0][0] == batched[0][3] == batched[1][0] != batched[3][0]
    assert features("a b")[0][2] != features("b a")[0][2]
    assert features("a a")[0][2] == features("b b")[0][2]


def test_accuracy_on_held_out_labels(spark):
    folder = data_dir("sf0.1")
    docs_df = corpus.read_table(spark, folder, "documents")
    labels_df = target_labels(spark, folder)
    sample_df = importance.resample(docs_df, labels_df.where("doc_id % 3 != 0"))
    held_out_df = corpus.read_table(spark, folder, "labels").where("doc_id % 3 = 0")
    eval_pdf = sample_df.join(held_out_df, "doc_id").toPandas()
    assert eval_pdf.query("quality == 1 and toxic == 0").keep.mean() > 0.99
    assert eval_pdf.query("quality == 0").keep.mean() < 0.02
    assert eval_pdf.query("toxic == 1").keep.mean() < 0.5


def test_filter_returns_exact_sample_without_shuffling_text(spark):
    folder = data_dir("sf0.01")
    docs_df = corpus.read_table(spark, folder, "documents")
    labels_df = target_labels(spark, folder)
    sampled_ids = collect_sorted_rows(
        importance.resample(docs_df, labels_df, 400).where("keep"), "doc_id"
    )
    filtered_df = importance.filter_resampled(docs_df, labels_df, 400)
    assert (
        len(sampled_ids) == 400
        and collect_sorted_rows(filtered_df, "doc_id") == sampled_ids
    )
    assert (
        "Exchange" not in get_query_plan(filtered_df)
        and get_query_plan(filtered_df).count("<lambda>") == 1
    )


def test_gumbel_top_k_samples_k_rows_proportional_to_weights(spark):
    columns = "id AS doc_key", "0L AS doc_hash", "ln(1 + id % 3) AS log_weight"
    weights_df = spark.range(60_000).selectExpr(*columns)
    base_settings = ResamplingSettings(temperature=1.0)

    def sample_keys(df, k: int, settings=base_settings) -> list[int]:
        sampled_df = importance.gumbel_top_k(df, k, settings).where("keep")
        return [key for (key,) in collect_sorted_rows(sampled_df, "doc_key")]

    sample = sample_keys(weights_df, 3000)
    assert (
        len(sample) == 3000 and sample_keys(weights_df.repartition(3), 3000) == sample
    )
    assert np.bincount(np.array(sample) % 3) == pytest.approx(
        [500, 1000, 1500], rel=0.12
    )
    assert (
        sample_keys(weights_df, 3000, ResamplingSettings(temperature=1.0, seed=1))
        != sample
    )
    assert [len(sample_keys(weights_df.limit(50), k)) for k in (0, 1, 50, 70)] == [
        0,
        1,
        50,
        50,
    ]


def test_drops_spam_and_keeps_edge_case_rows(spark):
    # Synthetic spam: every word is followed by dollar signs.
    spam_rows = [
        (n, generate_text(n, 80).replace(" ", "$$$ ")) for n in range(200, 240)
    ]
    edge_case_rows = [
        (300, None),
        (301, ""),
        (None, generate_text(302, 80)),
        *[(303, generate_text(303, 30_000))] * 2,
    ]
    clean_rows = [(n, generate_text(n, 80)) for n in range(200)] + edge_case_rows
    labels = [(n, n < 200) for n in range(0, 240, 2)] + [
        (200, True),
        (None, True),
        (1, None),
    ]
    docs_df = documents(spark, clean_rows + spam_rows)
    filtered_df = importance.filter_resampled(docs_df, make_labels_df(spark, labels))
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == collect_sorted_rows(
        documents(spark, clean_rows), "doc_id"
    )


def test_empty_labels_and_empty_documents(spark):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    assert importance.filter_resampled(docs_df, make_labels_df(spark, [])).count() == 2
    assert (
        importance.resample(
            docs_df.limit(0), make_labels_df(spark, [(1, True)])
        ).collect()
        == []
    )
