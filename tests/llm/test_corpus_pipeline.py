from collections import defaultdict

from tokenizers import Tokenizer

import corpus_pipeline
from depotmart.llm.queries import PACKING_TOKENIZER
from depotmart.llm.tokenizing import resolve_tokenizer_path
from tests.llm.texts import documents, generate_text
from tests.support import collect_sorted_rows


def write_input_tables(spark, folder, doc_rows, label_rows, benchmark_rows) -> str:
    tables = {
        "documents": documents(spark, doc_rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": spark.createDataFrame(
            label_rows, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            benchmark_rows, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_pipeline_applies_all_stages_and_preserves_clean_text(spark, tmp_path):
    clean_docs = {n: generate_text(n, 120) for n in range(100)} | {
        100: generate_text(100, 5000),
        None: generate_text(101, 90),
    }
    passage = generate_text(500, 60)
    benchmark_item = generate_text(501, 30)
    dirty_docs = {
        # Synthetic spam, an exact duplicate, a near-duplicate, a repeated passage and a benchmark leak.
        **{n: generate_text(n, 120).replace(" ", "!! ") for n in range(200, 230)},
        300: clean_docs[0],
        301: clean_docs[100] + " ba",
        302: f"{generate_text(302, 80)}1{passage}1",
        303: f"2{passage}2{generate_text(303, 80)}",
        304: f"{generate_text(304, 80)} {benchmark_item}",
        305: None,
    }
    labels = [(n, int(n < 200), 0) for n in [*range(0, 100, 2), *range(200, 230, 2)]]
    rows = [*clean_docs.items(), *dirty_docs.items(), (1, clean_docs[1])]
    folder = write_input_tables(spark, tmp_path, rows, labels, [(1, benchmark_item)])

    pieces_by_doc = defaultdict(list)
    for sequence in corpus_pipeline.run(spark, folder).collect():
        token_ids = iter(sequence.ids)
        for doc_id, start, length in zip(
            sequence.doc_ids, sequence.starts, sequence.lengths
        ):
            pieces_by_doc[doc_id].append(
                (start, [next(token_ids) for _ in range(length)])
            )
    decode = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER)).decode
    token_ids = {
        doc_id: [n for _, ids in sorted(pieces) for n in ids]
        for doc_id, pieces in pieces_by_doc.items()
    }
    texts = {doc_id: decode(ids[:-1]) for doc_id, ids in token_ids.items()}
    assert texts == clean_docs | {
        302: f"{generate_text(302, 80)}11",
        303: f"22{generate_text(303, 80)}",
        305: "",
    }


def test_passage_removal_updates_character_count(spark):
    passage = generate_text(1, 60)
    docs_df = documents(spark, [(1, f"水{passage}"), (2, f"ab{passage}")])
    docs_df = docs_df.selectExpr("*", "0L AS n_chars")
    result_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, "unused")
    assert result_df.dtypes == docs_df.dtypes and collect_sorted_rows(
        result_df, "text", "n_chars"
    ) == [("ab", 2), ("水", 1)]


def test_empty_tables(spark, tmp_path):
    folder = write_input_tables(spark, tmp_path, [], [], [])
    output_path = str(tmp_path / "sequences")
    corpus_pipeline.main(["--data", folder, "--output", output_path])
    assert spark.read.parquet(output_path).collect() == []
