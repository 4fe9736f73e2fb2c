"""Test the corpus pipeline end to end and each stage on edge cases."""

import pytest

import corpus_pipeline
from tallyrail.sources.workspace import materialize
from tests.helpers import physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)

PASSAGE = generate_text("passage", 60)
# Synthetic documents that trigger the pipeline stages. "zorgle" is a placeholder toxic word.
INJECTED_DOCS = {
    1_000: "1234 5678",
    1_001: f"{generate_text('rude', 80)} zorgle",
    1_002: generate_text(1, 80),
    1_003: f"{generate_text(2, 80)} one more",
    1_004: f"{generate_text('first', 90)} {PASSAGE}",
    1_005: f"{PASSAGE} {generate_text('second', 90)}",
    1_006: PASSAGE,
}
CLEAN_DOC_IDS = [doc_id for doc_id in range(90) if doc_id % 3]


def create_documents_table(spark, rows):
    rows_with_metadata = [
        (doc_id, text, "xa", None, text and len(text) or None) for doc_id, text in rows
    ]
    return table(spark, "documents", rows_with_metadata)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        n: generate_text(n, 80) + ("" if n in CLEAN_DOC_IDS else " zorgle")
        for n in range(90)
    }
    create_documents_table(spark, (texts | INJECTED_DOCS).items()).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = table(
        spark, "labels", [(n, 1, int(n not in CLEAN_DOC_IDS)) for n in texts]
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def run_pipeline_stages(spark, docs_df, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = materialize(stage(spark, docs_df, data_dir))
    return results


def test_each_stage_removes_only_targeted_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    results = run_pipeline_stages(spark, docs_df, folder)
    ids_by_stage = {
        name: {row.doc_id for row in df.collect()} for name, df in results.items()
    }
    assert ids_by_stage["language"] == {*range(90), *range(1_001, 1_007)}
    assert ids_by_stage["toxicity"] == {*CLEAN_DOC_IDS, *range(1_002, 1_007)}
    assert ids_by_stage["near_duplicates"] == {*CLEAN_DOC_IDS, 1_004, 1_005, 1_006}
    assert (
        ids_by_stage["repeated_passages"]
        == ids_by_stage["packing"]
        == {*CLEAN_DOC_IDS, 1_004, 1_005}
    )

    (changed_row,) = results["repeated_passages"].exceptAll(docs_df).collect()
    assert split_words(changed_row.text) == split_words(generate_text("second", 90))
    assert changed_row.n_chars == len(changed_row.text)
    assert collect_sorted_rows(
        corpus_pipeline.run_pipeline(spark, folder)
    ) == collect_sorted_rows(results["packing"])


@pytest.mark.parametrize(
    ("stage", "wanted"),
    [
        (corpus_pipeline.filter_languages, [None, 5, 6, 6, 6]),
        (corpus_pipeline.filter_toxicity, [None, None, -8, 1, 2, 3, 4, 5, 6, 6, 6]),
        (corpus_pipeline.drop_copies, [None, -8, 1, 2, 3, 4, 5, 6, 6]),
        (
            corpus_pipeline.cut_repeated_passages,
            [None, None, -8, 1, 2, 3, 4, 5, 6, 6, 6],
        ),
    ],
)
def test_stages_handle_edge_cases_and_preserve_schema(spark, folder, stage, wanted):
    docs_df = with_conflicting_columns(create_documents_table(spark, edge_case_rows()))
    result_df = stage(spark, docs_df, folder)
    assert (
        result_df.dtypes == docs_df.dtypes
        and physical_plan(result_df).count("ArrowEvalPython") <= 1
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_words") == [
        (doc_id, "mine") for doc_id in wanted
    ]


def test_packing_handles_edge_cases(spark, folder):
    docs_df = with_conflicting_columns(create_documents_table(spark, edge_case_rows()))
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, folder)
    assert packed_df.filter("start = 0").count() == len(edge_case_rows())


def test_empty_input_produces_empty_output(spark, folder):
    assert (
        run_pipeline_stages(spark, create_documents_table(spark, []), folder)[
            "packing"
        ].collect()
        == []
    )
