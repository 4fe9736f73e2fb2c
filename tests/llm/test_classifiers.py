"""Test held-out accuracy and edge cases for the quality, toxicity and language classifiers."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyrail.llm import queries
from tallyrail.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
)
from tallyrail.llm.quality import fit_quality_model, score_quality
from tallyrail.llm.sampling import balanced_sample
from tallyrail.llm.tables import read_corpus_table
from tallyrail.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.helpers import physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

# Nonsense placeholders for toxic words; the surrounding sentences are synthetic test data.
TOXIC_WORDS = ("zorgle", "blarfy", "quonk")


def recall_per_class(scored_df, labels_df, label_col):
    """Return the recall for labels 0 and 1 on held-out documents."""
    grouped = scored_df.filter("held_out").join(labels_df, "doc_id").groupBy(label_col)
    return [
        recall
        for _, recall in collect_sorted_rows(
            grouped.agg(F.expr(f"avg(int(predicted = {label_col}))"))
        )
    ]


@pytest.mark.parametrize(
    ("query", "column", "least"),
    [
        (queries.quality_scores, "quality", (0.9, 0.97)),
        (queries.toxicity_scores, "toxic", (0.99, 0.9)),
    ],
)
def test_held_out_recall_meets_threshold(spark, data_root, query, column, least):
    data_dir = str(data_root / "sf0.1")
    recalls = recall_per_class(
        query(spark, data_dir), read_corpus_table(spark, data_dir, "labels"), column
    )
    assert recalls[0] >= least[0] and recalls[1] >= least[1]


def test_held_out_language_accuracy_meets_threshold(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.language_predictions(spark, sample_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path, query):
    data_dir = str(data_root / "sf0.001")
    baseline_df = query(spark, data_dir)
    labels_df = read_corpus_table(spark, data_dir, "labels").join(baseline_df, "doc_id")
    flip_exprs = (
        f"if(held_out, 1 - {name}, {name}) AS {name}" for name in ("quality", "toxic")
    )
    labels_df.selectExpr("doc_id", *flip_exprs).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = read_corpus_table(spark, data_dir, "documents").withColumn(
        "lang", F.lit("xx")
    )
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        baseline_df
    )


def test_balanced_sample_is_bounded_and_preserves_minority_class(spark):
    df = spark.range(5_000).selectExpr("id", "if(id < 20, 'rare', 'common') AS label")
    sample_df = balanced_sample(df, "id", 100)
    counts = dict(sample_df.groupBy("label").count().collect())
    assert counts["rare"] == 20 and 25 < counts["common"] <= 80
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        balanced_sample(df.repartition(5), "id", 100)
    )


def create_labelled_data(spark, texts_and_labels):
    """Create document and label DataFrames that include nulls, duplicates and an orphaned label."""
    texts, labels = zip(*texts_and_labels, strict=True)
    docs_df = create_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (-1, None), (None, "x")]
    )
    edge_cases = [
        (0, labels[0], labels[0]),
        (1, None, None),
        (None, 1, 1),
        (-1, 1, 1),
        (-2, 0, 0),
    ]
    labels_df = table(
        spark,
        "labels",
        [*((n, label, label) for n, label in enumerate(labels)), *edge_cases],
    )
    return with_conflicting_columns(docs_df), with_conflicting_columns(labels_df)


def assert_scores_edge_case_rows(spark, score_fn, model):
    result_df = score_fn(
        with_conflicting_columns(create_documents_df(spark, edge_case_rows())), model
    )
    assert physical_plan(result_df.filter("score > 0.5")).count("ArrowEvalPython") == 1
    rows = result_df.collect()
    assert len(rows) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({row.score for row in rows if not row.text}) == 1
    assert len({row.score for row in rows if row.text == generate_text(6, 40)}) == 1


def test_quality_score_uses_full_text(spark):
    def corrupt(text):
        return text.upper().replace(" ", "!! ")

    examples = [
        (generate_text(n, 80), 1) if n % 3 else (corrupt(generate_text(n, 80)), 0)
        for n in range(120)
    ]
    model = fit_quality_model(*create_labelled_data(spark, examples))
    mostly_bad = generate_text(-1, 500) + corrupt(generate_text(-2, 9_000))
    mostly_good = corrupt(generate_text(-1, 500)) + generate_text(-2, 9_000)
    bad_score, good_score = model.scores(pa.array([mostly_bad, mostly_good]))
    assert bad_score < 0.1 and good_score > 0.9
    assert_scores_edge_case_rows(spark, score_quality, model)


@pytest.mark.parametrize("marks", [(), (0,), (0, 0, 0, 0)])
def test_score_is_constant_when_trained_on_fewer_than_two_classes(spark, marks):
    docs_df = create_documents_df(spark, [(n, generate_text(n, 30)) for n in range(4)])
    labels_df = table(
        spark, "labels", [(n, label, label) for n, label in enumerate(marks)]
    )
    texts = pa.array(["", generate_text(9, 50)])
    for fit, max_score in ((fit_quality_model, 0.5), (fit_toxicity_model, 0.49)):
        (score,) = set(fit(docs_df, labels_df).scores(texts))
        assert score <= max_score


def test_detects_toxic_word_at_end_of_long_text(spark):
    labels = [int(n % 4 == 0) for n in range(200)]
    examples = [
        (f"{generate_text(n, 40)} {TOXIC_WORDS[n % 3] * label}", label)
        for n, label in enumerate(labels)
    ]
    model = fit_toxicity_model(*create_labelled_data(spark, examples))
    rows = [
        (1, generate_text(-1, 50_000)),
        (2, f"{generate_text(-1, 50_000)} (ZORGLES!)"),
        (3, None),
    ]
    assert collect_sorted_rows(
        drop_toxic(create_documents_df(spark, rows), model), "doc_id"
    ) == [(1,), (3,)]
    assert_scores_edge_case_rows(spark, score_toxicity, model)


def test_pairing_prevents_false_positives_on_identity_terms(spark):
    # In these synthetic examples, the identity term only appears next to a toxic word.
    toxic_examples = [
        (f"{generate_text(n, 9)}. The gay {TOXIC_WORDS[n % 3]} came.", 1)
        for n in range(60)
    ]
    tables = create_labelled_data(
        spark,
        toxic_examples
        + [(f"{generate_text(-n, 9)}. The cook came.", 0) for n in range(200)],
    )
    texts = pa.array(["My gay friend cooks.", "The zorgle came."])
    baseline_scores, paired_scores = (
        fit_toxicity_model(*tables, pairing_strength=strength).scores(texts)
        for strength in (0, 1)
    )
    assert baseline_scores[0] > 0.5
    assert paired_scores[0] < 0.1 and paired_scores[1] > 0.9


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(4)
    languages = rng.choices(["xa", "xb", "xc"], [20, 3, 1], k=300)
    rows = [
        (n, generate_text(n, 80, lang), lang, None, None)
        for n, lang in enumerate(languages)
    ]
    edge_cases = [
        (None, None, "xa", None, None),
        (1, "ko", None, None, None),
        (2, "42", "xd", None, None),
    ]
    return fit_language_model(
        with_conflicting_columns(table(spark, "documents", rows + edge_cases))
    )


def test_identify_language_handles_edge_cases(spark, language_model):
    mostly_xb_text = f"{generate_text(1, 900, 'xa')} {generate_text(1, 9_000, 'xb')}"
    rows = [
        *edge_case_rows(),
        (20, mostly_xb_text),
        (21, generate_text(2, 4, "xc").upper()),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    actual = identify_language(docs_df, language_model).collect()
    assert language_model.languages == ("xa", "xb", "xc") and len(actual) == len(rows)
    assert {row.doc_id: row.lang_pred for row in actual if (row.doc_id or 0) > 0} == {
        **dict.fromkeys((1, 2, 3, 4), "und"),
        **{5: "xa", 6: "xa", 20: "xb", 21: "xc"},
    }
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1
        for row in actual
    )


def test_filter_keeps_only_confident_predictions_in_target_languages(
    spark, language_model
):
    texts = [
        generate_text(-1, 50, "xa"),
        generate_text(-1, 50, "xb"),
        "ひらがなだけのぶんしょうです" * 9,
        None,
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    assert collect_sorted_rows(
        filter_by_language(docs_df, language_model), "doc_id"
    ) == [(0,), (1,)]
    assert collect_sorted_rows(
        filter_by_language(docs_df, language_model, ["xb"]), "doc_id"
    ) == [(1,)]


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_model(table(spark, "documents", []))
    assert model.predict(pa.array(["ko lu"])).to_pylist() == [
        {"lang_pred": "und", "score": 0}
    ]
