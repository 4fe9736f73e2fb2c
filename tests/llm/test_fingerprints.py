"""Test Merkle tree fingerprinting and change detection."""

import pytest

from tallyrail.llm.fingerprints import (
    find_changed_documents,
    compare_versions,
    with_fingerprints,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def test_fingerprints_match_iff_texts_are_equal(spark):
    similar_texts = [
        "a\nb",
        "a\n\nb",
        "b\na",
        "a\nb\n",
        "a b",
        "a. b",
        "a.b",
        "\n",
        ".",
        "A\nb",
    ]
    rows = [*edge_case_rows(), *enumerate(similar_texts, 20)]
    actual = with_fingerprints(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    pairs = {(row.text or "", row.fingerprint) for row in actual}
    assert (
        len(pairs)
        == len({text or "" for _, text in rows})
        == len({root for _, root in pairs})
    )
    assert len(actual) == len(rows) and all(
        row.tree.size == len(row.text or "") for row in actual
    )


def test_compare_versions_reports_sentence_level_diffs(spark):
    prefix = f"{generate_text(1, 3_000)}. "
    suffix = generate_text(2, 3_000)
    pairs = [
        (f"{prefix}Öld 😀 words. {suffix}", f"{prefix}New. {suffix}"),
        ("One.\nTwo.\n", "Two.\nOne.\n"),
        ("Again.\n" * 3, "Again.\n" * 2),
        ("Left", "Right"),
        (None, ""),
        ("Gone", None),
    ]
    df = spark.createDataFrame(pairs, "text string, other string")
    actual = compare_versions(
        with_conflicting_columns(df), {"result": "other"}
    ).collect()
    offset = len(prefix)
    assert [tuple(row.result[1:]) for row in actual] == [
        (
            pytest.approx(1 - 18 / (2 * len(prefix + suffix) + 18)),
            [(offset, offset + 13)],
            [(offset, offset + 5)],
        ),
        (1, [], []),
        (0.8, [(14, 21)], []),
        (0, [(0, 4)], [(0, 5)]),
        (1, [], []),
        (0, [(0, 4)], []),
    ]
    assert [row.fingerprint == row.result.fingerprint for row in actual] == [
        0,
        0,
        0,
        0,
        1,
        0,
    ]


def test_detects_snapshot_changes_without_text_column(spark):
    old_rows = [
        (1, "Same."),
        (1, "Same."),
        (2, "Kept. Old."),
        (3, "Gone."),
        (None, "Nameless."),
    ]
    new_rows = [(1, "Same."), (2, "Kept. Newer."), (4, None)]
    before_df, after_df, empty_df = (
        with_fingerprints(create_documents_df(spark, rows)).drop("text")
        for rows in (old_rows, new_rows, [])
    )
    assert collect_sorted_rows(
        find_changed_documents(before_df, after_df),
        "doc_id",
        "change",
        "removed",
        "added",
    ) == [
        (2, "edited", [(6, 10)], [(6, 12)]),
        (3, "deleted", None, None),
        (4, "added", None, None),
    ]
    assert find_changed_documents(empty_df, empty_df).collect() == []
