"""Test corpus queries against DuckDB where reference SQL exists, and all of them on empty tables."""

import pytest

from tallyrail.llm import queries
from tallyrail.llm.__main__ import main
from tallyrail.llm.tables import SCHEMAS
from tests.helpers import assert_matches_sql
from tests.llm.corpus import table

QUERIES_WITH_SQL = (
    queries.nearest_embeddings,
    queries.deduplicated_passages,
    queries.url_verdicts,
    queries.near_duplicate_components,
)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in SCHEMAS:
        table(spark, name, []).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir), queries.get_reference_sql(query), sample_dir
    )


@pytest.mark.parametrize("query", queries.QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_cli_writes_query_result(spark, sample_dir, tmp_path):
    main(
        [
            "sampled_segmentations",
            "--data",
            sample_dir,
            "--output",
            f"{tmp_path}/pieces",
        ]
    )
    lossless_count = spark.read.parquet(f"{tmp_path}/pieces").filter("lossless").count()
    assert (
        lossless_count == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
