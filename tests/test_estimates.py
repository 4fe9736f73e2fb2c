"""Test that sampling, sketches, synthetic data and the failure model meet their error bounds."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tallyrail.operators import synthesis
from tallyrail.operators.store_rows import cell_counts
from tallyrail.plans import run_logs, store_scans, warehouse
from tallyrail.sources.inputs import read_table
from tests.helpers import collect_sorted_rows, sql_rows


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_proportions(values, proportions):
    counts = Counter(values)
    assert counts.keys() <= proportions.keys()
    for value, proportion in proportions.items():
        expected_count = counts.total() * proportion
        assert (
            abs(counts[value] - expected_count) <= 5 * math.sqrt(expected_count) + 3
        ), value


def assert_uniform(values, categories):
    assert_proportions(values, dict.fromkeys(categories, 1 / len(categories)))


def test_approx_active_customers_within_tolerance(spark, data_dir):
    payments_df = read_table(spark, data_dir, "payments")
    customers_by_day = defaultdict(list)
    for customer_id, payment_ts in collect_sorted_rows(
        payments_df, "customer_id", "payment_ts"
    ):
        customers_by_day[payment_ts.date()].append(customer_id)

    rows = collect_sorted_rows(warehouse.active_customers_approx(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (day, len(customers_by_day[day])) for day in sorted(customers_by_day)
    ]
    for day, _, *estimates in rows:
        for estimate, window_days in zip(estimates, (1, 7, day.day), strict=True):
            window_customers = (
                customers_by_day[other_day]
                for other_day in customers_by_day
                if 0 <= (day - other_day).days < window_days
            )
            exact_count = len(set().union(*window_customers))
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_latency_percentiles_within_tolerance(spark, data_dir):
    sql = """
        SELECT query_type, layout, list_sort(list(execution_time_ms))
        FROM (SELECT DISTINCT * FROM query_log)
        WHERE status = 'success' AND execution_time_ms IS NOT NULL
        GROUP BY ALL"""
    latencies_by_group = {
        (query_type, layout): latencies
        for query_type, layout, latencies in sql_rows(sql, data_dir)
    }
    estimates_df = run_logs.latency_percentiles_approx(spark, data_dir)
    for query_type, layout, run_count, *percentiles in estimates_df.collect():
        latencies = latencies_by_group.pop((query_type, layout))
        assert run_count == len(latencies) and percentiles == sorted(percentiles)
        for estimate, p in zip(percentiles, (0.5, 0.95, 0.99), strict=True):
            min_rank = max(math.floor((p - 0.002) * run_count), 1)
            max_rank = min(math.ceil((p + 0.002) * run_count) + 1, run_count)
            assert latencies[min_rank - 1] <= estimate <= latencies[max_rank - 1]
    assert not latencies_by_group


def test_row_sample_selects_ten_percent_of_rows_with_all_cells(spark, data_dir):
    def sample_rows(**kwargs):
        cells_df = store_scans.cells_row_sample(spark, data_dir, **kwargs)
        return set(collect_sorted_rows(cell_counts(cells_df)))

    all_rows = set(
        collect_sorted_rows(cell_counts(read_table(spark, data_dir, "payment_cells")))
    )
    sampled = sample_rows()
    assert sampled <= all_rows and sampled == sample_rows() != sample_rows(seed=1)
    sampled_counts = Counter(layout for layout, *_ in sampled)
    for layout, row_count in Counter(layout for layout, *_ in all_rows).items():
        assert (
            abs(sampled_counts[layout] - 0.1 * row_count)
            <= 5 * math.sqrt(0.09 * row_count) + 1
        )


def test_synthetic_payments_depend_on_seed_not_partitioning(spark, monkeypatch):
    def generate_records(seed):
        return collect_sorted_rows(synthesis.synthesize_records(spark, 200, seed=seed))

    baseline = generate_records(1)
    monkeypatch.setattr(synthesis, "ROWS_PER_TASK", 3)
    assert baseline == generate_records(1) != generate_records(2)


def scored_payments(data_dir):
    sql = """
        SELECT transaction_id, status = 'FAILED'
        FROM (SELECT DISTINCT * FROM payments)
        QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1
            AND status IN ('COMPLETED', 'FAILED')
            AND epoch_us(payment_ts) >= epoch_us(TIMESTAMP '2024-03-01')"""
    return sorted(sql_rows(sql, data_dir))


def test_failure_model_quality_on_holdout_month(spark, large_dir, tmp_path):
    predictions = collect_sorted_rows(
        warehouse.payment_failure_model(spark, large_dir, tmp_path)
    )
    assert [row[:2] for row in predictions] == scored_payments(large_dir)

    is_failed, scores = (
        np.array([row[index] for row in predictions]) for index in (1, 2)
    )
    negative_scores = np.sort(scores[~is_failed])
    negatives_below = (
        sum(
            np.searchsorted(negative_scores, scores[is_failed], side)
            for side in ("left", "right")
        )
        / 2
    )
    roc_auc = negatives_below.mean() / len(negative_scores)
    assert roc_auc >= 0.75
    assert (
        0 < scores.min()
        and scores.max() < 1
        and abs(scores.mean() - is_failed.mean()) <= 0.02
    )
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics["area_under_roc"] == pytest.approx(roc_auc, abs=0.002)
    assert (tmp_path / "model").is_dir()


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_failure_model_scores_all_payments_deterministically(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    first_run, second_run = (
        collect_sorted_rows(warehouse.payment_failure_model(spark, input_dir))
        for _ in range(2)
    )
    assert first_run == second_run
    assert [row[:2] for row in first_run] == scored_payments(input_dir)
    assert all(0 < probability < 1 for *_, probability in first_run)
