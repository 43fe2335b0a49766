"""Tests that sharing one fetch between real and dry runs gives the same results as fetching separately."""

from dataclasses import replace
from functools import partial

import pytest

from skyledger.loading import run_log
from skyledger.loading.runs import fetch_together, load_runs, preview_runs
from skyledger.plans.runs import run_city_report
from skyledger.sources.datasets import read_dataset
from skyledger.sources.previews import read_previews
from skyledger.sources.services import RecordedServices
from tests.awkward_data import write_edge_case_datasets
from tests.support import assert_rows_equal, data_dir, collect_file_scans


def test_city_report_scans_each_input_once(spark):
    scans = collect_file_scans(
        spark, partial(run_city_report, spark, data_dir("sf0.001"))
    )
    for name in ("fetch_runs", "geocode_responses", "weather_responses"):
        assert sum(f"{name}.parquet" in source for source, _ in scans) == 1, name


@pytest.mark.parametrize("which", ["true", "false"])
def test_shared_fetch_produces_same_loads_previews_and_reports(
    spark, warehouse, tmp_path, which
):
    base_dir = write_edge_case_datasets(tmp_path)
    runs_df, services = read_dataset(spark, base_dir, "fetch_runs").filter(
        which
    ), RecordedServices(spark, base_dir)
    runs_df = runs_df.union(runs_df.filter("run_id < 6"))

    def make_log_listener(name):
        return partial(run_log.deliver, folder=f"{base_dir}/{name}")

    def load_and_preview(name, source, listener=None):
        target_warehouse = replace(warehouse, main_table=name)
        preview_dir = f"{base_dir}/{name}/previews"
        reports = [
            load_runs(runs_df, source, target_warehouse, listener),
            preview_runs(runs_df, source, preview_dir, listener),
        ]
        log_df = run_log.read_city_reports(spark, f"{base_dir}/{name}")
        output_dfs = [
            log_df,
            target_warehouse.observations().read(),
            read_previews(spark, preview_dir),
            *(r.runs for r in reports),
        ]
        return [replace(report, runs=None) for report in reports], output_dfs

    expected_totals, expected_dfs = load_and_preview(
        "apart", services, make_log_listener("apart")
    )
    with fetch_together(
        runs_df, services, make_log_listener("together")
    ) as shared_fetch:
        actual_totals, actual_dfs = load_and_preview("together", shared_fetch)
        with pytest.raises(ValueError, match="listener"):
            load_runs(runs_df, shared_fetch, warehouse, make_log_listener("again"))
    assert actual_totals == expected_totals
    for actual_df, expected_df in zip(actual_dfs, expected_dfs, strict=True):
        assert_rows_equal(actual_df, expected_df)
