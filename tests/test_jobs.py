"""Job-level behaviour: stored partitions, serving extract, reruns and failures."""

from __future__ import annotations

import tempfile

import pytest


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_checks_on_a_missing_table_are_reported_not_run(spark, sf0001):
    import os

    from fairway.plans import quality

    partial = scratch()
    for name in os.listdir(sf0001):
        if name != "vendor_forecast.parquet":
            os.symlink(os.path.join(sf0001, name), os.path.join(partial, name))
    report = quality.run_quality_checks(spark, partial, warehouse=scratch())
    rows = {(r.check, r.subject): r.passed for r in report.collect()}
    assert rows[("table_exists", "vendor_forecast")] is False
    assert rows[("not_run", "check_forecast_plausibility")] is False
    assert rows[("not_run", "check_accepted_values")] is False
    assert ("not_run", "check_keys") not in rows
    assert rows[("overall", "all")] is False
