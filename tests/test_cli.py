"""The command-line runner."""

from __future__ import annotations

import sys

import pytest

from portfolio_metrics import __main__ as cli


def test_runs_a_job_with_a_reporting_date(spark, data_root, monkeypatch, capsys):
    monkeypatch.setattr(sys, "argv", ["portfolio_metrics", "plans.yoy.same_period_yoy_job", f"{data_root}/sf0.001",
                                      "--show", "3", "--as-of", "2024-11-30"])
    cli.main()
    out = capsys.readouterr().out
    assert "dep_bal_curr_usd" in out and "prd_penetration" in out


def test_rejects_a_reporting_date_for_jobs_without_one(spark, data_root, monkeypatch):
    monkeypatch.setattr(sys, "argv", ["portfolio_metrics", "plans.audit.audit_credit_job", f"{data_root}/sf0.001",
                                      "--as-of", "2024-11-30"])
    with pytest.raises(SystemExit):
        cli.main()
