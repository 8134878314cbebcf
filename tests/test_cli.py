"""The command line lists jobs and runs one over a data folder."""

from __future__ import annotations

from storelens.__main__ import jobs, main


def test_jobs_are_documented():
    found = jobs()
    assert {"top_products", "purchase_history_ingest", "student_change_apply"} <= set(found)
    assert all((f.__doc__ or "").strip() for f in found.values())


def test_run_prints_rows(spark, sf0001, capsys):
    assert main(["list"]) == 0
    assert "top_products" in capsys.readouterr().out
    assert main(["run", "top_products", sf0001, "--show", "3"]) == 0
    assert "revenue" in capsys.readouterr().out
    assert main(["run", "no_such_job", sf0001]) == 2
