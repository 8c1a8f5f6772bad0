"""Test reporting job outputs on a synthetic ledger small enough to verify manually."""

import logging
from datetime import datetime
from pathlib import Path

import pytest

from tallyweir.jobs import reporting
from tallyweir.operators.reports.summaries import FLOW_COLUMNS
from tallyweir.sources.outputs import Output
from tests.support.data import collect_as_map, make_df, make_txn

NOW = datetime(2025, 9, 7, 8)
ROWS = [
    make_txn(
        "a",
        "2025-08-01",
        "3000",
        merchant="ACME",
        category="Income",
        subcategory="Wages",
    ),
    make_txn("b", "2025-08-02", "200", merchant="FRIEND"),
    make_txn(
        "c",
        "2025-08-03",
        "40",
        merchant="SHOP",
        category="Income",
        subcategory="Refunds",
    ),
    make_txn(
        "d",
        "2025-08-04",
        "-10",
        merchant="SHOP",
        category="Income",
        subcategory="Refunds",
    ),
    make_txn("e", "2025-08-05", "-1200", merchant="A|B", category="Food"),
    make_txn("f", "2025-08-06", "-500", internal_transfer=True),
    make_txn("g", "2025-08-06", "500", "Saver", internal_transfer=True),
    make_txn("h", "2025-07-31", "-7", merchant="KIOSK", category="Food", owner_id=2),
]
AUGUST_REPORT = r"""# Monthly Report — 2025-08

## Summary

**Income (excl. refunds):** $3,000.00
**Expenses (excl. transfers):** $-1,210.00
**Refunds:** $40.00
**Net:** $1,830.00

**Internal Transfers:** 2 transactions totaling $1,000.00

## Transactions

**All transactions:** 7
**Real transactions, without transfers:** 5

## By category

| category | total |
| :--- | ---: |
| Food | -1200.00 |
| Uncategorised | 200.00 |
| Income | 3030.00 |

## Top merchants

| merchant | total | n |
| :--- | ---: | ---: |
| A\|B | -1200.00 | 1 |
| SHOP | 30.00 | 2 |
| FRIEND | 200.00 | 1 |
| ACME | 3000.00 | 1 |

"""


def read_csv_by_month(path: Path) -> dict[str, str]:
    files = {
        folder.name.removeprefix("month="): folder.iterdir()
        for folder in path.iterdir()
    }
    return {month: "".join(map(Path.read_text, files[month])) for month in files}


def count_published_rows(spark, folder: Path) -> dict[str, int]:
    return {
        path.name: Output(spark, str(path)).latest().count()
        for path in folder.iterdir()
    }


def test_writes_one_report_per_owner(spark, tmp_path):
    reporting.publish_monthly_report(
        make_df(spark, ROWS), "2025-08", str(tmp_path), file_per_owner=True
    )
    active_owner_file, inactive_owner_file = sorted(
        tmp_path.glob("report/month=2025-08/owner_id=*/part-*")
    )
    assert active_owner_file.read_text(encoding="utf-8") == AUGUST_REPORT
    assert "**Net:** $0.00" in inactive_owner_file.read_text(encoding="utf-8")


def test_rerun_overwrites_only_target_month(spark, tmp_path):
    reporting.publish_all_monthly_reports(make_df(spark, ROWS), str(tmp_path))
    reporting.publish_monthly_report(make_df(spark, ROWS[:1]), "2025-08", str(tmp_path))
    assert read_csv_by_month(tmp_path / "by_category") == {
        "2025-07": "owner_id,category,total,position\n2,Food,-7.00,1\n",
        "2025-08": "owner_id,category,total,position\n1,Income,3000.00,1\n",
    }
    assert read_csv_by_month(tmp_path / "by_merchant") == {
        "2025-07": "owner_id,position,merchant,total,n\n2,1,KIOSK,-7.00,1\n",
        "2025-08": "owner_id,position,merchant,total,n\n1,1,ACME,3000.00,1\n",
    }


def test_refreshes_only_stale_months_even_after_interrupted_run(
    spark, tmp_path, monkeypatch
):
    def refresh_reports(rows):
        reports = reporting.refresh_stale_reports(make_df(spark, rows), str(tmp_path))
        return collect_as_map(reports, "month", "status")

    def raise_interrupted(*_):
        raise InterruptedError

    assert refresh_reports(ROWS) == {"2025-07": "new", "2025-08": "new"}
    july_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("*/month=2025-07/*")
    }
    updated_rows = [
        *ROWS,
        make_txn("i", "2025-08-09", "-1", category="Food"),
        make_txn("j", "2025-09-01", "-2"),
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reporting, "render_reports", raise_interrupted)
        refresh_reports(updated_rows)
    assert refresh_reports(updated_rows) == {
        "2025-07": "kept",
        "2025-08": "reissued",
        "2025-09": "new",
    }
    assert set(refresh_reports(updated_rows).values()) == {"kept"}
    assert len(july_mtimes) == 3 and july_mtimes == {
        file: file.stat().st_mtime_ns for file in july_mtimes
    }
    august_csv = read_csv_by_month(tmp_path / "by_category")["2025-08"]
    assert [line for line in august_csv.splitlines() if "Food" in line] == [
        "1,Food,-1201.00,1"
    ]


def test_rejects_invalid_month_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="Expected a month"):
        reporting.publish_monthly_report(make_df(spark, ROWS), "2025-8", str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_dashboard_publishes_every_panel(spark, tmp_path):
    view_df = reporting.refresh_dashboard(make_df(spark, ROWS), NOW, str(tmp_path))
    assert tuple(view_df.where("owner_id = 1").select(*FLOW_COLUMNS).first()) == (
        3200,
        -1210,
        30,
        2020,
    )
    assert count_published_rows(spark, tmp_path) == {
        "opening_view": 2,
        "months": 2,
        "trend": 2,
        "categories": 4,
        "distribution": 2,
        "merchants": 5,
        "transactions": 3,
    }
    reporting.refresh_dashboard(make_df(spark, []), NOW, str(tmp_path))
    assert set(count_published_rows(spark, tmp_path).values()) == {0}


def test_diagnostics_report_schema_cash_flows_and_sample(spark, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "tallyweir"):
        reporting.diagnose(make_df(spark, ROWS), "2025-08", str(tmp_path))
    assert "amount decimal(18,2)" in caplog.text
    row_counts = count_published_rows(spark, tmp_path)
    assert row_counts == {"profile": 2, "gross_by_year_month": 2, "month_sample": 7}
