"""Test column pruning and predicate pushdown in query plans."""

import re

import pytest

from tallyweir.plans import dashboard, merchants, quality, transfers
from tests.support.data import get_physical_plan, session_settings


@pytest.fixture
def plan(spark, odd):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda query: get_physical_plan(query(spark, odd.folder))


@pytest.mark.parametrize(
    ("query", "unneeded"),
    [
        (dashboard.available_months, {"amount", "category", "txn_id"}),
        (dashboard.dashboard_summary, {"txn_id", "description_raw", "merchant"}),
        (merchants.rule_coverage, {"txn_id", "description_raw", "posted_at"}),
        (quality.balance_breaks, {"description_raw", "merchant"}),
        (transfers.transfer_setting_sweep, {"txn_id", "description_raw", "merchant"}),
    ],
)
def test_unused_columns_are_pruned(plan, query, unneeded):
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (\S+)", plan(query))))
    )
    assert scanned_columns and scanned_columns.isdisjoint(unneeded)


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        (
            merchants.merchant_month_stats,
            "GreaterThanOrEqual(posted_at,2025-06-07T08:00)",
        ),
        (dashboard.transaction_listing, "LessThanOrEqual(amount,10000.00)"),
        (quality.month_end_balances, "IsNotNull(balance)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, query, condition):
    assert condition in plan(query)
