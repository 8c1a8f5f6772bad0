"""Check that sketch-based estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallyweir.operators import sketches
from tallyweir.operators.id_filter import build_id_filter, probe_id_filter
from tallyweir.plans import estimates
from tallyweir.plans.sql import load_sql
from tests.support.by_hand import key
from tests.support.data import collect_as_map, make_df, collect_rows, make_txn

REAL_ROWS_SQL = f"""(SELECT * REPLACE (coalesce(category, 'Uncategorised') AS category)
                 FROM ({load_sql("ledger_rows")}) WHERE is_real)"""


def index_by_category_month(rows):
    return {(row["category"], row["month"]): row for row in rows}


def make_large_expenses_df(spark, merchant_expr: str):
    """Generate enough synthetic expenses for the sketches to become approximate."""
    return spark.range(200_000).selectExpr(
        "id AS owner_id",
        "sha1(string(id % 1000)) AS txn_id",
        f"{merchant_expr} AS merchant",
        "timestamp_ntz'2025-08-01' AS posted_at",
        "cast(-1 - id AS decimal(18,2)) AS amount",
        "'Dining' AS category",
        "false AS internal_transfer",
    )


def test_distinct_activity(spark, data):
    expected = index_by_category_month(
        data.sql(f"""SELECT category, coalesce(month, 'all') AS month, count(*) AS n,
                       count(DISTINCT owner_id) AS owners, count(DISTINCT merchant) AS merchants
                FROM {REAL_ROWS_SQL} r GROUP BY category, ROLLUP (r.month)""")
    )
    result = index_by_category_month(
        collect_rows(estimates.approx_distinct_activity(spark, data.folder))
    )
    assert result.keys() == expected.keys()
    for group, exact in expected.items():
        assert result[group]["n"] == exact["n"]
        for metric in ("owners", "merchants"):
            assert abs(result[group][f"approx_{metric}"] - exact[metric]) <= max(
                2, 0.05 * exact[metric]
            )


def test_distinct_activity_with_high_cardinality(spark):
    for row in sketches.estimate_distinct_activity(
        make_large_expenses_df(spark, "string(id % 70000)")
    ).collect():
        assert abs(row.approx_owners / 200_000 - 1) < 0.05
        assert abs(row.approx_merchants / 70_000 - 1) < 0.05


def test_spend_quantiles(spark, data):
    expected = index_by_category_month(
        data.sql(f"""SELECT category, month, list(-amount ORDER BY -amount) AS sizes
                FROM {REAL_ROWS_SQL} WHERE amount < 0 GROUP BY ALL""")
    )
    result = index_by_category_month(
        collect_rows(estimates.approx_spend_quantiles(spark, data.folder))
    )
    assert result.keys() == expected.keys()
    for group, row in result.items():
        amounts, n = expected[group]["sizes"], row["n"]
        assert n == len(amounts)
        assert row["p50"] <= row["p90"] <= row["p99"]
        for name, quantile in sketches.QUANTILES.items():
            ranks = range(
                bisect_left(amounts, row[name]) + 1,
                bisect_right(amounts, row[name]) + 1,
            )
            assert any(abs(rank - quantile * n) <= 0.005 * n + 1 for rank in ranks)


def test_spend_quantiles_with_many_distinct_amounts(spark):
    (row,) = sketches.estimate_spend_quantiles(
        make_large_expenses_df(spark, "''")
    ).collect()
    for name, quantile in sketches.QUANTILES.items():
        assert abs(float(row[name]) / row.n - quantile) <= 0.005


@pytest.mark.parametrize("amount", ["-9999999999999999.99", "-1234567890123456.78"])
def test_spend_quantiles_preserve_precision_of_large_amounts(spark, amount):
    median_txn = make_txn("a", "2025-08-01", amount)
    max_txn = make_txn("b", "2025-08-01", "-9999999999999999.99")
    row = sketches.estimate_spend_quantiles(
        make_df(spark, [median_txn, median_txn, max_txn])
    ).first()
    assert (row.p50, row.p99) == (-median_txn["amount"], -max_txn["amount"])


def test_frequent_merchants(spark, data):
    rows = data.sql(f"SELECT merchant FROM {REAL_ROWS_SQL} WHERE merchant <> ''")
    counts = Counter(row["merchant"] for row in rows)
    total = len(rows)
    result = collect_rows(estimates.approx_frequent_merchants(spark, data.folder))
    frequent_merchants = {
        merchant for merchant, n in counts.items() if n >= 0.005 * total
    }
    assert frequent_merchants <= {row["merchant"] for row in result}
    for row in result:
        assert row["total_rows"] == total
        assert counts[row["merchant"]] >= 0.004 * total
        assert abs(row["approx_rows"] - counts[row["merchant"]]) <= 0.001 * total


def test_frequent_merchants_with_long_tail(spark):
    merchant_expr = "CASE WHEN id % 200 = 0 THEN 'common' WHEN id % 300 = 1 THEN 'less' ELSE string(id) END"
    result = sketches.estimate_frequent_merchants(
        make_large_expenses_df(spark, merchant_expr)
    )
    approx_counts = collect_as_map(result, "merchant", "approx_rows")
    assert list(approx_counts) == ["common"]
    assert abs(approx_counts["common"] - 1000) <= 200


def test_id_filter_is_compact_and_distinguishes_owners(spark):
    ledger = make_large_expenses_df(spark, "''")
    id_filter = build_id_filter(ledger)
    unseen_owners_df = ledger.withColumn("owner_id", -1 - col("owner_id"))
    assert id_filter.count() < 200_000 / 15
    assert probe_id_filter(ledger, id_filter).where("NOT maybe_stored").isEmpty()
    assert (
        probe_id_filter(unseen_owners_df, id_filter).where("maybe_stored").count()
        < 200_000 / 500
    )
