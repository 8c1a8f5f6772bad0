"""Jobs that publish reports, dashboard tables and diagnostics without modifying the ledger."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from tallyweir.functions.money import money_sum
from tallyweir.functions.predicates import is_transfer
from tallyweir.functions.times import format_month
from tallyweir.operators.periods import filter_by_month, list_months, with_month
from tallyweir.operators.reports import breakdowns, diagnostics, listings, summaries
from tallyweir.operators.reports.documents import render_reports
from tallyweir.scaling.frames import skew_aware_join
from tallyweir.scaling.workspace import (
    materialise_as_table,
    materialise,
    run_concurrently,
)
from tallyweir.schema import MONEY_SUM_TYPE, OWNER_MONTH
from tallyweir.sources.outputs import MonthlyOutput, Output

logger = logging.getLogger(__name__)

_TABLE_SORT_COLUMNS = ["owner_id", "position"]
_CSV_COLUMNS = {
    "category": {"category": "string", "total": MONEY_SUM_TYPE, "position": "int"},
    "merchant": {
        "position": "int",
        "merchant": "string",
        "total": MONEY_SUM_TYPE,
        "n": "bigint",
    },
}


def export_category_totals(
    ledger: DataFrame, folder: str, months: Sequence[str] = ()
) -> DataFrame:
    """Publish the category totals as CSV to `<folder>/by_category` and return them.

    Overwrites the partitions for `months`, which defaults to all months present in `ledger`.
    """
    totals_df = breakdowns.compute_category_totals(ledger)
    return _export_csv(
        totals_df, f"{folder}/by_category", months or list_months(ledger)
    )


def export_top_merchants(
    ledger: DataFrame, folder: str, months: Sequence[str] = ()
) -> DataFrame:
    """Like `export_category_totals`, but publish the top merchants to `<folder>/by_merchant`."""
    merchants_df = breakdowns.get_top_merchants(ledger)
    return _export_csv(
        merchants_df, f"{folder}/by_merchant", months or list_months(ledger)
    )


def publish_monthly_report(
    ledger: DataFrame, month: str, folder: str, file_per_owner: bool = False
) -> DataFrame:
    """Publish every owner's report for one month, e.g. `2025-08`, and return the summary metrics.

    The Markdown documents are written to `<folder>/report` as a table with one row per owner. For
    ledgers with few owners, set `file_per_owner` to write them as text files instead.
    """
    summary_df = materialise(summaries.compute_report_summary_for_month(ledger, month))
    documents = render_reports(
        summary_df, *_export_tables(filter_by_month(ledger, month), folder, [month])
    )
    _publish_documents(documents, folder, [month], file_per_owner)
    return summary_df


def publish_all_monthly_reports(
    ledger: DataFrame, folder: str, file_per_owner: bool = False
) -> DataFrame:
    """Like `publish_monthly_report`, for every owner and month with data. Returns the documents."""
    summary_df = materialise(summaries.compute_report_summary(ledger))
    months = list_months(summary_df)
    documents = materialise(
        render_reports(summary_df, *_export_tables(ledger, folder, months))
    )
    _publish_documents(documents, folder, months, file_per_owner)
    return documents


def refresh_stale_reports(
    ledger: DataFrame, folder: str, file_per_owner: bool = False
) -> DataFrame:
    """Publish only the months that have a new or stale report.

    A report is stale if any of its source rows changed since the last successful run. Run state is
    saved only after publishing, so an interrupted run can simply be retried. Returns `status`
    (`new`, `reissued` or `kept`), `previous_net` and `net` for each owner and month.
    """
    state_output = Output(ledger.sparkSession, f"{folder}/issued")
    row_hash = xxhash64(
        "txn_id", "amount", "merchant", "category", "subcategory", is_transfer()
    )
    digests_df = (
        with_month(ledger).groupBy(*OWNER_MONTH).agg(bit_xor(row_hash).alias("digest"))
    )
    summary_df = materialise_as_table(
        summaries.compute_report_summary(ledger).join(digests_df, OWNER_MONTH)
    )
    current_df = summary_df.select(*OWNER_MONTH, "digest", "net")
    previous_df = (
        state_output.latest() if state_output.exists() else current_df.limit(0)
    )
    previous_df = previous_df.toDF(*OWNER_MONTH, "previous_digest", "previous_net")
    status_expr = """CASE WHEN previous_digest IS NULL THEN 'new'
                     WHEN previous_digest = digest THEN 'kept' ELSE 'reissued' END AS status"""
    status_df = current_df.join(previous_df, OWNER_MONTH, "left")
    status_df = status_df.selectExpr(*OWNER_MONTH, status_expr, "previous_net", "net")
    if months := list_months(status_df.where("status != 'kept'")):
        needs_refresh = col("month").isin(months)
        tables = _export_tables(with_month(ledger).where(needs_refresh), folder, months)
        documents = render_reports(summary_df.where(needs_refresh), *tables)
        _publish_documents(documents, folder, months, file_per_owner)
        state_output.publish(current_df)
    logger.info("Published the reports of %d months", len(months))
    return status_df


def read_published_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row counts and totals of both published CSV tables, per owner and month."""
    aggregates = [
        MonthlyOutput(spark, f"{folder}/by_{name}")
        .read({"owner_id": "bigint", **columns, "month": "string"})
        .groupBy(*OWNER_MONTH)
        .agg(count("*").alias(f"{name}_rows"), money_sum("total").alias(f"{name}_sum"))
        for name, columns in _CSV_COLUMNS.items()
    ]
    return aggregates[0].join(aggregates[1], OWNER_MONTH, "full")


def refresh_dashboard(ledger: DataFrame, now: datetime, folder: str) -> DataFrame:
    """Publish the dashboard tables under `folder` and return the `opening_view` table."""
    summary_df = materialise(summaries.compute_dashboard_summary(ledger))
    opening_view_df = materialise(summaries.opening_view(summary_df, format_month(now)))
    transactions_df = materialise(
        skew_aware_join(with_month(ledger), opening_view_df, OWNER_MONTH, "left_semi")
    )
    tables = {
        "opening_view": opening_view_df,
        "months": summaries.list_available_months(summary_df),
        "trend": summaries.trend(summary_df),
        "categories": breakdowns.compute_category_breakdown(transactions_df),
        "distribution": breakdowns.compute_expense_distribution(transactions_df),
        "merchants": breakdowns.get_dashboard_top_merchants(transactions_df),
        "transactions": listings.transaction_listing(transactions_df),
    }
    return _publish_all(tables, folder)["opening_view"]


def diagnose(ledger: DataFrame, month: str, folder: str) -> DataFrame:
    """Log the ledger's schema and publish its profile, gross flows and a sample of one month."""
    logger.info(
        "Ledger columns: %s",
        ", ".join(f"{name} {dtype}" for name, dtype in ledger.dtypes),
    )
    tables = {
        "profile": diagnostics.profile(ledger, month),
        "gross_by_year_month": diagnostics.gross_by_year_month(ledger),
        "month_sample": listings.month_sample(filter_by_month(ledger, month)),
    }
    return _publish_all(tables, folder)["profile"]


def _export_tables(
    df: DataFrame, folder: str, months: Sequence[str]
) -> list[DataFrame]:
    return run_concurrently(
        df.sparkSession,
        lambda: export_category_totals(df, folder, months),
        lambda: export_top_merchants(df, folder, months),
    )


def _publish_documents(
    documents: DataFrame, folder: str, months: Sequence[str], file_per_owner: bool
) -> None:
    spark = documents.sparkSession
    reports_df = documents.select(*OWNER_MONTH, "report")
    output = MonthlyOutput(
        spark, f"{folder}/report", "text" if file_per_owner else "parquet"
    )
    partition_columns = ["owner_id"] if file_per_owner else []
    output.publish(reports_df, ["owner_id"], months, partition_columns, regroup=False)


def _export_csv(df: DataFrame, path: str, months: Sequence[str]) -> DataFrame:
    df = materialise_as_table(df)
    MonthlyOutput(df.sparkSession, path).publish(
        df, _TABLE_SORT_COLUMNS, months, regroup=False
    )
    return df


def _publish_all(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(Output(spark, f"{folder}/{name}").publish, tables[name])
        for name in tables
    ]
    return dict(zip(tables, run_concurrently(spark, *write_tasks)))
