"""Render monthly reports as Markdown on the executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat_ws,
    format_string,
    regexp_replace,
    sort_array,
    struct,
)

from tallyweir.functions.money import dollars
from tallyweir.functions.text import null_to_empty
from tallyweir.schema import OWNER_MONTH

_SUMMARY_TEMPLATE = """\
**Income (excl. refunds):** %s
**Expenses (excl. transfers):** %s
**Refunds:** %s
**Net:** %s"""

_TRANSFER_LINE_TEMPLATE = "**Internal Transfers:** %d transactions totaling %s"

_REPORT_TEMPLATE = """\
# Monthly Report — %s

## Summary

%s

%s

## Transactions

**All transactions:** %d
**Real transactions, without transfers:** %d

## By category

| category | total |
| :--- | ---: |
%s
## Top merchants

| merchant | total | n |
| :--- | ---: | ---: |
%s"""


def render_reports(
    summary: DataFrame, categories: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Render one Markdown report per summary row.

    `categories` comes from `compute_category_totals` and `merchants` from `get_top_merchants`.
    """
    summary_text = format_string(
        _SUMMARY_TEMPLATE, *map(dollars, ("income", "expenses", "refunds", "net"))
    )
    transfer_line = format_string(
        _TRANSFER_LINE_TEMPLATE, "transfer_count", dollars("transfer_amount")
    )
    report = format_string(
        _REPORT_TEMPLATE,
        "month",
        "summary",
        "transfer_line",
        "total_rows",
        "real_rows",
        null_to_empty("category_lines"),
        null_to_empty("merchant_lines"),
    )
    return (
        summary.withColumns({"summary": summary_text, "transfer_line": transfer_line})
        .join(_render_table_rows(categories, "category", "total"), OWNER_MONTH, "left")
        .join(
            _render_table_rows(merchants, "merchant", "total", "n"), OWNER_MONTH, "left"
        )
        .select(*OWNER_MONTH, "summary", "transfer_line", report.alias("report"))
    )


def _render_table_rows(df: DataFrame, label_col: str, *value_cols: str) -> DataFrame:
    line = format_string(
        "| %s |\n", concat_ws(" | ", _escape_table_cell(label_col), *value_cols)
    )
    sorted_lines = sort_array(collect_list(struct("position", line.alias("line"))))
    table_body = array_join(sorted_lines["line"], "").alias(f"{label_col}_lines")
    # Force a sort-merge join: the rendered lines are far larger than the stored table's size
    # suggests, so they must not be broadcast.
    return df.groupBy(*OWNER_MONTH).agg(table_body).hint("merge")


def _escape_table_cell(col_name: str) -> Column:
    """Replace line breaks with spaces, and escape pipes and any backslashes that precede them."""
    single_line = regexp_replace(null_to_empty(col_name), r"\R", " ")
    return regexp_replace(single_line, r"(\\*+)\|", r"$1$1\\|")
