"""Forecast next month's spending per owner and category."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    size,
    sort_array,
    when,
)

from tallyweir.functions.money import sum_where
from tallyweir.functions.times import month_label_to_number
from tallyweir.operators.reports.spending import OWNER_CATEGORY, compute_monthly_spend

logger = logging.getLogger(__name__)

HISTORY_MONTHS = 6


def forecast_spend(
    ledger: DataFrame, month: str, history_months: int = HISTORY_MONTHS
) -> DataFrame:
    """Forecast `month` from earlier months only, alongside the previous and actual spend.

    The forecast is the median over the months in the lookback window in which the owner had any
    expense, or zero if there are none. The median keeps absolute error low and is robust to one-off
    purchases. Months with no expenses are skipped because they more likely indicate missing
    statements than zero spending.
    """
    spend = col("spend")
    months_ago = month_label_to_number(month) - col("month_number")
    is_recent = months_ago.between(1, history_months)
    active_months = collect_set(when(is_recent, months_ago)).over(
        Window.partitionBy("owner_id")
    )
    history_df = (
        compute_monthly_spend(ledger)
        .withColumn("months", size(active_months))
        .groupBy(*OWNER_CATEGORY, "months")
        .agg(
            F.max(months_ago).alias("oldest"),
            sort_array(collect_list(when(is_recent, spend.cast("double")))).alias(
                "seen"
            ),
            sum_where(months_ago == 1, spend).alias("previous_spend"),
            sum_where(months_ago == 0, spend).alias("actual_spend"),
        )
        .where("oldest > 0")
        .withColumn(
            "ranked", expr("concat(array_repeat(0D, months - size(seen)), seen)")
        )
    )
    median_sql = (
        "(get(ranked, int((months - 1) / 2)) + get(ranked, int(months / 2))) / 2"
    )
    return history_df.selectExpr(
        *OWNER_CATEGORY,
        f"coalesce({median_sql}, 0) AS forecast",
        "previous_spend",
        "actual_spend",
    )


def log_forecast_errors(forecasts: DataFrame) -> dict[str, float]:
    """Log and return the total absolute error of the forecasts and of a previous-month baseline."""
    errors = forecasts.selectExpr(
        "coalesce(sum(abs(forecast - actual_spend)), 0) AS forecast_error",
        "double(coalesce(sum(abs(previous_spend - actual_spend)), 0)) AS previous_month_error",
    ).first()
    logger.info(
        "Forecast error %.2f, against %.2f for repeating the previous month", *errors
    )
    return errors.asDict()
