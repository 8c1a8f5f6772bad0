"""Extract training labels from owners' reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tallyweir.scaling.frames import first_row_per_group
from tallyweir.schema import TXN_KEY


def get_latest_verdicts(reviews: DataFrame, label_col: str) -> DataFrame:
    """Return the latest non-null `label_col` value for each transaction, as `verdict`."""
    labelled_df = reviews.where(col(label_col).isNotNull())
    latest_df = first_row_per_group(
        labelled_df, TXN_KEY, [desc("reviewed_at"), desc("review_id")]
    )
    return latest_df.select(*TXN_KEY, col(label_col).alias("verdict"))
