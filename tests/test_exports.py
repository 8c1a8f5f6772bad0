"""Tests for parsing exports: unusual sizes, rejection details and date format inference."""

from datetime import datetime

from tallyweir.operators.exports.date_formats import recover_dates
from tallyweir.operators.exports.files import inspect_exports, rejected_files
from tallyweir.schema import EXPORT_FILES, SOURCE_PROFILES
from tests.support.data import make_df
from tests.support.tangled import PROFILES


def inspect_csv_contents(spark, *contents: str):
    """Inspect each CSV string as an export from a source with no configured date style."""
    metadata = {
        "owner_id": 1,
        "file_path": "wallet/a.csv",
        "arrived_at": datetime(2025, 11, 30),
    }
    files = [
        metadata | {"file_id": file_id, "content": text}
        for file_id, text in enumerate(contents)
    ]
    profiles_df = make_df(spark, PROFILES, SOURCE_PROFILES)
    return inspect_exports(make_df(spark, files, EXPORT_FILES), profiles_df)


def make_csv_with_dates(*dates: str) -> str:
    return "Date,Name,Amount\n" + "".join(f'"{date}",SHOP,-5\n' for date in dates)


def test_rejected_file_reports_found_columns_and_expected_aliases(spark):
    (row,) = rejected_files(inspect_csv_contents(spark, "Date,Who,Amount")).collect()
    assert row.reason == "no_description"
    assert (row.columns_found, row.aliases_expected) == (
        ["Date", "Who", "Amount"],
        ["Name"],
    )


def test_date_formats_are_inferred_per_file(spark):
    cases = {
        ("6 Nov 2025", "Pending", "2025-11-01"): ("d MMM yyyy", "2025-11-06", False),
        ("Thu, November 6th, 2025 14:05",): (
            "MMMM d, yyyy H:m",
            "2025-11-06 14:05",
            False,
        ),
        ("03.11.2025", "28.11.2025"): ("d.M.yyyy", "2025-11-03", False),
        ("03.11.2025", "03.28.2025"): ("M.d.yyyy", "2025-03-11", False),
        ("10.03.2025", "10.09.2025"): ("M.d.yyyy", "2025-10-03", True),
        ("05.12.2025",): ("M.d.yyyy", "2025-05-12", True),
        ("11.11.2025",): ("d.M.yyyy", "2025-11-11", False),
        ("2025/11/06",): ("yyyy/M/d", "2025-11-06", False),
        ("06-Sept-25",): ("d-MMMM-yy", "2025-09-06", True),
    }
    files_df = inspect_csv_contents(
        spark,
        *(make_csv_with_dates(*dates) for dates in cases),
        make_csv_with_dates("End of statement"),
    )
    recovered = recover_dates(files_df).orderBy("file_id").collect()
    assert len(recovered) == 12
    assert [
        (r.date_format, r.posted_at, r.ambiguous) for r in recovered if r.row_no == 1
    ] == [
        (fmt, datetime.fromisoformat(timestamp), ambiguous)
        for fmt, timestamp, ambiguous in cases.values()
    ]
