"""Example-based tests for the column expressions. All descriptions are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sha1, split

from tallyweir.functions import money, text, times
from tests.support.data import make_df, make_txn


def check(spark, expression, cases: dict):
    df = make_df(spark, [{"given": value} for value in cases], {"given": "string"})
    assert dict(df.select("given", expression(F.col("given"))).collect()) == cases


def test_clean_merchant(spark):
    cases = {
        "  GROCER   0421  AU ": "GROCER 0421",
        "CORNER AU SHOP": "CORNER  SHOP",
        "SHOP.COM.au": "SHOP.COM.",
        "KIOSK **4821": "KIOSK",
        "KIOSK **4821 AU": "KIOSK **4821",
        "KIOSK *7": "KIOSK *7",
        "PRÉAU AUDIO": "PRÉAU AUDIO",
        "TAB\tAND\N{NO-BREAK SPACE}SPACE\n": "TAB AND SPACE",
        None: "",
    }
    check(spark, text.clean_merchant, cases)


@pytest.mark.parametrize(
    ("posted_at", "amount", "hashed"),
    [
        ("2025-08-25 13:26", "-100", "Everyday|2025-08-25 13:26:00|-100.0|"),
        (
            "2025-08-25 13:26:00.5",
            "12.34",
            "Everyday|2025-08-25 13:26:00.500000|12.34|",
        ),
        ("2025-10-05 02:30", "10000000", "Everyday|2025-10-05 02:30:00|10000000.0|"),
    ],
)
def test_transaction_hash(spark, posted_at, amount, hashed):
    hash_cols = map(F.col, ("account", "posted_at", "amount", "description_raw"))
    df = make_df(spark, [make_txn("", posted_at, amount)])
    actual, expected = df.select(
        text.transaction_hash(*hash_cols), sha1(lit(hashed))
    ).first()
    assert actual == expected


def test_transfer_tiers(spark):
    def compute_tier(col):
        description, amount = (split(col, "@")[index] for index in (0, 1))
        merchant = text.clean_merchant(description)
        return text.transfer_tier(description, merchant, money.parse_money(amount))

    cases = {
        "BPAY WATER@-81.20": 1,
        "CARD   PAYMENT@-5": 1,
        "ACCOUNT SWEEP@12.34": 2,
        "ATM WITHDRAWAL@-150": 3,
        "ATM WITHDRAWAL@-50": None,
        "ATM WITHDRAWAL@-120": None,
        "ATM WITHDRAWAL@": None,
        "RENT DEPOSIT@-500": None,
        "TRANSFERS R US@-19.99": None,
    }
    check(spark, compute_tier, cases)


def test_transfer_keywords_can_be_overridden(spark):
    keywords = text.TransferKeywords(whole_words=["to saver (1)"], phrases=[], hints=[])
    cases = {"TO SAVER (1)": 1, "VISA": None, "ACCOUNT SWEEP": None}
    check(spark, lambda col: text.transfer_tier(col, col, lit(100), keywords), cases)


def test_refund_keywords_match_as_substrings(spark):
    cases = {"Return flight": True, "ACCREDITED": True, "BAKERY": False, None: False}
    check(spark, text.mentions_refund, cases)


def test_parse_money(spark):
    valid = {
        "-12.5": "-12.50",
        " 1.005 ": "1.01",
        "-.005": "-0.01",
        "1e-999999999": "0",
    }
    invalid = ["1,200.50", "$5", "", "NaN", "5f", "1e16", "1e999999999"]
    cases = {raw: Decimal(expected) for raw, expected in valid.items()} | dict.fromkeys(
        invalid
    )
    check(spark, money.parse_money, cases)


def test_debit_is_subtracted_regardless_of_sign(spark):
    cases = {"$1,200.50": Decimal("-1200.50"), "-100": 100, "junk": 0}
    check(spark, lambda debit: money.credit_minus_debit(lit(""), debit), cases)


def test_dollar_formatting(spark):
    cases = {
        "-1234.5": "$-1,234.50",
        "0": "$0.00",
        "99999999999999.99": "$99,999,999,999,999.99",
    }
    check(spark, lambda col: money.dollars(money.parse_money(col)), cases)


def test_month_arithmetic():
    assert times.get_month_bounds("2025-12") == (
        datetime(2025, 12, 1),
        datetime(2026, 1, 1),
    )
    assert times.shift_months(datetime(2025, 5, 31, 8), -3) == datetime(2025, 2, 28, 8)


@pytest.mark.parametrize(
    "month", ["2025-13", "2025-8", "2025-08-01", "2025-08\n", "", "August"]
)
def test_get_month_bounds_rejects_invalid_month(month):
    with pytest.raises(ValueError, match="Expected a month"):
        times.get_month_bounds(month)
