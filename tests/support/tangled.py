"""Generators for small, randomised test tables dominated by edge cases.

All names and amounts are synthetic, and the malformed text is intentional.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import by_hand

DESCRIPTIONS = [
    None,
    "",
    " \t",
    "CORNER AU SHOP",
    "au AU Au",
    "KIOSK **4821",
    "KIOSK **4821 AU",
    "KIOSK *7",
    "PRÉAU_AU AU²",
    "\u00a0CAFÉ\u2003 MÜLLER\r\n",
    "Café Müller",
    "CAFE MULLER",
    "REFUND CAFÉ MÜLLER",
    "Return café müller",
    "refund ",
    "ZIPPWAY  EATS",
    "refund PARCELWYN",
    "CARD  PAYMENT",
    "xcard paymentx",
    "TRANSFERS R US",
    "évisa",
    "Visa",
    "ATM WITHDRAWAL",
    "RENT DEPOSIT",
    "CURRENT FEE",
    'A|B \\| "C", D',
    "麺屋 🍜",
    "Ａ WIDE",
    "NA",
    "GREENGROCER 12",
    "Green-Grocer",
    "GRENGROCER",
    "GRENGROCAR",
    "GRENGROCARS",
    "GRENGRO",
    "GRENGROC",
    "LONG " * 300,
]
AMOUNTS = [
    "0",
    "0.01",
    "12.5",
    "50",
    "99.99",
    "100",
    "100",
    "100",
    "100.01",
    "100.02",
    "100.5",
]
RARE_AMOUNTS = [
    "10000",
    "10000.01",
    "10000000",
    "31.99",
    "32",
    "64.01",
    "900000000000.01",
]
BUDGETS = [None, -1, 0, 200]
CATEGORIES = [
    (None, None),
    (None, "Refunds"),
    (None, "Wages"),
    ("Income", None),
    ("Income", "Refunds"),
    ("Income", "Wages"),
    ("income", "Refunds"),
    ("Uncategorised", "Unspecified"),
    ("Dining", "Coffee"),
    ("Dining", "Coffee"),
    ("", ""),
    ("A|B", None),
]
# Boundary cases: cutoffs, month and year ends, and a daylight-saving gap.
BOUNDARY_TIMESTAMPS = [
    datetime(2024, 10, 6, 2, 30),
    datetime(2025, 1, 1),
    datetime(2025, 6, 1),
    datetime(2025, 6, 7, 8),
    datetime(2025, 8, 1),
    datetime(2025, 8, 8),
    datetime(2025, 8, 30, 8),
    datetime(2025, 9, 1),
    datetime(2025, 10, 5, 2, 30),
]
PROFILES = [
    {
        "source": "bank",
        "date_cols": ["Date and time", None, "Date"],
        "desc_cols": ["Name", "Libellé"],
        "amount_cols": ["Amount", "Debit"],
        "balance_cols": ["Balance"],
        "date_styles": ["time_first"],
        "currency": "NZD",
        "account": "Everyday",
    },
    {
        "source": "card é",
        "date_cols": ["Date"],
        "desc_cols": ["Libellé", "Name", "Date"],
        "amount_cols": ["Amount"],
        "balance_cols": [],
        "date_styles": ["unheard_of", None, "day_first", "iso", "month_first"],
        "account": "Card",
    },
    {
        "source": "wallet",
        "date_cols": ["Date"],
        "desc_cols": ["Name"],
        "amount_cols": ["Amount"],
    },
    {"source": "bare"},
]
RULES = [
    (7, "(?i)refund|^return\\s+(?!flight)", "Income", "Refunds", None),
    (3, "rent", "Housing", "Lease", True),
    (4, None, "Never", None, None),
    (5, "", "Never", None, None),
    (6, "(unclosed", "Never", None, None),
    (9, "café", "Dining", "Coffee", False),
    (10, "café\\s+müller", "Dining", "Shadowed", False),
    (11, "\\bvisa$", None, "Cards", True),
    (12, "^$", "Blank", None, False),
    (13, "no such shop's", "Never", None, None),
]
HEADERS = [
    "Date,Name,Amount",
    "Date,Name,Amount,Balance",
    '"Amount","DATE",Date,name,Libellé,Amount',
    "Date and time,LIBELLÉ,Debit,Credit,Balance",
    "Date,Name,Amount,DEBIT,credit",
    "Date,Name,Debit",
    "Date,Name, Amount",
    "Date,Who,Amount,",
    "Date;Name;Amount",
]
DATE_CELLS = [
    "13:26 25-08-25",
    "9:5 1-8-69",
    "0:00 29-2-68",
    "24:00 1-1-25",
    "2:30 5-10-25",
    " 2025-10-05 02:30 ",
    "2025-9-1T1:2:3",
    "2025-09-01 10:10:60",
    "2025-02-30",
    "2025-09-02",
    "2025-09-02Z",
    "0000-01-01",
    "3/9/2025",
    "13/9/2025 7:05",
    "9/13/2025",
    "٢٠٢٥-09-02",
    "28 Nov 2025",
    "Pending",
    "",
]
MONEY_CELLS = [
    *(
        "-100",
        "100",
        "+100.00",
        "100.005",
        "-.005",
        "5.",
        " -8.20 ",
        "1.5E2",
        "0e60",
        "1e-70",
    ),
    *(
        "1e16",
        "9999999999999999.99",
        "-9999999999999999.99",
        '"1,200.50"',
        "$-45",
        "NaN",
        "inf",
    ),
    *("12d", "0x10", "1_000", "\t3", "-", ".", "", ""),
]
TEXT_CELLS = ['a"b', '"a""b"c"d', '"two\r\nlines"', ' "spaced"', "back\\", '""', "null"]
PATHS = [
    *[
        "bank/a.csv",
        "bank/b relevé (1).csv",
        "card é/a.csv",
        "card é/%20.csv",
        "wallet/a.csv",
    ]
    * 4,
    *(
        "Bank/a.csv",
        "bare/a.csv",
        "bank/a.CSV",
        "bank/.a.csv",
        "bank/.csv",
        "bank/old/a.csv",
    ),
    *("a.csv", "/a.csv", "bank/", "bank/a.csv.tmp", "bank/a.csv\n"),
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    staged = _generate_staged_rows(rng)
    ledger = ledger_rows(rng, 900) + _generate_recurring_charges(rng)
    for row, staged_row in zip(ledger, by_hand.deduplicate_rows(staged, "row_id")[::5]):
        row.update(
            owner_id=rng.choice([staged_row["owner_id"], 3]),
            txn_id=staged_row["txn_id"],
        )
    ledger = list({(row["owner_id"], row["txn_id"]): row for row in ledger}.values())
    rule_columns = ("rule_no", "pattern", "category", "subcategory", "fixed")
    return {
        "export_files": _generate_export_files(rng),
        "followup_files": _generate_followup_files(Random(seed + 1)),
        "staged_rows": staged,
        "ledger_txns": ledger,
        "legacy_txns": _generate_legacy_rows(rng, ledger),
        "txn_reviews": _generate_reviews(rng, ledger),
        "category_budgets": [
            {
                "owner_id": owner_id,
                "category": category,
                "monthly_amount": rng.choice(BUDGETS),
            }
            for owner_id in (1, 2, 99)
            for category in ("Dining", "dining", "Income", "Uncategorised", "A|B", "")
        ],
        "source_profiles": PROFILES,
        "merchant_rules": [dict(zip(rule_columns, rule)) for rule in RULES],
        "category_taxonomy": [
            {"category": "Income", "subcategories": ["Wages", None]},
            {"category": "Income", "subcategories": ["Wages", "Gifts"]},
            {"category": "Dining", "subcategories": None},
            {"category": "Housing", "subcategories": ["Lease"]},
        ],
    }


def ledger_rows(rng: Random, count: int) -> list[dict]:
    """Generate ledger rows skewed to one owner, with many repeated amounts, times and merchants."""
    rows = []
    for _ in range(count):
        row = _generate_statement_row(rng)
        category, subcategory = rng.choice(CATEGORIES)
        description = row["description_raw"]
        rows.append(
            row
            | {
                "txn_id": f"{rng.getrandbits(160):040x}",
                "merchant": rng.choice(
                    [by_hand.merchant(description)] * 5 + [description, None]
                ),
                "method": rng.choice(["", None]),
                "reference": "",
                "category": category,
                "subcategory": subcategory,
                "fixed": rng.choice([True, True, False, None]),
                "recurring": rng.choice([None, None, True, False]),
                "internal_transfer": rng.choice([False, False, None, True]),
                "is_refund": rng.choice([False, None, True]),
                "imported_at": rng.choice(BOUNDARY_TIMESTAMPS)
                + timedelta(days=rng.choice([0, 31])),
            }
        )
    return rows


def _generate_statement_row(rng: Random) -> dict:
    abs_amount = rng.choice(RARE_AMOUNTS if rng.random() < 0.1 else AMOUNTS)
    offset = timedelta(
        days=rng.randint(-5, 5),
        hours=rng.choice([0, 0, 0, 1, 13]),
        microseconds=rng.choice([0, 0, 0, 0, -1, 120_000]),
    )
    return {
        "owner_id": rng.choice([1, 1, 1, 1, 2, 3]),
        "posted_at": rng.choice(BOUNDARY_TIMESTAMPS) + offset,
        "description_raw": rng.choice(DESCRIPTIONS + ["Café Müller"] * 20),
        "amount": Decimal(abs_amount) * rng.choice([1, -1]) + 0,
        "currency": "AUD",
        "account": rng.choice(["Everyday"] * 4 + ["Card", "Card", "card", "Saver", ""]),
        "balance": rng.choice([None, None, Decimal(0), Decimal(100)]),
        "source": "bank",
    }


def _generate_recurring_charges(rng: Random) -> list[dict]:
    rows = []
    for owner_id, period_days in enumerate([7, 14, 30, 90, 7, 30], start=4):
        posted_at = datetime(2024, 1, 3)
        for index, row in enumerate(ledger_rows(rng, rng.randint(3, 9))):
            posted_at += timedelta(
                days=period_days + rng.choice([-1, 0, 0, 0, 1, 4, -period_days])
            )
            price = Decimal(-10 if index < 4 else -12)
            charge = {
                "merchant": "STREAMER",
                "posted_at": posted_at,
                "amount": price,
                "fixed": True,
            }
            rows.append(row | charge | {"owner_id": owner_id})
    return rows


def _generate_staged_rows(rng: Random) -> list[dict]:
    rows = [_generate_statement_row(rng) for _ in range(260)]
    rows += [
        row | {"balance": Decimal(7)} for row in rng.choices(rows, k=60) + rows[:1] * 80
    ]
    rows += [row | {rng.choice(["posted_at", "amount"]): None} for row in rows[:15]]
    rng.shuffle(rows)
    weekly_cutoff = datetime(2025, 9, 14, 8)
    return [
        row
        | {
            "row_id": row_id,
            "batch_id": rng.randint(1, 6) if row["amount"] is not None else 7,
            "arrived_at": weekly_cutoff
            + timedelta(
                weeks=rng.choice([0, 1, 2, 5]), microseconds=rng.choice([-1, 0, 1])
            ),
        }
        for row_id, row in enumerate(rows)
    ]


def _generate_legacy_rows(rng: Random, ledger: list[dict]) -> list[dict]:
    doubles = [
        0.1 + 0.2,
        1.005,
        -2.675,
        1e15,
        1e16,
        1e300,
        -0.004,
        float("nan"),
        float("-inf"),
    ]
    return [
        row | {"amount": rng.choice(doubles), "balance": rng.choice([*doubles, None])}
        for row in ledger[:20] + ledger_rows(rng, 60)
    ]


def _generate_reviews(rng: Random, ledger: list[dict]) -> list[dict]:
    reviews = [
        {
            "review_id": review_id,
            "owner_id": row["owner_id"],
            "txn_id": row["txn_id"] if review_id % 20 else "absent",
            "reviewed_at": rng.choice(BOUNDARY_TIMESTAMPS[-2:]),
            "category": rng.choice([None, "Dining", "Dining", "Income", ""]),
            "is_transfer": rng.choice([None, True, False]),
        }
        for review_id, row in enumerate(rng.choices(ledger, k=400))
    ]
    return reviews + reviews[:30]


def _generate_export_files(rng: Random) -> list[dict]:
    contents = [None, "", "\ufeff", "\r\n\n", "Date,Name,Amount", '"', " "]
    contents += [
        "".join(rng.choices('ab,,""\r\n ', k=rng.randint(1, 14))) for _ in range(60)
    ]
    contents += [_generate_csv_text(rng) for _ in range(130)]
    return [
        {
            "file_id": file_id,
            "owner_id": rng.choice([1, 1, 2, 50]),
            "file_path": rng.choice(PATHS),
            "arrived_at": rng.choice(BOUNDARY_TIMESTAMPS[-3:]),
            "content": content,
        }
        for file_id, content in enumerate(contents + contents[-25:])
    ]


def _generate_followup_files(rng: Random) -> list[dict]:
    paths = [
        *PATHS,
        "bank/_a.csv",
        "bank/12:30 [b] {c,d}.csv",
        f"wallet/{'long ' * 40}.csv",
    ]
    return [
        {
            "file_id": 1000 + index,
            "owner_id": rng.choice([1, 50, 51]),
            "file_path": rng.choice(paths),
            "arrived_at": datetime(2025, 12, rng.randint(3, 6)),
            "content": content,
        }
        for index, content in enumerate(
            [None, "", *(_generate_csv_text(rng) for _ in range(50))]
        )
    ]


def _generate_csv_text(rng: Random) -> str:
    header = rng.choice(HEADERS)
    dates = rng.sample(DATE_CELLS, 4)

    def generate_cell(column: str) -> str:
        if "date" in column.lower():
            return rng.choice(dates)
        if column.lower() not in ("name", "libellé"):
            return rng.choice(MONEY_CELLS)
        quoted = '"' + (rng.choice(DESCRIPTIONS) or "").replace('"', '""') + '"'
        return rng.choice([quoted, quoted, "Café Müller", rng.choice(TEXT_CELLS)])

    lines = [
        ",".join(map(generate_cell, header.split(",")))
        for _ in range(rng.randint(0, 12))
    ]
    trailers = [[], [], lines[:2], ["", "End of statement"], [" "], ['"cut'], ["," * 9]]
    lines += rng.choice(trailers)
    line_ending = rng.choice(["\n", "\r\n", "\r"])
    prefix = rng.choice(["", "", "\ufeff", line_ending])
    return prefix + line_ending.join([header, *lines]) + rng.choice(["", line_ending])
