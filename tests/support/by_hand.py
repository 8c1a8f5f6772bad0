"""Pure Python reference implementations for expected results that SQL cannot express."""

import csv
import hashlib
import io
import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from functools import cache
from itertools import groupby

# Default keywords for refund detection and the three tiers of transfer detection.
_REFUND_WORDS = "refund return credit adjustment reversal chargeback dispute correction overcharge".split()
_TRANSFER_WORDS = (
    "general credit card deposit, card payment, payment received, bpay, direct debit, transfer, "
    "pay anyone, qantas money, visa, mastercard, amex"
).split(", ")
_TRANSFER_PHRASES = ("card payment", "internal transfer", "account sweep")
_TRANSFER_HINTS = ("transfer", "withdrawal", "deposit", "internal", "sweep")
_BILL_WORDS = ("rent", "bpay", "bill", "insurance", "utilities")

CENT = Decimal("0.01")
_TIME_FORMATS = ("", " %H:%M", " %H:%M:%S")
_DATE_FORMATS = {
    "time_first": ["%H:%M %d-%m-%y"],
    "iso": [
        f"%Y-%m-%d{time_format}"
        for time_format in (*_TIME_FORMATS, "T%H:%M", "T%H:%M:%S")
    ],
    "month_first": [f"%m/%d/%Y{time_format}" for time_format in _TIME_FORMATS],
    "day_first": [f"%d/%m/%Y{time_format}" for time_format in _TIME_FORMATS],
}


def key(row: dict) -> tuple:
    return row["owner_id"], row["txn_id"]


def group_rows_by(rows, key_func) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups


def split_words_and_gaps(text: str) -> list[str]:
    """Split text into alternating runs of word and non-word characters."""
    return [
        "".join(run)
        for _, run in groupby(text, lambda char: char.isalnum() or char == "_")
    ]


def merchant(description: str | None) -> str:
    text = "".join(
        p
        for p in split_words_and_gaps(" ".join((description or "").split()))
        if p.upper() != "AU"
    )
    prefix, separator, suffix = text.rpartition("*")
    return (
        prefix.rstrip("*")
        if separator and len(suffix) > 1 and suffix.isdecimal()
        else text
    ).strip()


def compute_fingerprint(row: dict) -> str:
    amount = f"{row['amount']:.2f}".removesuffix("0")
    parts = (
        row["account"],
        row["posted_at"].isoformat(" "),
        amount,
        row["description_raw"] or "",
    )
    return hashlib.sha1("|".join(parts).encode()).hexdigest()


def compute_text_flags(row: dict) -> dict:
    description, merchant_name = (
        (row[name] or "").lower() for name in ("description_raw", "merchant")
    )

    def delimit_words(text):
        return "\0".join(["", *split_words_and_gaps(text), ""])

    def contains_any(keywords, *texts):
        return any(keyword in text for keyword in keywords for text in texts)

    tier_matches = (
        contains_any(
            map(delimit_words, _TRANSFER_WORDS),
            delimit_words(description),
            delimit_words(merchant_name),
        ),
        contains_any(_TRANSFER_PHRASES, description),
        contains_any(_TRANSFER_HINTS, description, merchant_name)
        and not (row["amount"] % 50 or -100 < row["amount"] < 100)
        and not contains_any(_BILL_WORDS, merchant_name),
    )
    return {
        "internal_transfer": any(tier_matches),
        "is_refund": contains_any(_REFUND_WORDS, description),
    }


@cache
def usable_rules(data) -> list[dict]:
    valid_rules = []
    for rule in sorted(data.rows("merchant_rules"), key=lambda rule: rule["rule_no"]):
        try:
            valid_rules.append(
                rule | {"compiled": re.compile(rule["pattern"] or "(", re.IGNORECASE)}
            )
        except re.error:
            continue
    return valid_rules


@cache
def matching_rules(data, name: str | None) -> list[dict]:
    return [rule for rule in usable_rules(data) if rule["compiled"].search(name or "")]


def verdict(data, name: str | None) -> dict:
    matches = matching_rules(data, name)
    rule = matches[0] | {"fixed": matches[0]["fixed"] is True} if matches else {}
    return {
        column: rule.get(column)
        for column in ("rule_no", "category", "subcategory", "fixed")
    }


def deduplicate_rows(rows, *order_by: str) -> list[dict]:
    """Return the first valid row for each owner and fingerprint."""
    first_by_key = {}
    for row in sorted(rows, key=lambda row: [row[name] for name in order_by]):
        if row["posted_at"] is not None and row["amount"] is not None:
            row = row | {"description_raw": row["description_raw"] or ""}
            row["txn_id"] = compute_fingerprint(row)
            first_by_key.setdefault(key(row), row)
    return list(first_by_key.values())


def build_new_ledger_rows(
    data, deduplicated_rows, existing_rows, now: datetime
) -> list[dict]:
    existing_keys = set(map(key, existing_rows))
    new_rows = [row for row in deduplicated_rows if key(row) not in existing_keys]
    with_merchant = [
        row | {"merchant": merchant(row["description_raw"])} for row in new_rows
    ]
    defaults = {"method": "", "reference": "", "recurring": None, "imported_at": now}
    return [
        row | verdict(data, row["merchant"]) | compute_text_flags(row) | defaults
        for row in with_merchant
    ]


def find_partner_pairs(rows, window_days: int = 3, tolerance_cents: int = 1):
    """Yield every ordered pair of candidate transfer counterparts, regardless of their flags."""
    by_amount = group_rows_by(rows, lambda row: (row["owner_id"], row["amount"]))
    for a in rows:
        for offset_cents in range(-tolerance_cents, tolerance_cents + 1):
            for b in by_amount.get(
                (a["owner_id"], offset_cents * CENT - a["amount"]), ()
            ):
                days = abs((a["posted_at"].date() - b["posted_at"].date()).days)
                if a["account"] != b["account"] and days <= window_days:
                    yield a, b


def find_newly_paired_keys(rows, *match_args: int) -> set:
    unflagged = [row for row in rows if not row["internal_transfer"]]
    return {key(row) for row, _ in find_partner_pairs(unflagged, *match_args)}


def one_to_one(rows, *match_args: int) -> list[dict]:
    def rank(pair):
        outflow, inflow = pair
        elapsed = abs(outflow["posted_at"] - inflow["posted_at"])
        return (
            elapsed,
            abs(outflow["amount"] + inflow["amount"]),
            outflow["txn_id"],
            inflow["txn_id"],
        )

    candidates = [
        (a, b)
        for a, b in find_partner_pairs(rows, *match_args)
        if a["amount"] < 0 < b["amount"]
    ]
    matched_keys, matches = set(), []
    for pair in sorted(candidates, key=rank):
        if matched_keys.isdisjoint(map(key, pair)):
            matched_keys.update(map(key, pair))
            prefixed_fields = {
                f"{s}_{name}": v
                for s, r in zip(("out", "in"), pair)
                for name, v in r.items()
            }
            days = rank(pair)[0].total_seconds() / 86400
            matches.append(
                prefixed_fields | {"owner_id": pair[0]["owner_id"], "days_diff": days}
            )
    return matches


def aggregate_by_category(rows) -> list[dict]:
    def group_key(row):
        category = "Uncategorised" if row["category"] is None else row["category"]
        return row["owner_id"], f"{row['posted_at']:%Y-%m}", category

    groups = group_rows_by(
        (row for row in rows if not row["internal_transfer"]), group_key
    )
    return [
        dict(zip(("owner_id", "month", "category"), key_values))
        | {"total": sum(row["amount"] for row in group_rows), "n": len(group_rows)}
        for key_values, group_rows in groups.items()
    ]


def parse_money(text: str) -> Decimal | None:
    try:
        value = (
            Decimal(text) if set(text.strip(" ")) <= set("0123456789+-.eE") else None
        )
        return (
            None
            if value is None
            else _null_on_overflow(value.quantize(CENT, ROUND_HALF_UP) + 0)
        )
    except InvalidOperation:
        return None


def _null_on_overflow(amount: Decimal) -> Decimal | None:
    return amount if abs(amount) < 10**16 else None


def parse_timestamp(text: str, styles) -> datetime | None:
    for pattern in (p for style in styles or () for p in _DATE_FORMATS.get(style, ())):
        try:
            return (
                datetime.strptime(text.strip(" "), pattern) if text.isascii() else None
            )
        except ValueError:
            continue
    return None


@dataclass
class Export:
    """An export file discovered during a load, parsed with the standard library CSV reader."""

    file: dict
    profile: dict

    def __post_init__(self):
        text = (self.file["content"] or "").removeprefix("\ufeff")
        # Append a sentinel line to detect an unclosed quote, which would consume it.
        *rows, last_row = filter(
            None, csv.reader(io.StringIO(f"{text}\nend", newline=""))
        )
        self.header = rows[0] if rows else []
        num_columns = len(self.header)
        self.readable = (
            last_row == ["end"] and bool(rows) and max(map(len, rows)) == num_columns
        )
        self.records = [cells + [""] * (num_columns - len(cells)) for cells in rows[1:]]
        profile_prefixes = {
            "date": "date",
            "description": "desc",
            "amount": "amount",
            "balance": "balance",
        }
        aliases = {
            role: self.profile.get(f"{prefix}_cols")
            for role, prefix in profile_prefixes.items()
        }
        aliases |= {"credit": ["Credit"], "debit": ["Debit"]}
        self.columns = {
            role: self._column(names or []) for role, names in aliases.items()
        }
        missing_column_reasons = [
            f"no_{r}" for r in ("date", "description", "amount") if not self.columns[r]
        ]
        self.reason = (
            next(iter(missing_column_reasons), None) if self.readable else "unreadable"
        )

    def _column(self, aliases) -> int | None:
        matches = [
            (rank, name != alias, position)
            for rank, alias in enumerate(aliases)
            for position, name in enumerate(self.header, 1)
            if alias is not None and name.lower() == alias.lower()
        ]
        return min(matches)[-1] if matches else None

    def typed(self):
        records = [
            {
                role: cells[position - 1] if position else ""
                for role, position in self.columns.items()
            }
            for cells in self.records
        ]
        styles = self.profile["date_styles"]
        use_fallback = not any(
            parse_timestamp(record["date"], styles) for record in records
        )
        styles = ["iso", "month_first", "day_first"] if use_fallback else styles
        has_credit_debit = self.columns["credit"] and self.columns["debit"]
        for row_no, record in enumerate(records, 1):
            amounts = [
                parse_money(re.sub("[$,]", "", record[role])) or 0
                for role in ("credit", "debit")
            ]
            net_amount = _null_on_overflow(Decimal(amounts[0] - amounts[1]))
            yield self.file | {
                "row_no": row_no,
                "account": self.profile["account"] or "Unknown",
                "currency": self.profile["currency"] or "AUD",
                "date_text": record["date"],
                "description_raw": record["description"],
                "amount_text": record["amount"],
                "used_fallback": use_fallback,
                "posted_at": parse_timestamp(record["date"], styles),
                "mode": "credit_debit" if has_credit_debit else "single",
                "amount": (
                    net_amount if has_credit_debit else parse_money(record["amount"])
                ),
                "balance": parse_money(record["balance"]),
            }


@cache
def exports(data) -> list[Export]:
    return discover_exports(data, data.rows("export_files"))


def discover_exports(data, files) -> list[Export]:
    profiles = {profile["source"]: profile for profile in data.rows("source_profiles")}
    discovered = []
    for file in files:
        source, _, name = file["file_path"].partition("/")
        if (
            source
            and "/" not in name
            and name.endswith(".csv")
            and not name.startswith(".")
        ):
            file_info = file | {"source": source, "file_name": name}
            discovered.append(Export(file_info, profiles.get(source, {})))
    return discovered


@cache
def typed_records(data, table: str = "export_files") -> list[dict]:
    return parse_export_records(discover_exports(data, data.rows(table)))


def parse_export_records(export_files: list[Export]) -> list[dict]:
    return [
        row for export in export_files if not export.reason for row in export.typed()
    ]


def build_expected_ledger(
    data,
    existing_rows,
    now: datetime,
    recent_from: datetime,
    table: str = "export_files",
) -> list[dict]:
    """Return the full expected ledger after a single load of all exports in a table."""
    deduplicated_rows = deduplicate_rows(
        typed_records(data, table), "arrived_at", "file_id", "row_no"
    )
    rows = [
        dict(row)
        for row in [
            *existing_rows,
            *build_new_ledger_rows(data, deduplicated_rows, existing_rows, now),
        ]
    ]
    paired_keys = find_newly_paired_keys(rows)
    for (_, name), group in group_rows_by(
        rows, lambda row: (row["owner_id"], row["merchant"])
    ).items():
        months = {
            f"{row['posted_at']:%Y-%m}"
            for row in group
            if row["posted_at"] >= recent_from
        }
        for row in group:
            row["internal_transfer"] = (
                key(row) in paired_keys or row["internal_transfer"]
            )
            row["recurring"] = (name is not None and len(months) > 1) or row[
                "recurring"
            ]
    return rows
