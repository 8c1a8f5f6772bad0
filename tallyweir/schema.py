"""Schemas of the tables that the library reads and writes.

Timestamps are wall-clock times without a time zone. Amounts are exact decimals, and inflows are
positive.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"
TIMESTAMP_TYPE = "timestamp_ntz"

# Each owner's ledger is independent, so a transaction fingerprint is only unique per owner.
TXN_KEY = ["owner_id", "txn_id"]
FILE_KEY = ["owner_id", "file_id"]
OWNER_MONTH = ["owner_id", "month"]

LEDGER: Schema = {
    "owner_id": "bigint",
    "txn_id": "string",
    "posted_at": TIMESTAMP_TYPE,
    "description_raw": "string",
    "merchant": "string",
    "amount": MONEY_TYPE,
    "currency": "string",
    "account": "string",
    "method": "string",
    "balance": MONEY_TYPE,
    "reference": "string",
    "category": "string",
    "subcategory": "string",
    "fixed": "boolean",
    "recurring": "boolean",
    "internal_transfer": "boolean",
    "source": "string",
    "imported_at": TIMESTAMP_TYPE,
    "is_refund": "boolean",
}

EXPORT_FILES: Schema = {
    "file_id": "bigint",
    "owner_id": "bigint",
    "file_path": "string",
    "arrived_at": TIMESTAMP_TYPE,
    "content": "string",
}

STAGED_ROWS: Schema = {
    "row_id": "bigint",
    "batch_id": "bigint",
    "owner_id": "bigint",
    "source": "string",
    "account": "string",
    "currency": "string",
    "posted_at": TIMESTAMP_TYPE,
    "description_raw": "string",
    "amount": MONEY_TYPE,
    "balance": MONEY_TYPE,
    "arrived_at": TIMESTAMP_TYPE,
}

SOURCE_PROFILES: Schema = {
    "source": "string",
    "date_cols": "array<string>",
    "desc_cols": "array<string>",
    "amount_cols": "array<string>",
    "balance_cols": "array<string>",
    "date_styles": "array<string>",
    "currency": "string",
    "account": "string",
}

MERCHANT_RULES: Schema = {
    "rule_no": "bigint",
    "pattern": "string",
    "category": "string",
    "subcategory": "string",
    "fixed": "boolean",
}

CATEGORY_BUDGETS: Schema = {
    "owner_id": "bigint",
    "category": "string",
    "monthly_amount": MONEY_TYPE,
}

CATEGORY_TAXONOMY: Schema = {"category": "string", "subcategories": "array<string>"}

TXN_REVIEWS: Schema = {
    "review_id": "bigint",
    "owner_id": "bigint",
    "txn_id": "string",
    "reviewed_at": TIMESTAMP_TYPE,
    "category": "string",
    "is_transfer": "boolean",
}


def get_ledger_schema(*columns: str) -> Schema:
    """Return the schema for `columns` of the stored ledger, which is `LEDGER` plus `month`."""
    stored_schema = {**LEDGER, "month": "string"}
    return {name: stored_schema[name] for name in columns}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
