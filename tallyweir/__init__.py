"""Load bank exports into a deduplicated ledger, flag transactions and build reports with Spark."""

__version__ = "0.1.0"
