"""Synthetic bank exports for one household, compatible with the example settings."""

from datetime import datetime
from pathlib import Path

NOW = datetime(2025, 9, 7, 8)
SETTINGS_FILE = str(Path(__file__).parents[2] / "examples" / "settings.yaml")

EVERYDAY_ACCOUNT_CSV = """\
Date and time,Description,Debit,Credit,Balance
9:00 15-07-25,OAK BAKERY AU,$12.00,,988.00
9:00 01-08-25,ACME PAYROLL,,"$3,000.00",3988.00
18:30 02-08-25,TO SUMMIT,$250.00,,3738.00
"""
CARD = """\
Transaction Date,Merchant,Amount
3/8/2025,THANK YOU,250
9/8/2025,OAK BAKERY **4821,-8.5
"""
CSV_WITHOUT_DATE_COLUMN = "When,Merchant,Amount\n10/8/2025,ELM BISTRO,-40\n"


def write_export_file(
    raw_folder: Path, relative_path: str, content: str | bytes
) -> None:
    file = raw_folder / relative_path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content.encode() if isinstance(content, str) else content)
