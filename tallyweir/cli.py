"""Run a job on a stored ledger."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from tallyweir.functions.times import get_month_bounds
from tallyweir.jobs import maintenance, reporting
from tallyweir.jobs.load import load_folder
from tallyweir.operators.transfers import review
from tallyweir.session import build_session
from tallyweir.settings import Settings
from tallyweir.sources.export_folder import RawFolder
from tallyweir.sources.ledger import Ledger
from tallyweir.sources.outputs import Output
from tallyweir.streaming.exports import ExportWatcher


def load(
    ledger: Ledger, raw: str, owner: int | None, settings: Settings, now: datetime
) -> None:
    """Load pending exports from the raw folder."""
    load_folder(ledger.spark, raw, ledger.folder, settings, now, owner)


def watch(
    ledger: Ledger, raw: str, owner: int | None, settings: Settings, every: str | None
) -> None:
    """Load new and changed exports as they arrive, once or at an interval."""
    watcher = ExportWatcher(
        ledger.spark, RawFolder(raw, owner), ledger.folder, settings
    )
    watcher.watch(every).awaitTermination()


def report(ledger: Ledger, out: str, month: str, file_per_owner: bool) -> None:
    """Publish every owner's report for one month."""
    reporting.publish_monthly_report(ledger.read(), month, out, file_per_owner)


def report_all(ledger: Ledger, out: str, file_per_owner: bool) -> None:
    """Publish the reports for all months."""
    reporting.publish_all_monthly_reports(ledger.read(), out, file_per_owner)


def reissue(ledger: Ledger, out: str, file_per_owner: bool) -> None:
    """Publish the months whose reports are new or stale."""
    reporting.refresh_stale_reports(ledger.read(), out, file_per_owner)


def dashboard(ledger: Ledger, out: str, now: datetime) -> None:
    """Publish the dashboard tables."""
    reporting.refresh_dashboard(ledger.read(), now, out)


def audit(ledger: Ledger, out: str, now: datetime) -> None:
    """Publish each owner's latest transfers and refunds and closest unflagged pairs."""
    Output(ledger.spark, out).publish(review.audit(ledger.read(), now))


def diagnose(ledger: Ledger, out: str, month: str) -> None:
    """Publish a profile of the ledger and a sample of one month."""
    reporting.diagnose(ledger.read(), month, out)


def recategorise(ledger: Ledger, settings: Settings) -> None:
    """Apply the current rules to all stored rows."""
    maintenance.recategorise(ledger, settings.rules)


def migrate(ledger: Ledger, legacy: str, settings: Settings) -> None:
    """Merge in a legacy ledger and backfill missing flags."""
    maintenance.migrate(ledger.spark.read.parquet(legacy), ledger)
    maintenance.backfill_flags(ledger, settings.wording)


def compact(ledger: Ledger) -> None:
    """Compact all changes into one snapshot and print the superseded folders."""
    ledger.compact()
    for folder in ledger.superseded_folders():
        print(folder)


def year_month(text: str) -> str:
    """Validate a `yyyy-MM` argument and return it unchanged."""
    get_month_bounds(text)
    return text


_CLI_OPTIONS = {
    "ledger": {"required": True, "help": "folder of the stored ledger"},
    "raw": {
        "required": True,
        "help": "folder that holds <owner id>/<source>/<name>.csv",
    },
    "owner": {
        "type": int,
        "help": "the id of the one owner whose sources lie at the top of --raw",
    },
    "out": {"required": True, "help": "folder to publish to"},
    "legacy": {"required": True, "help": "Parquet files of an older ledger"},
    "settings": {
        "required": True,
        "nargs": "+",
        "help": "YAML files with sources and rules",
    },
    "month": {"required": True, "type": year_month, "help": "such as 2025-08"},
    "now": {
        "type": datetime.fromisoformat,
        "help": "the time to assume instead of the present",
    },
    "every": {"help": "keep running, at an interval such as '10 minutes'"},
    "file-per-owner": {
        "action": "store_true",
        "help": "write each report as its own text file",
    },
}
_COMMANDS: dict[Callable, Sequence[str]] = {
    load: ("raw", "owner", "settings", "now"),
    watch: ("raw", "owner", "settings", "every"),
    report: ("out", "month", "file-per-owner"),
    report_all: ("out", "file-per-owner"),
    reissue: ("out", "file-per-owner"),
    dashboard: ("out", "now"),
    audit: ("out", "now"),
    diagnose: ("out", "month"),
    recategorise: ("settings",),
    migrate: ("legacy", "settings"),
    compact: (),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyweir").setLevel(logging.INFO)
    spark = build_session()
    if "settings" in options:
        options["settings"] = Settings.from_yaml(spark, *options["settings"])
    if "now" in options:
        options["now"] = options["now"] or datetime.now()
    command = options.pop("command")
    ledger = Ledger(spark, options.pop("ledger"))
    command(ledger, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyweir", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in ("ledger", *options):
            subparser.add_argument(f"--{option}", **_CLI_OPTIONS[option])
    return parser
