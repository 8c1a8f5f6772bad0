"""User-configurable settings for a load."""

from dataclasses import dataclass
from pathlib import Path

import yaml
from pyspark.sql import DataFrame, SparkSession

from tallyweir.functions.literals import create_lookup_table
from tallyweir.functions.text import TransferKeywords
from tallyweir.operators.rules import RuleSet
from tallyweir.operators.transfers.partners import PairingRule
from tallyweir.schema import SOURCE_PROFILES
from tallyweir.sources.tables import InputTables


@dataclass(frozen=True)
class Settings:
    """Configuration for source parsing, categorisation and transfer detection."""

    profiles: DataFrame
    rules: RuleSet
    wording: TransferKeywords = TransferKeywords()
    pairing: PairingRule = PairingRule()

    @classmethod
    def from_tables(cls, tables: InputTables) -> "Settings":
        """Load settings from the `source_profiles` and `merchant_rules` tables."""
        return cls(tables.profiles(), RuleSet.from_table(tables.rules()))

    @classmethod
    def from_yaml(cls, spark: SparkSession, *paths: str) -> "Settings":
        """Load settings from local YAML files that together define `sources` and `rules`.

        `sources` maps each folder name to its profile. `rules` is a list, highest priority first,
        whose entries have `match`, `category`, and optionally `subcategory` and `fixed`. The
        optional `transfer_wording` and `pairing` sections override fields of `TransferKeywords`
        and `PairingRule`.
        """
        config = {}
        for path in paths:
            config |= yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
        sources = config.get("sources") or {}
        profiles = [
            {**(profile or {}), "source": name} for name, profile in sources.items()
        ]
        rules = [
            {**rule, "rule_no": rule_no, "pattern": rule.get("match")}
            for rule_no, rule in enumerate(config.get("rules") or [], start=1)
        ]
        return cls(
            create_lookup_table(spark, profiles, SOURCE_PROFILES),
            RuleSet(spark, rules),
            TransferKeywords(**config.get("transfer_wording", {})),
            PairingRule(**config.get("pairing", {})),
        )
