"""Merchant categorisation using ordered regex rules, with coverage and taxonomy checks."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    expr,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    when,
)

from tallyweir.functions.literals import literal_struct_array, create_lookup_table
from tallyweir.functions.money import money_sum, sum_where
from tallyweir.functions.predicates import has_merchant, is_expense
from tallyweir.functions.text import null_to_empty
from tallyweir.scaling.frames import add_optimiser_barrier, skew_aware_join
from tallyweir.schema import MERCHANT_RULES

logger = logging.getLogger(__name__)

CATEGORY_COLUMNS = ("category", "subcategory", "fixed")

# Case-insensitive, Unicode-aware matching with line feed as the only line terminator.
_REGEX_FLAGS = "(?iUd)"
_RULE_RESULT_SCHEMA = {
    name: MERCHANT_RULES[name] for name in ("rule_no", *CATEGORY_COLUMNS)
}


class RuleSet:
    """Validated merchant rules compiled into one expression. The lowest `rule_no` takes priority.

    Rules with a missing or malformed pattern are skipped. Malformed patterns are also logged and
    recorded in `malformed` with their error message.
    """

    def __init__(self, spark: SparkSession, rules: Iterable[Mapping] = ()):
        self.rules = sorted(rules, key=lambda rule: rule["rule_no"])
        self.usable: list[Mapping] = []
        self.malformed: dict[int, str] = {}
        compile_pattern = spark._jvm.java.util.regex.Pattern.compile
        for rule in filter(lambda rule: rule.get("pattern"), self.rules):
            try:
                compile_pattern(_REGEX_FLAGS + rule["pattern"])
            except IllegalArgumentException as error:
                self.malformed[rule["rule_no"]] = str(error).splitlines()[0]
                logger.warning("Skipping rule %s: %s", rule["rule_no"], error)
            else:
                self.usable.append({**rule, "fixed": bool(rule.get("fixed"))})

    @classmethod
    def from_table(cls, rules: DataFrame) -> "RuleSet":
        """Load a `schema.MERCHANT_RULES` table. Rules are small config data, so safe to collect."""
        return cls(rules.sparkSession, [row.asDict() for row in rules.collect()])

    def first_match(self, merchant: Column) -> Column:
        """Return the index in `usable` of the first matching rule, or null. Short-circuits."""
        match_index = when(lit(False), 0)
        for index, rule in enumerate(self.usable):
            match_index = match_index.when(
                merchant.rlike(_REGEX_FLAGS + rule["pattern"]), index
            )
        return match_index

    def all_matches(self, merchant: Column) -> Column:
        """Return the `rule_no` of every matching rule, in priority order."""
        matches = [
            when(merchant.rlike(_REGEX_FLAGS + r["pattern"]), r["rule_no"])
            for r in self.usable
        ]
        return array_compact(array(*matches).cast("array<bigint>"))

    def categorise_each(self, df: DataFrame) -> DataFrame:
        """Set `rule_no`, `category`, `subcategory` and `fixed` from `merchant`, row by row."""
        matched_rule = get(
            literal_struct_array(self.usable, _RULE_RESULT_SCHEMA),
            self.first_match(null_to_empty("merchant")),
        )
        return df.drop(*_RULE_RESULT_SCHEMA).select("*", inline(array(matched_rule)))

    def categorise(self, df: DataFrame) -> DataFrame:
        """Like `categorise_each`, but evaluate the patterns only once per distinct merchant."""
        if not self.usable:
            return self.categorise_each(df)
        keyed_rows = df.drop(*_RULE_RESULT_SCHEMA).withColumn(
            "_name", null_to_empty("merchant")
        )
        merchant_categories = self.categorise_each(
            keyed_rows.selectExpr("_name AS merchant").distinct()
        )
        category_lookup = merchant_categories.withColumnRenamed("merchant", "_name")
        return skew_aware_join(keyed_rows, category_lookup, ["_name"]).drop("_name")


def find_recategorised_rows(ledger: DataFrame, rules: RuleSet) -> DataFrame:
    """Return rows that the rules now categorise differently, with prior values in `old_*`."""
    with_old_values = ledger.withColumnsRenamed(
        {name: f"old_{name}" for name in CATEGORY_COLUMNS}
    )
    is_unchanged = " AND ".join(f"{name} <=> old_{name}" for name in CATEGORY_COLUMNS)
    return rules.categorise(with_old_values).where(f"NOT ({is_unchanged})")


def compute_rule_coverage(ledger: DataFrame, rules: RuleSet) -> DataFrame:
    """Count the rows each rule matches and matches first, to detect unused and shadowed rules."""
    merchants = ledger.groupBy(null_to_empty("merchant").alias("merchant")).agg(
        count("*").alias("n"), F.sum("amount").alias("amount")
    )
    matches = posexplode(rules.all_matches(col("merchant"))).alias("place", "rule_no")
    is_first_match = expr("place = 0")
    usage = (
        merchants.select("n", "amount", matches)
        .groupBy("rule_no")
        .agg(
            F.sum("n").alias("matched_rows"),
            F.sum(when(is_first_match, col("n"))).alias("won_rows"),
            count_if(is_first_match).alias("won_merchants"),
            sum_where(is_first_match).alias("won_total"),
        )
    )
    usable_rule_nos = {rule["rule_no"] for rule in rules.usable}
    rule_rows = [
        {"rule_no": r["rule_no"], "usable": r["rule_no"] in usable_rule_nos}
        for r in rules.rules
    ]
    status_expr = """CASE WHEN NOT usable THEN 'skipped' WHEN matched_rows = 0 THEN 'unused'
                     WHEN won_rows = 0 THEN 'shadowed' ELSE 'active' END AS status"""
    return (
        create_lookup_table(
            ledger.sparkSession, rule_rows, {"rule_no": "bigint", "usable": "boolean"}
        )
        .join(usage, "rule_no", "left")
        .fillna(0)
        .selectExpr(
            "rule_no",
            status_expr,
            "matched_rows",
            "won_rows",
            "won_merchants",
            "won_total",
        )
    )


def find_uncategorised_merchants(
    ledger: DataFrame, rules: RuleSet, limit: int = 100
) -> DataFrame:
    """Return the top merchants by spend, across all owners, that match no rule."""
    merchants = (
        ledger.where(is_expense() & has_merchant())
        .groupBy("merchant")
        .agg(
            count("*").alias("n"),
            count_distinct("owner_id").alias("owners"),
            money_sum(F.abs("amount")).alias("spend"),
            F.max("posted_at").alias("last_at"),
        )
    )
    # Evaluate the patterns after aggregating, so they run once per merchant instead of per row.
    with_rule = merchants.withColumn("rule", rules.first_match(col("merchant")))
    unmatched = add_optimiser_barrier(with_rule, "rule").where("rule IS NULL")
    order_by = [desc("spend"), "merchant"]
    position = row_number().over(Window.orderBy(*order_by)).alias("position")
    return (
        unmatched.orderBy(*order_by).limit(limit).select(position, *merchants.columns)
    )


def find_taxonomy_violations(
    ledger: DataFrame, rules: DataFrame, budgets: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Find categories and subcategories in the ledger, rules or budgets but not in the taxonomy."""
    used_categories = (
        ledger.selectExpr("'ledger' AS origin", "category", "subcategory")
        .union(rules.selectExpr("'rule'", "category", "subcategory"))
        .union(budgets.selectExpr("'budget'", "category", "NULL"))
        .where("category IS NOT NULL")
        .groupBy("origin", "category", "subcategory")
        .agg(count("*").alias("n"))
    )
    allowed_categories = (
        taxonomy.select("category", explode_outer("subcategories").alias("name"))
        .groupBy("category")
        .agg(collect_set("name").alias("allowed"))
    )
    problem_expr = """CASE WHEN allowed IS NULL THEN 'unknown_category'
        WHEN NOT array_contains(allowed, subcategory) THEN 'unknown_subcategory' END AS problem"""
    return (
        used_categories.join(allowed_categories, "category", "left")
        .selectExpr("origin", "category", "subcategory", problem_expr, "n")
        .where("problem IS NOT NULL")
    )
