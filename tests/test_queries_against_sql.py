"""Check that queries expressible in SQL return the same rows as their reference SQL."""

import inspect
import pkgutil
from importlib import import_module

import pytest

from tallyweir import plans
from tallyweir.plans.sql import has_sql, load_sql
from tests.support.data import assert_same_rows

ALL_QUERIES = {
    name: function
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    for name, function in inspect.getmembers(
        import_module(module.name), inspect.isfunction
    )
    if function.__module__ == module.name
}
QUERIES_WITH_SQL = {
    name: function for name, function in ALL_QUERIES.items() if has_sql(name)
}
QUERIES_SPLITTING_LARGE_GROUPS = [
    "balance_breaks",
    "missed_transfer_legs",
    "near_duplicate_charges",
    "recurring_price_changes",
    "refund_purchase_matching",
    "transaction_listing",
    "transaction_search",
    "transfer_audit",
    "transfer_clusters",
]


@pytest.mark.parametrize("name", QUERIES_SPLITTING_LARGE_GROUPS)
def test_splitting_large_groups_preserves_results(spark, odd, tiny_tasks, name):
    assert_same_rows(QUERIES_WITH_SQL[name](spark, odd.folder), odd.sql(load_sql(name)))
