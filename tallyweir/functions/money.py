"""Column expressions for parsing, aggregating and formatting monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    format_number,
    lit,
    translate,
    trim,
    try_divide,
    when,
)

from tallyweir.schema import MONEY_TYPE, MONEY_SUM_TYPE

_NUMBER_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def parse_money(text: Column) -> Column:
    """Parse a numeric string, rounding to cents (half away from zero). Invalid input gives null."""
    # Check the magnitude as a double first to keep extreme exponents out of decimal arithmetic.
    magnitude = F.abs(text.try_cast("double"))
    value = when(magnitude < 0.001, 0).when(
        magnitude < 1e17, trim(text).try_cast(MONEY_TYPE)
    )
    return when(text.rlike(_NUMBER_PATTERN), value)


def credit_minus_debit(credit: Column, debit: Column) -> Column:
    """Return credit minus debit as a signed amount, treating blank or invalid values as zero."""
    credit_amount, debit_amount = (
        coalesce(parse_money(translate(col, "$,", "")), lit(0))
        for col in (credit, debit)
    )
    return (credit_amount - debit_amount).try_cast(MONEY_TYPE)


def cents(amount: str = "amount") -> Column:
    """Convert an amount to integer cents."""
    return expr(f"bigint({amount} * 100)")


def money_sum(amount: Column | str = "amount") -> Column:
    """Sum amounts exactly, returning zero if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_SUM_TYPE)


def sum_where(condition: Column, amount: Column | None = None) -> Column:
    """Apply `money_sum` to the rows that match `condition`."""
    return money_sum(when(condition, F.col("amount") if amount is None else amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two amounts at full double precision, returning null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def dollars(amount: Column | str) -> Column:
    """Format an amount for reports, e.g. `$-1,234.50`."""
    return concat(lit("$"), format_number(amount, 2))
