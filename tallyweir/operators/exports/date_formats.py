"""Infer date formats to recover records whose dates match no configured format."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    coalesce,
    collect_set,
    concat,
    count,
    desc,
    expr,
    lit,
    lower,
    posexplode,
    regexp_extract,
    row_number,
    rtrim,
    size,
    transform,
    trim,
    when,
)

from tallyweir.functions.dates import CLOCK, FIELD, YEAR
from tallyweir.operators.exports.records import typed_records
from tallyweir.scaling.frames import add_optimiser_barrier, skew_aware_join
from tallyweir.scaling.workspace import materialise
from tallyweir.schema import FILE_KEY, TIMESTAMP_TYPE

# Candidate orderings of day, month and year, most likely first.
FIELD_ORDERS = ("dmy", "mdy", "ymd")
# English month names, matched on a prefix of at least three letters.
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

_DATE_PART_PATTERN = r"(\d{1,4}|[a-z]{3,9})(?:st|nd|rd|th)?"
_SEPARATOR_PATTERN = r"([ ,./-]+)"
_WEEKDAY_PATTERN = r"(?:(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*[ ,.]+)?"
_DATE_PATTERN = rf"\A{_WEEKDAY_PATTERN}{_DATE_PART_PATTERN}{_SEPARATOR_PATTERN}{_DATE_PART_PATTERN}{_SEPARATOR_PATTERN}{_DATE_PART_PATTERN}(?:[ ,t]+({CLOCK}))?\z"


def recover_dates(exports: DataFrame) -> DataFrame:
    """Infer each file's date format from its unparsed dates and reparse those records.

    A date is any three delimited fields, such as `28 Nov 2025`, `Nov 6th, 2025` or `11.11.2025`.
    One field order is chosen per file, ranked by most records parsed, then fewest dates after the
    file's arrival, then shortest statement period, then end date closest to the arrival.
    `ambiguous` flags files where another order parses as many records with different results.
    These should be reviewed manually before loading.
    """
    unparsed = add_optimiser_barrier(typed_records(exports), "posted_at").where(
        "posted_at IS NULL"
    )
    candidates = materialise(_build_candidate_parses(unparsed.drop("posted_at")))
    return skew_aware_join(
        candidates,
        _select_best_field_orders(candidates),
        [*FILE_KEY, "preference"],
        "inner",
    ).select(
        "file_id",
        "row_no",
        "owner_id",
        "source",
        "date_text",
        "date_format",
        "ambiguous",
        "posted_at",
        "description_raw",
        "amount",
        "balance",
        "account",
        "currency",
    )


def _build_candidate_parses(records: DataFrame) -> DataFrame:
    """Return one row per record and field order that yields a valid date."""
    date_text = lower(trim("date_text"))
    group_names = ("part0", "gap0", "part1", "gap1", "part2", "clock")
    group_cols = {
        name: regexp_extract(date_text, _DATE_PATTERN, i)
        for i, name in enumerate(group_names, 1)
    }
    tokenised = add_optimiser_barrier(
        records.where(date_text.rlike(_DATE_PATTERN)).withColumns(group_cols),
        *group_names,
    )
    candidates = tokenised.select(
        "*", posexplode(lit(list(FIELD_ORDERS))).alias("preference", "order")
    )
    day, month, year = (
        expr(f"elt(instr(order, '{f}'), part0, part1, part2)") for f in "dmy"
    )
    date = concat(
        _parse_year(year),
        lit("-"),
        _parse_month(month),
        lit("-"),
        _parse_numeric_part(day),
    )
    return candidates.withColumns(
        {
            "posted_at": rtrim(concat(date, lit(" "), "clock")).try_cast(
                TIMESTAMP_TYPE
            ),
            "date_format": _infer_format_pattern(),
        }
    ).where("posted_at IS NOT NULL")


def _select_best_field_orders(candidates: DataFrame) -> DataFrame:
    scores = candidates.groupBy(*FILE_KEY, "preference").agg(
        count("*").alias("records"),
        expr("count_if(posted_at > arrived_at) AS from_future"),
        expr("max(posted_at) - min(posted_at) AS period"),
        expr("abs(max(arrived_at) - max(posted_at)) AS age"),
        expr("bit_xor(xxhash64(row_no, posted_at)) AS outcome"),
    )
    file_window = Window.partitionBy(*FILE_KEY)
    rank_window = file_window.orderBy(
        desc("records"), "from_future", "period", "age", "preference"
    )
    tied_outcomes = collect_set("outcome").over(file_window.orderBy(desc("records")))
    return (
        scores.withColumns(
            {
                "place": row_number().over(rank_window),
                "ambiguous": size(tied_outcomes) > 1,
            }
        )
        .where("place = 1")
        .select(*FILE_KEY, "preference", "ambiguous")
    )


def _parse_numeric_part(part: Column) -> Column:
    return when(part.rlike(rf"\A{FIELD}\z"), part)


def _parse_year(part: Column) -> Column:
    century = when(part >= "69", "19").otherwise("20")
    return when(part.rlike(rf"\A{YEAR}\z"), part).when(
        part.rlike(r"\A\d\d\z"), concat(century, part)
    )


def _parse_month(part: Column) -> Column:
    prefix_matches = transform(
        lit(list(MONTH_NAMES)), lambda name: name.startswith(part)
    )
    return coalesce(
        _parse_numeric_part(part), array_position(prefix_matches, True).cast("string")
    )


def _infer_format_pattern() -> Column:
    """Build the date format pattern for a candidate parse, such as `d MMM yyyy`."""
    field_patterns = [
        expr(
            f"""CASE substring(order, {i + 1}, 1)
                WHEN 'd' THEN 'd'
                WHEN 'y' THEN repeat('y', length(part{i}))
                ELSE repeat('M', if(length(part{i}) < 3, 1, least(length(part{i}), 4))) END"""
        )
        for i in range(3)
    ]
    time_pattern = expr("elt(regexp_count(clock, ':') + 1, '', ' H:m', ' H:m:s')")
    return concat(
        field_patterns[0],
        "gap0",
        field_patterns[1],
        "gap1",
        field_patterns[2],
        time_pattern,
    )
