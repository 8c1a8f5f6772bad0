"""Discover export files, parse their CSV content, and map header columns to roles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    count_distinct,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from tallyweir.scaling.frames import add_optimiser_barrier

DEFAULT_ACCOUNT = "Unknown"
DEFAULT_CURRENCY = "AUD"

# Maps each role to a SQL expression listing its header aliases in priority order.
ROLE_ALIASES = {
    "date": "date_cols",
    "description": "desc_cols",
    "amount": "amount_cols",
    "credit": "array('Credit')",
    "debit": "array('Debit')",
    "balance": "balance_cols",
}
REQUIRED_ROLES = ("date", "description", "amount")

# A quote is special only at the start of a cell. Possessive quantifiers keep matching linear-time.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^,\r\n]*+'
_CLOSED_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_CLOSED_RECORD_PATTERN = rf"\A{_CLOSED_CELL_PATTERN}(?:,{_CLOSED_CELL_PATTERN})*+\z"
_QUOTED_CELL_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)'


def is_export() -> Column:
    """Return a predicate for non-hidden `.csv` files directly inside a source directory."""
    return col("file_path").rlike(r"\A[^/]+/[^/.][^/]*\.csv\z")


def find_exports(files: DataFrame) -> DataFrame:
    """Filter to export files and add their `source` directory and `file_name`."""
    return files.where(is_export()).selectExpr(
        "*",
        "substring_index(file_path, '/', 1) AS source",
        "substring_index(file_path, '/', -1) AS file_name",
    )


def with_profiles(exports: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join each file to its source profile and add a `has_profile` flag."""
    flagged_profiles = profiles.withColumn("has_profile", lit(True))
    return exports.join(flagged_profiles, "source", "left").fillna(
        {"has_profile": False, "account": DEFAULT_ACCOUNT, "currency": DEFAULT_CURRENCY}
    )


def parse_csv_content(exports: DataFrame) -> DataFrame:
    """Parse `content` into `header` and `records` cell arrays, and add a `readable` flag.

    A file is unreadable if it has no header, ends with an unterminated quote, or has a record with
    more cells than its header.
    """
    text = regexp_replace("content", r"\A\x{FEFF}", "")
    with_lines = exports.withColumn(
        "lines", regexp_extract_all(text, lit(_RECORD_PATTERN), 0)
    )
    parsed = with_lines.withColumns(
        {
            "grid": transform("lines", _split_csv_line),
            "closed": try_element_at("lines", lit(-1)).rlike(_CLOSED_RECORD_PATTERN),
        }
    )
    parsed = add_optimiser_barrier(parsed.drop("content", "lines"), "grid", "closed")
    return parsed.selectExpr(
        "* EXCEPT (grid, closed)",
        "get(grid, 0) AS header",
        "slice(grid, 2, greatest(size(grid), 0)) AS records",
        "(closed AND forall(grid, cells -> size(cells) <= size(grid[0]))) IS TRUE AS readable",
    )


def inspect_exports(files: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per export with its profile, parsed cells and resolved column mapping.

    `<role>_col` is the 1-based index of the column mapped to that role. `reason` holds the
    rejection reason, or null if the file can be loaded.
    """
    exports = parse_csv_content(with_profiles(find_exports(files), profiles))
    role_cols = {
        f"{role}_col": _resolve_column(aliases)
        for role, aliases in ROLE_ALIASES.items()
    }
    missing_role_cases = " ".join(
        f"WHEN {role}_col IS NULL THEN 'no_{role}'" for role in REQUIRED_ROLES
    )
    return add_optimiser_barrier(exports.withColumns(role_cols), *role_cols).withColumn(
        "reason",
        expr(f"CASE WHEN NOT readable THEN 'unreadable' {missing_role_cases} END"),
    )


def build_rejection_details() -> dict[str, Column]:
    """Build columns for a rejected file's actual header and the aliases of its missing role."""
    alias_cases = " ".join(
        f"WHEN 'no_{role}' THEN {ROLE_ALIASES[role]}" for role in REQUIRED_ROLES
    )
    return {
        "columns_found": expr("CASE WHEN reason IS NOT NULL THEN header END"),
        "aliases_expected": expr(f"CASE reason {alias_cases} END"),
    }


def explode_raw_cells(files: DataFrame) -> DataFrame:
    """Explode readable exports into one row per cell with its column name, padding short records."""
    return (
        parse_csv_content(find_exports(files))
        .where("readable")
        .selectExpr("file_id", "header", "posexplode(records) AS (record, cells)")
        .selectExpr(
            "file_id", "record", "cells", "posexplode(header) AS (place, column_name)"
        )
        .selectExpr(
            "file_id",
            "record + 1L AS row_no",
            "place + 1 AS col_no",
            "column_name",
            "coalesce(get(cells, place), '') AS value",
        )
    )


def get_column_mappings(exports: DataFrame) -> DataFrame:
    """Return the column mapped to each role for every readable file from `inspect_exports`."""
    map_entries = ", ".join(f"'{role}', {role}_col" for role in ROLE_ALIASES)
    return (
        exports.where("readable")
        .selectExpr(
            "file_id", "header", f"explode(map({map_entries})) AS (role, col_no)"
        )
        .selectExpr(
            "file_id", "role", "col_no", "element_at(header, col_no) AS column_name"
        )
    )


def rejected_files(exports: DataFrame) -> DataFrame:
    """Return the files rejected by `inspect_exports`, with the details needed to fix them."""
    details = build_rejection_details()
    return (
        exports.where("reason IS NOT NULL")
        .withColumns(details)
        .select("file_id", "owner_id", "source", "file_path", "reason", *details)
    )


def summarise_header_layouts(exports: DataFrame) -> DataFrame:
    """Aggregate counts and first and last arrival times per source and header layout."""
    return (
        exports.where("readable")
        .groupBy("source", array_join("header", "|").alias("layout"))
        .agg(
            count("*").alias("files"),
            count_distinct("owner_id").alias("owners"),
            F.sum(size("records")).alias("records"),
            count("reason").alias("rejected_files"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


def _split_csv_line(line: Column) -> Column:
    raw_cells = regexp_extract_all(
        concat(lit(","), line), lit(f",({_CELL_PATTERN})"), 1
    )
    return when(line.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    unescaped = replace(
        regexp_extract(cell, _QUOTED_CELL_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_extract(cell, _QUOTED_CELL_PATTERN, 2)
    return when(cell.startswith('"'), concat(unescaped, suffix)).otherwise(cell)


def _resolve_column(aliases: str) -> Column:
    """Return the 1-based header index of the first matching alias.

    Each alias is matched exactly, then case-insensitively.
    """
    return expr(f"""get(array_compact(transform({aliases}, alias -> coalesce(
                nullif(array_position(header, alias), 0),
                nullif(array_position(transform(header, name -> lower(name)), lower(alias)), 0)
            ))), 0)""").cast("int")
