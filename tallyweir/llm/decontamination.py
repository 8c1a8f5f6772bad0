"""Template-based benchmark decontamination, using only Spark SQL expressions.

A leaked question is often re-parameterised: "Ann drives 40 miles" becomes "Raj drives 65 km". To
catch this, documents and benchmark items are normalised to templates, in which numbers, names and
units are typed placeholders, and hash-joined on sliding windows (n-grams) of template tokens.
Matching windows with the same relative offset form an *alignment*, which counts only if it binds
the item's slots consistently.

Documents are never shuffled: they are joined against broadcast blocks of the benchmark's windows,
and only the matching windows are kept.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    explode,
    expr,
    flatten,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tallyweir.llm.corpus import filter_valid_doc_ids, sanitize_utf8, anti_join_ids
from tallyweir.scaling.workspace import materialise_as_table

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Matches a kana or Han character, a word, a number with its separators, or a unit symbol.
_TOKEN_PATTERN = (
    r"[\x{3040}-\x{30FF}\x{4E00}-\x{9FFF}]|[\p{L}\p{M}]+|\d+(?:[.,]\d+)*+|[%°\p{Sc}]"
)
_CAPITALISED_PATTERN = r"^\p{Lu}\p{Ll}"

# English numerals.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, money and ratio. `UNIT_NAMES` also match with a plural "s".
UNIT_SYMBOLS = "mm cm km ft mg kg lb lbs oz ml mph kph % ° $ € £ ¥ feet inches pence percent".split()
UNIT_NAMES = """
    millimetre millimeter centimetre centimeter metre meter kilometre kilometer inch foot yard mile
    milligram gram kilogram tonne ton ounce pound millilitre milliliter litre liter cup pint quart
    gallon second minute hour day week month year cent dollar euro yen rupee degree
""".split()
# Common first words of English sentences, which are not treated as names even when capitalised.
SENTENCE_OPENERS = """
    after an and as at before but calculate each every find for he her his how if in it its on she
    the their then there they this we what when where which who why you
""".split()


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Windows are `window` tokens long, or span the whole item if it is shorter. Windows with fewer
    than `min_literals` non-placeholder tokens are too generic and are skipped. A document matches
    an item if consistent alignments cover at least `min_coverage` of the item's tokens, or a single
    alignment covers at least `min_tokens` of them.
    """

    window: int = 8
    min_literals: int = 3
    min_coverage: float = 0.8
    min_tokens: int = 13
    # Approximate benchmark windows per broadcast block (one corpus scan each). Never affects results.
    block_windows: int = 1_000_000


def with_template(df: DataFrame) -> DataFrame:
    """Replace `text` with its lower-cased tokens (`words`) and their `template`.

    Punctuation and whitespace are dropped. Capitalised words are treated as names.
    """

    def to_template_token(token: Column, lowered: Column) -> Column:
        is_unit = lowered.isin(
            *UNIT_SYMBOLS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)
        )
        is_number = ((lowered >= "0") & (lowered < ":")) | lowered.isin(NUMBER_WORDS)
        is_name = (
            (token != lowered)
            & token.rlike(_CAPITALISED_PATTERN)
            & ~lowered.isin(SENTENCE_OPENERS)
        )
        return (
            when(is_unit, UNIT)
            .when(is_number, NUMBER)
            .when(is_name, NAME)
            .otherwise(lowered)
        )

    return (
        df.withColumn(
            "text", regexp_extract_all(sanitize_utf8(), lit(_TOKEN_PATTERN), 0)
        )
        .withColumn("words", transform("text", lambda token: lower(token)))
        .withColumn("template", zip_with("text", "words", to_template_token))
        .drop("text")
    )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per (`doc_id`, `item_id`) where the document contains the benchmark item.

    `matched_tokens` and `coverage` measure how much of the item matched, and `reparameterised` is
    true if any slot value differs from the item's. Slots are consistent if values repeated in the
    item are also repeated in the document, and distinct names or units remain distinct.

    Upper-case and lower-case copies are also detected. Null and empty texts never match, rows with
    a null id are dropped, duplicate rows count once, and other columns are ignored.
    """
    item_windows_df = materialise_as_table(_build_item_windows(benchmark, config))
    n_windows, widths = item_windows_df.agg(count("*"), collect_set("width")).first()
    doc_windows_df = _build_document_windows(
        documents, sorted(widths) or [config.window]
    )
    n_blocks = max(1, math.ceil(n_windows / config.block_windows))
    block_id = pmod(xxhash64(*item_windows_df.columns), lit(n_blocks))
    matches_df = reduce(
        DataFrame.unionByName,
        (
            doc_windows_df.join(broadcast(item_windows_df.where(block_id == n)), "key")
            for n in range(n_blocks)
        ),
    )
    matched_tokens = size(array_distinct(flatten(collect_set("covered"))))
    return (
        _find_consistent_alignments(matches_df)
        .groupBy("doc_id", "item_id")
        .agg(
            matched_tokens.alias("matched_tokens"),
            (matched_tokens / F.max("item_tokens")).alias("coverage"),
            bool_or("reparameterised").alias("reparameterised"),
            F.max(size("covered")).alias("longest"),
        )
        .where(f"coverage >= {config.min_coverage} OR longest >= {config.min_tokens}")
        .drop("longest")
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return a `contaminated` flag, based on `find_leaks`, for each row with a non-null `doc_id`.

    Also returns the sorted `item_ids`, the maximum `coverage` (0 if clean), and `reparameterised`.
    """
    leaks_df = (
        find_leaks(documents, benchmark, config)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            bool_or("reparameterised").alias("reparameterised"),
        )
    )
    return (
        filter_valid_doc_ids(documents)
        .select("doc_id")
        .join(leaks_df, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "item_ids IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(coverage, 0) AS coverage",
            "coalesce(reparameterised, false) AS reparameterised",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item or have a null `doc_id`, keeping all columns."""
    contaminated_ids_df = materialise_as_table(
        find_leaks(documents, benchmark, config).select("doc_id")
    )
    return anti_join_ids(filter_valid_doc_ids(documents), contaminated_ids_df)


def _window_key(start: Column, width: Column) -> Column:
    return xxhash64(F.slice("template", start, width))


def _build_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the searchable windows of each benchmark item, with their placeholder `slots`."""
    text = sanitize_utf8()
    items_df = benchmark.where("item_id IS NOT NULL").select(
        "item_id", explode(array(text, lower(text), upper(text))).alias("text")
    )
    start, width = col("item_start"), col("width")
    window_tokens = transform(
        sequence(lit(0), width - 1),
        lambda offset: struct(
            offset.alias("step"),
            element_at("template", start + offset).alias("kind"),
            element_at("words", start + offset).alias("original"),
        ),
    )
    return (
        with_template(items_df)
        .withColumn("item_tokens", size("words"))
        .where("item_tokens > 0")
        .withColumn("width", least("item_tokens", lit(config.window)))
        .withColumn("item_start", explode(expr("sequence(1, item_tokens - width + 1)")))
        .withColumn("key", _window_key(start, width))
        .withColumn(
            "slots",
            F.filter(window_tokens, lambda token: token.kind.isin(NUMBER, NAME, UNIT)),
        )
        .where(width - size("slots") >= config.min_literals)
        .drop("words", "template")
        .distinct()
    )


def _build_document_windows(documents: DataFrame, widths: list[int]) -> DataFrame:
    """Return all sliding windows of the given widths, each with its join `key` and `words`."""
    start, width = col("start"), col("width")
    return (
        with_template(filter_valid_doc_ids(documents).select("doc_id", "text"))
        .withColumn("start", explode(expr("sequence(1, greatest(size(words), 1))")))
        .withColumn("width", explode(lit(widths)))
        .where(start + width - 1 <= size("words"))
        .select(
            "doc_id",
            "start",
            _window_key(start, width).alias("key"),
            F.slice("words", start, width).alias("words"),
        )
    )


def _find_consistent_alignments(matches_df: DataFrame) -> DataFrame:
    """Return the `covered` positions of each consistent alignment (document, item and offset).

    The size of each group is bounded by the length of its item.
    """

    def count_distinct_sql(field: str, bindings_sql: str) -> str:
        return (
            f"size(array_distinct(transform({bindings_sql}, b -> (b.kind, b.{field}))))"
        )

    slot_bindings = expr(
        "transform(slots, s -> struct(s.kind, s.original, words[s.step] AS value))"
    )
    positions_sql = "transform(starts, s -> sequence(s, s + width - 1))"
    entities_sql = f"filter(bindings, b -> b.kind != '{NUMBER}')"
    return (
        matches_df.groupBy(
            "doc_id", "item_id", "item_tokens", "width", expr("start - item_start")
        )
        .agg(
            collect_set("item_start").alias("starts"),
            array_distinct(flatten(collect_set(slot_bindings))).alias("bindings"),
        )
        .where(f"{count_distinct_sql('original', 'bindings')} = size(bindings)")
        .where(f"{count_distinct_sql('value', entities_sql)} = size({entities_sql})")
        .selectExpr(
            "doc_id",
            "item_id",
            "item_tokens",
            f"array_distinct(flatten({positions_sql})) AS covered",
            "exists(bindings, b -> b.original != b.value) AS reparameterised",
        )
    )
