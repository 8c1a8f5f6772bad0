"""Format preference pairs as a prompt and two loss-masked completions, using only Spark SQL.

A conversation is an array of turns, each a struct of `role` and `text`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

_EMPTY_SPANS_SQL = "cast(array() AS array<struct<start: long, end: long>>)"
_PREFERENCE_COLUMNS = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """The turn delimiters (ChatML by default) and the role whose turns contribute to the loss."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render the turns as a single string."""
        rendered_turns = transform(
            turns, lambda turn: concat(self._head(turn), self._body(turn))
        )
        return array_join(rendered_turns, "")

    def trained_spans(self, turns: Column) -> Column:
        """Return the spans of the trained role's texts, including end markers, in the rendered string."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc.end + length(self._head(turn))
            end = start + length(self._body(turn))
            appended = array_append(
                acc.spans, struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn.role == self.trained_role, appended).otherwise(acc.spans)
            return struct(end.alias("end"), spans.alias("spans"))

        initial = struct(
            lit(0).cast("long").alias("end"), expr(_EMPTY_SPANS_SQL).alias("spans")
        )
        return aggregate(turns, initial, accumulate_spans, lambda acc: acc.spans)

    def _head(self, turn: Column) -> Column:
        return concat(lit(self.turn_start), turn.role, lit(self.role_end))

    def _body(self, turn: Column) -> Column:
        return concat(turn.text, lit(self.turn_end))


def assemble_conversations(turns: DataFrame) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into a `turns` array per `conv_id`.

    Turns are sorted by turn number (nulls last), then by role and text. Duplicate rows and rows
    with a null `conv_id` are dropped. Each conversation is one training example, so it must fit in
    a single row.
    """
    sortable_turn = struct(
        col("turn").isNull().alias("unnumbered"), "turn", "role", "text"
    )
    sorted_turns = _fill_turn_defaults(sort_array(collect_set(sortable_turn)))
    return (
        turns.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
    )


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the `chosen` and `rejected` conversations as a shared prompt and two completions.

    The longest common prefix of turns, of length `n_prompt_turns`, becomes `prompt`. `chosen` and
    `rejected` become the text of the remaining turns. `chosen_mask` and `rejected_mask` list the
    spans of each completion that contribute to the loss, as [`start`, `end`) in code points. Spans
    are computed from lengths, so a template marker inside a text cannot shift them. `status` is
    `ok`, `identical`, or `no_reply` if a completion has no turn from the trained role.

    Returns one row per input row, without a shuffle. Null conversations are treated as empty, null
    turns are skipped, null roles become `unknown` and null texts become empty strings. Other
    columns pass through unless an output column of the same name overwrites them.
    """
    chosen = col("chosen")
    rejected = col("rejected")
    n_prompt_turns = col("n_prompt_turns")
    turn_matches = zip_with(
        chosen, rejected, lambda left, right: left.eqNullSafe(right)
    )
    status = (
        when((chosen == "") & (rejected == ""), "identical")
        .when(least(size("chosen_mask"), size("rejected_mask")) == 0, "no_reply")
        .otherwise("ok")
    )
    return (
        pairs.withColumns(
            {side: _fill_turn_defaults(col(side)) for side in _PREFERENCE_COLUMNS}
        )
        .withColumn(
            "n_prompt_turns",
            (array_position(array_append(turn_matches, False), False) - 1).cast("int"),
        )
        .withColumn("prompt", template.render(F.slice(chosen, 1, n_prompt_turns)))
        .withColumns(
            {
                side: F.slice(side, n_prompt_turns + 1, size(side))
                for side in _PREFERENCE_COLUMNS
            }
        )
        .withColumns(
            {
                f"{side}_mask": template.trained_spans(col(side))
                for side in _PREFERENCE_COLUMNS
            }
        )
        .withColumns({side: template.render(col(side)) for side in _PREFERENCE_COLUMNS})
        .withColumn("status", status)
    )


def _fill_turn_defaults(turns: Column) -> Column:
    def fill_nulls(turn: Column) -> Column:
        role = coalesce(turn.role, lit("unknown"))
        return struct(role.alias("role"), coalesce(turn.text, lit("")).alias("text"))

    return coalesce(transform(array_compact(turns), fill_nulls), array())
