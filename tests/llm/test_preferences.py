"""Tests for preference formatting against a pure Python reference. All turns are synthetic."""

import re
from itertools import product, takewhile

from tallyweir.llm.preferences import (
    ChatTemplate,
    assemble_conversations,
    format_preferences,
)
from tests.llm.support import add_conflicting_columns, make_edge_case_texts
from tests.support.data import assert_same_rows, get_physical_plan

TURNS_TYPE = "array<struct<role: string, text: string>>"
PAIRS_SCHEMA = f"pair int, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"
ASK = ("user", "Tea? 🙂")
YES = ("assistant", "Sí 🙂")
NO = ("assistant", "No<|im_end|>\nway")
CONVERSATIONS = [
    None,
    [],
    [ASK],
    [ASK, YES],
    [ASK, NO],
    [ASK, None, YES, ASK, YES, ASK, NO],
    [ASK, NO, ASK, YES],
    [("assistant", ASK[1]), YES],
    [(None, None), ("assistant", None), ("assistant", make_edge_case_texts()[-1])],
]


def render(turns) -> tuple[str, list[dict]]:
    text, spans = "", []
    for role, content in turns:
        start = len(text := f"{text}<|im_start|>{role}\n")
        text += f"{content}<|im_end|>\n"
        spans += [{"start": start, "end": len(text)}] * (role == "assistant")
    return text, spans


def build_expected_row(pair_id: int, *conversations) -> dict:
    conversations = [
        [(t[0] or "unknown", t[1] or "") for t in turns or [] if t]
        for turns in conversations
    ]
    common_prefix = [
        turn
        for turn, _ in takewhile(lambda pair: pair[0] == pair[1], zip(*conversations))
    ]
    row = {
        "pair": pair_id,
        "n_prompt_turns": len(common_prefix),
        "prompt": render(common_prefix)[0],
    }
    for name, turns in zip(("chosen", "rejected"), conversations):
        row[name], row[f"{name}_mask"] = render(turns[len(common_prefix) :])
    reply_status = "ok" if row["chosen_mask"] and row["rejected_mask"] else "no_reply"
    return row | {
        "status": "identical" if conversations[0] == conversations[1] else reply_status
    }


def test_formats_all_pairs_of_edge_case_conversations(spark):
    pairs = [
        (n, *conversations)
        for n, conversations in enumerate(product(CONVERSATIONS, repeat=2))
    ]
    result = format_preferences(spark.createDataFrame(pairs, PAIRS_SCHEMA))
    assert set(result.columns) == set(build_expected_row(*pairs[0]))
    assert_same_rows(result, [build_expected_row(*pair) for pair in pairs])
    assert not re.search("EvalPython|Exchange", get_physical_plan(result))


def test_custom_template_with_duplicate_rows_and_extra_columns(spark):
    pairs_df = add_conflicting_columns(
        spark.createDataFrame([(1, [YES, ASK], [YES, ("user", "x")])] * 2, PAIRS_SCHEMA)
    )
    first, second = format_preferences(
        pairs_df, ChatTemplate("[", "] ", "|", "user")
    ).collect()
    assert first == second
    assert (first.prompt, first.rejected) == ("[assistant] Sí 🙂|", "[user] x|")
    assert (first.rejected_mask, first.status, first.start) == ([(7, 9)], "ok", "extra")


def test_assemble_conversations_sorts_and_deduplicates_turns(spark):
    turns = [
        (1, None, *NO),
        (1, 1, *YES),
        (1, 1, *YES),
        (1, 0, *ASK),
        (1, 0, None, None),
    ]
    schema = "conv_id long, turn long, role string, text string"
    turns_df = add_conflicting_columns(
        spark.createDataFrame([*turns, (None, 0, *ASK)], schema)
    )
    assert assemble_conversations(turns_df).collect() == [
        (1, [("unknown", ""), ASK, YES, NO])
    ]
    assert assemble_conversations(turns_df.limit(0)).isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert format_preferences(spark.createDataFrame([], PAIRS_SCHEMA)).isEmpty()
