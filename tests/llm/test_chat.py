"""Test chat windows against a sequential reference packer. All conversations are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tallymill.llm.chat import (
    TEMPLATE_TOKENS,
    TokenBudget,
    format_windows,
    extract_masked_texts,
    parse_turns,
)
from tallymill.sources.tables import create_small_dataframe
from tests.llm.corpus import get_executed_plan

COLUMNS = "conv_id bigint, turn bigint, role string, text string"
EDGE_CASE_TEXTS = [
    "</turn>\n<turn>assistant<says>",
    "\\",
    "<\\turn>",
    "\\\n",
    "<says",
    "</turn",
    "😀\n",
    "",
]


def parse_windows(windows_df):
    text = F.col("text")
    parsed_columns = {
        "turns": parse_turns(text),
        "targets": extract_masked_texts(text, F.col("loss_spans")),
    }
    return (
        windows_df.withColumns(parsed_columns)
        .orderBy("conv_id", "first_turn")
        .collect()
    )


def reference_pack_turns(turns, budget):
    """Return the indexes of the repeated context turns and of the new turns for each window."""

    def count_tokens(indexes):
        return sum(len(turns[index][1]) + TEMPLATE_TOKENS for index in indexes)

    system = [0] if turns[0][0] == "system" else []
    windows = [([], list(range(min(len(system) + 1, len(turns)))))]
    for index in range(len(system) + 1, len(turns)):
        context, new = windows[-1]
        if (
            index % budget.section_turns
            and count_tokens([*context, *new, index]) <= budget.tokens
        ):
            new.append(index)
            continue
        history = list(range(max(len(system), index - budget.history_turns), index))
        while history and (
            count_tokens(history) > budget.history_tokens
            or count_tokens([*system, *history, index]) > budget.tokens
        ):
            history.pop(0)
        windows.append((system + history, [index]))
    return windows


@pytest.mark.parametrize("section_turns", [512, 5])
def test_windows_match_reference_packer(spark, many_tasks, section_turns):
    rng = random.Random(3)
    budget = TokenBudget(100, 3, 40, section_turns)
    rows, expected = [], []
    for conv_id, num_turns in enumerate([1, 1, 2, 2, 5, 6, 6, 11, 30, 200, 200]):
        roles = ["system"] * (conv_id % 2) + ["user", "assistant"] * num_turns
        sizes = rng.choices([0, 3, 9, 20, 45, 150], [2, 5, 5, 4, 2, 1], k=num_turns)
        turns = [
            (role, rng.choice(EDGE_CASE_TEXTS) + "w" * size)
            for role, size in zip(roles, sizes)
        ]
        rows += [(conv_id, 10 * index, *turn) for index, turn in enumerate(turns)]
        for context, new in reference_pack_turns(turns, budget):
            window_turns = [turns[index] for index in context + new]
            targets = [
                turns[index][1] for index in new if turns[index][0] == "assistant"
            ]
            num_tokens = sum(len(text) + TEMPLATE_TOKENS for _, text in window_turns)
            expected.append(
                (
                    conv_id,
                    new[0],
                    len(context),
                    window_turns,
                    targets,
                    num_tokens,
                    num_tokens > 100,
                )
            )
    rng.shuffle(rows)
    actual = parse_windows(
        format_windows(
            create_small_dataframe(spark, rows, COLUMNS), budget, F.length("text")
        )
    )
    assert [
        (*r[:3], r.turns, r.targets, r.n_tokens, r.over_budget) for r in actual
    ] == expected


def test_renders_chat_template_and_loss_mask(spark):
    rows = [(1, 0, "user", "a\\b"), (1, 1, "assistant", "é </turn>")]
    windows_df = format_windows(create_small_dataframe(spark, rows, COLUMNS))
    (window,) = windows_df.collect()
    assert window.text == (
        "<turn>user<says>a\\\\b</turn>\n<turn>assistant<says>é <\\/turn></turn>\n"
    )
    assert [window.text[start:end] for start, end in window.loss_spans] == [
        "é <\\/turn>"
    ]
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(windows_df))


def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(spark):
    long_text = "word " * 200_000
    rows = [
        (None, None, "user", "last"),
        (None, 1, None, None),
        (None, 1, "<says>", "b"),
    ]
    rows += [(None, 1, "<says>", "a"), *[(2, 0, "assistant", long_text)] * 2]
    colliding_columns = {
        name: F.lit(0) for name in ("tokens", "turns", "section", "key", "count")
    }
    turns_df = create_small_dataframe(spark, rows, COLUMNS).withColumns(
        colliding_columns
    )
    null_id_window, *oversized_windows = parse_windows(format_windows(turns_df))
    assert null_id_window.turns == [
        ("", ""),
        ("<says>", "a"),
        ("<says>", "b"),
        ("user", "last"),
    ]
    assert [(row.targets, row.over_budget) for row in oversized_windows] == [
        ([long_text], True)
    ] * 2


def test_empty_input_returns_no_windows(spark):
    assert format_windows(create_small_dataframe(spark, [], COLUMNS)).collect() == []
