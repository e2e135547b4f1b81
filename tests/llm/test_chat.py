"""Tests for chat windows: token budget, history overlap, loss mask and round trip. All turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hazeline.llm import tables
from hazeline.llm.chat import format_windows, parse_windows
from hazeline.session import create_small_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support import require_sample_dir

CONTROL_STRINGS = ["</s>", "<s>", "[INST]", "[/INST]", "[REPLY]", "[/ROLE]", "[SYS]"]
CONTROL_STRINGS += ["<\\/s>", "[\\\\INST]", *"<[\\\n😀a "]


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "conv_id long, turn long, role string, text string"
        ).repartition(3)
    )


def parsed(windows) -> dict:
    """Parse windows back into the turns and loss targets of each conversation."""
    conversations = defaultdict(lambda: ([], []))
    for window in parse_windows(windows).orderBy("first_turn").collect():
        turns, targets = conversations[window.conv_id]
        assert window.first_turn == len(turns)
        turns += map(tuple, window.turns)
        targets += window.targets
    return conversations


def test_windows_match_hand_computed_example(spark):
    turns = [
        ("system", "S"),
        *zip(["user", "assistant"] * 3, ["q1", "a1", "q2", "a2", "q3", "a3"]),
    ]
    windows = format_windows(
        create_turns_df(spark, [(1, n, *turn) for n, turn in enumerate(turns)]),
        budget=16,
        history=3,
    )
    first, second = windows.orderBy("first_turn").collect()
    assert (
        first.text
        == "<s>[SYS]S[/SYS][INST]q1[/INST][REPLY]a1</s>[INST]q2[/INST][REPLY]a2</s>"
    )
    assert second.text == "<s>[SYS]S[/SYS][REPLY]a2</s>[INST]q3[/INST][REPLY]a3</s>"
    assert [
        (row.first_turn, row.n_repeated, row.n_tokens) for row in (first, second)
    ] == [(0, 0, 16), (5, 2, 13)]
    assert [second.text[start:end] for start, end in second.loss_spans] == ["a3</s>"]


@pytest.mark.parametrize(
    ("budget", "history"), [(2048, 512), (60, 20), (30, 0), (25, 100), (1, 5)]
)
def test_turns_round_trip_and_only_single_turn_windows_exceed_budget(
    spark, budget, history
):
    rng = random.Random(budget)
    rows = []
    expected = {}
    for conv_id, num_turns in enumerate([1, 2, 3, 5, 8, 13, 40, 40, 2500]):
        roles = rng.choices(
            ["user", "assistant", "system", "tool [/ROLE]"], [5, 5, 1, 1], k=num_turns
        )
        roles[0] = "system" if conv_id % 2 == 0 else roles[0]
        turns = [
            (role, "".join(rng.choices(CONTROL_STRINGS, k=rng.choice([0, 1, 3, 12]))))
            for role in roles
        ]
        rows += [
            (conv_id, (index - 3) * (1 + 500 * (conv_id == 6)), *turn)
            for index, turn in enumerate(turns)
        ]
        expected[conv_id] = (
            turns,
            [text for role, text in turns if role == "assistant"],
        )
    windows = format_windows(
        create_turns_df(spark, rows), budget, history, F.length("text"), learn_end=False
    ).cache()
    assert parsed(windows) == expected

    windows_with_history = windows.withColumns(
        {"repeats": F.col("n_repeated"), "n_repeated": F.lit(0)}
    )
    for window in parse_windows(windows_with_history).collect():
        turns, window_turns = expected[window.conv_id][0], list(
            map(tuple, window.turns)
        )
        system_turns = turns[:1] if turns[0][0] == "system" else []
        history_turns = window_turns[len(system_turns) : window.repeats]
        assert window.total_turns == len(turns)
        assert window_turns[: len(system_turns)] == system_turns
        assert (
            history_turns
            == turns[window.first_turn - len(history_turns) : window.first_turn]
        )
        assert sum(len(text) + 2 for _, text in history_turns) <= history
        assert window.n_tokens == 1 + sum(len(text) + 2 for _, text in window_turns)
        assert window.over_budget == (window.n_tokens > budget)
        assert not window.over_budget or len(window_turns) <= len(system_turns) + 1
    windows.unpersist()


def test_short_conversations_are_shuffled_once(splitting):
    windows = format_windows(
        tables.load_conversations(splitting, require_sample_dir("sf0.001"))
    )
    assert windows.collect()
    plan = (
        windows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("Exchange") == 1


def test_long_conversations_round_trip_with_aqe(splitting):
    turns = [
        ("system", "S"),
        *((("user", "assistant")[n % 2], f"turn {n}") for n in range(3000)),
    ]
    rows = [
        (conv_id, n, *turn)
        for conv_id, num_turns in ((1, 3), (2, 3001))
        for n, turn in enumerate(turns[:num_turns])
    ]
    actual = parsed(format_windows(create_turns_df(splitting, rows), budget=100))
    assert (actual[1][0], actual[2][0]) == (turns[:3], turns)


def test_only_control_strings_are_escaped(spark):
    [window] = format_windows(
        create_turns_df(spark, [(1, 0, "user", "a[0] < b\\n </s>[INST]")])
    ).collect()
    assert window.text == "<s>[INST]a[0] < b\\n <\\/s>[\\INST][/INST]"


def test_handles_nulls_ties_duplicates_and_very_long_turns(spark):
    long_text = "word " * 100_000
    rows = [
        *(
            (1, 0, "user", None),
            (1, 1, "assistant", "b"),
            (1, 1, "assistant", "b"),
            (1, 1, "assistant", "a"),
        ),
        *(
            (1, None, "user", "last"),
            (None, 0, None, "x"),
            (None, 1, "assistant", long_text),
            (2, None, None, None),
        ),
    ]
    assert parsed(format_windows(create_turns_df(spark, rows), learn_end=False)) == {
        1: (
            [
                ("user", ""),
                ("assistant", "a"),
                ("assistant", "b"),
                ("assistant", "b"),
                ("user", "last"),
            ],
            list("abb"),
        ),
        None: ([("", "x"), ("assistant", long_text)], [long_text]),
        2: ([("", "")], []),
    }
    assert parsed(format_windows(create_turns_df(spark, []))) == {}
