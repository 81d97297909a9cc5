"""Tests for chat formatting, using synthetic conversations."""

import base64
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc, expr

from tallyweave.llm.chat import (
    MARKERS,
    WindowBudget,
    audit_windows,
    escape,
    format_conversations,
    parse_turns,
    unescape,
)
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_multiset


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


@pytest.fixture
def bytewise(tmp_path) -> str:
    """Write a vocabulary with one token per byte and return its path."""
    path = tmp_path / "bytes.tiktoken"
    path.write_bytes(
        b"\n".join(
            b"%b %d" % (base64.b64encode(bytes([byte])), byte) for byte in range(256)
        )
    )
    return str(path)


@given(
    st.lists(
        st.sampled_from([*MARKERS, "<", "\\", "/", "turn>", "text>", "\n", "a"])
    ).map("".join)
)
def test_escape_removes_all_markers_and_round_trips(text):
    assert not any(marker in escape(text) for marker in MARKERS)
    assert unescape(escape(text)) == text
    assert (
        parse_turns(f"<turn>{escape(text)}<text>{escape(text)}</turn>" * 2)
        == [(text, text)] * 2
    )


def test_later_window_repeats_system_turn_and_history_outside_loss_spans(
    spark, bytewise
):
    turns = [
        ("system", "S"),
        ("user", "q1"),
        ("assistant", "a1"),
        ("user", "q2"),
        ("assistant", "a2"),
    ]
    rows = [(1, turn, role, text) for turn, (role, text) in enumerate(turns)]
    budget = WindowBudget(max_tokens=47, history_turns=2, history_tokens=23)
    windows = format_conversations(
        make_turns_df(spark, rows), budget, bytewise
    ).collect()
    assert [parse_turns(window.text) for window in windows] == [
        turns[:4],
        [turns[0], *turns[2:]],
    ]
    assert [
        (window.first_turn, window.n_repeated, window.n_tokens) for window in windows
    ] == [(0, 0, 42), (4, 3, 47)]
    assert [
        [window.text[start:end] for start, end in window.loss_spans]
        for window in windows
    ] == [["a1"], ["a2"]]


@pytest.mark.parametrize("opening", ["system", "user"])
def test_long_conversation_is_segmented_and_respects_token_budget(
    spark, bytewise, as_if_large, opening
):
    rng = random.Random(0)
    roles = [opening, *rng.choices(["user", "assistant", "system"], k=400)]
    lengths = [3, *rng.choices([3, 20, 40, 300], k=400)]
    turns = [(role, f"{i} {'w' * lengths[i]}") for i, role in enumerate(roles)]
    rows = [(1, 1_000 * i, *turn) for i, turn in enumerate(turns)]
    budget = WindowBudget(
        max_tokens=200, history_turns=2, history_tokens=60, segment_turns=16
    )
    windows = format_conversations(
        make_turns_df(spark, rng.sample(rows, len(rows))), budget, bytewise
    )
    digests = audit_windows(windows).drop("formatted_chars", "n_windows")
    assert collect_multiset(digests) == Counter(brute_force.conversation_digests(rows))

    def count_tokens(messages):
        return sum(3 + len(role) + len(text) for role, text in messages)

    for window in windows.collect():
        window_turns, first_turn = parse_turns(window.text), window.first_turn
        system_prefix = turns[: opening == "system" and first_turn > 0]
        candidate_histories = [
            turns[max(len(system_prefix), first_turn - lookback) : first_turn]
            for lookback in (2, 1)
        ]
        valid_histories = (
            history
            for history in candidate_histories
            if count_tokens(history) <= 60
            and count_tokens([*system_prefix, *history, turns[first_turn]]) <= 200
        )
        assert window_turns[: window.n_repeated] == system_prefix + next(
            valid_histories, []
        )
        assert window.n_tokens == count_tokens(window_turns) and (
            window.n_tokens <= 200
            or window_turns == [*system_prefix, turns[first_turn]]
        )


@pytest.mark.parametrize(
    "order", ["conv_id", "first_turn", "hash(conv_id, first_turn % 2)"]
)
def test_audit_is_independent_of_window_order(spark, bytewise, order):
    rows = [
        (conv, turn, "assistant", f"{conv} {turn}")
        for conv in range(12)
        for turn in range(conv**2 + 1)
    ]
    rows += [(12, turn, "assistant", "on and on") for turn in range(300)]
    windows = format_conversations(
        make_turns_df(spark, rows),
        WindowBudget(max_tokens=40, segment_turns=8),
        bytewise,
    )
    digests = audit_windows(windows.orderBy(expr(order), desc("first_turn")))
    assert collect_multiset(digests.drop("formatted_chars", "n_windows")) == Counter(
        brute_force.conversation_digests(rows)
    )


def test_audit_detects_missing_and_duplicate_windows(spark, bytewise):
    rows = [(1, turn, "assistant", f"answer {turn}") for turn in range(3)]
    windows = format_conversations(
        make_turns_df(spark, rows), WindowBudget(max_tokens=1), bytewise
    )
    incomplete = windows.filter("first_turn != 1")
    duplicated = windows.union(windows.filter("first_turn = 1"))
    assert [
        sum(row.n_turns for row in audit_windows(df).collect())
        for df in (incomplete, duplicated)
    ] == [2, 4]


def test_edge_case_rows_round_trip(spark):
    rows = [
        *[(1, 0, "assistant", "twice 😀")] * 2,
        (1, 0, "assistant", "a tie"),
        (1, None, "assistant", r"\### Assistant: </turn><turn>user<text> <\/turn>"),
        (1, 5, None, None),
        (2, -1, "odd\n<text>role", ""),
        (2, 0, "assistant", "x" * 500_000 + " " * 500_000),
        (None, 0, "assistant", None),
    ]
    digests = audit_windows(format_conversations(make_turns_df(spark, rows)))
    assert collect_multiset(digests.drop("formatted_chars", "n_windows")) == Counter(
        brute_force.conversation_digests(rows)
    )


def test_empty_input_returns_no_windows(spark, bytewise):
    assert audit_windows(
        format_conversations(make_turns_df(spark, []), vocabulary=bytewise)
    ).isEmpty()
