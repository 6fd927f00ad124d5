"""Tests for chat window token budgets, loss masks and round trips. All turns are synthetic."""

import base64
import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termloom.llm.chat import TokenBudget, digest_windows, format_chats
from termloom.llm.chat_template import ChatTemplate, Vocabulary
from tests.llm.corpus import random_sentences
from tests.support.tables import row_multiset, create_dataframe

TEMPLATE = ChatTemplate()
# One token per byte, so a turn's token count is its role and text bytes plus three control tokens.
BYTE_VOCABULARY = Vocabulary(
    b"\n".join(b"%s %d" % (base64.b64encode(bytes([n])), n) for n in range(256))
)
FRAGMENTS = [
    *TEMPLATE.controls,
    "<",
    "[",
    "\\",
    "/s>",
    "|im_end|>",
    "INST]",
    "\n",
    "\U0001f9b4",
]


def make_turns(spark, rows):
    turns = create_dataframe(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )
    return turns.selectExpr("*", "0 AS section", "0 AS position")


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript, len(loss_text), loss_digest


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_escaping_removes_control_strings_and_round_trips(text):
    escaped = TEMPLATE.escape(text)
    assert not any(control in escaped for control in TEMPLATE.controls)
    assert list(TEMPLATE.parse(TEMPLATE.head(text) + escaped + TEMPLATE.end)) == [
        (text, text)
    ]


def test_token_count_handles_long_words_and_whitespace_runs():
    text = "x" * 1_000_000 + " " * 1_000_000 + random_sentences(1, 2000)
    assert BYTE_VOCABULARY.counter()(text) == len(text)


def test_windows_keep_system_turn_and_mask_repeated_targets(spark):
    turns = [("system", "s"), ("user", "u1."), ("assistant", "a1")]
    turns += [("user", "u2."), ("assistant", "a2")]
    turns += [("user", "x" * 60), ("assistant", "a3")]
    budget = TokenBudget(max_tokens=48, history_turns=2, history_tokens=30)
    rows = [(1, turn_index, *turn) for turn_index, turn in enumerate(turns)]
    windows = (
        format_chats(make_turns(spark, rows), BYTE_VOCABULARY, budget)
        .orderBy("first_turn")
        .collect()
    )
    assert [
        (
            [turns.index(turn) for turn in TEMPLATE.parse(window.text)],
            [window.text[start:end] for start, end in window.loss_spans],
            (window.first_turn, window.n_repeated, window.n_tokens),
        )
        for window in windows
    ] == [
        ([0, 1, 2, 3], ["a1"], (0, 0, 44)),
        ([0, 2, 3, 4], ["a2"], (4, 3, 48)),
        ([0, 5], [], (5, 1, 77)),
        ([0, 6], ["a3"], (6, 1, 24)),
    ]
    assert [window.next_turn for window in windows] == [4, 5, 6, None]


@pytest.mark.parametrize("section_turns", [1024, 3])
def test_conversations_round_trip(spark, section_turns):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "system", None, "tool<|im_sep|>"]
    texts = ["".join(rng.sample(FRAGMENTS, 3)) for _ in range(100)]
    rows = [
        (
            conv_id,
            rng.choice([turn] * 8 + [0, None]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(25)]
        for turn in range(rng.choice([1, 2, 3, 4, 6, 7, 90]))
    ]
    rows += [
        (30, 0, "system", None),
        (31, 0, "assistant", random_sentences(1, 20_000)),
        *rows[:5],
    ]
    rows += [(32, n, "assistant" if n else "system", f"turn {n}") for n in range(20)]
    budget = TokenBudget(max_tokens=150, history_tokens=60, section_turns=section_turns)
    windows = format_chats(make_turns(spark, rows), BYTE_VOCABULARY, budget)
    repartitioned = windows.repartition(3, "first_turn").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    for df in (windows, repartitioned):
        digests = digest_windows(df).drop("formatted_chars", "n_windows")
        assert row_multiset(digests) == row_multiset(list(expected_digests(rows)))

    for window in windows.filter("conv_id <> 31").collect():
        assert window.n_tokens <= budget.max_tokens
        if window.conv_id == 32 and window.first_turn:
            context = [text for _, text in TEMPLATE.parse(window.text)][
                : window.n_repeated
            ]
            repeated_turns = (0, window.first_turn - 2, window.first_turn - 1)
            assert context == [f"turn {n}" for n in repeated_turns]


def test_empty_input(spark):
    assert (
        digest_windows(format_chats(make_turns(spark, []), BYTE_VOCABULARY)).collect()
        == []
    )
