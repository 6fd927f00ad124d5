"""Format conversations as training windows within a token budget.

A window contains whole turns: the conversation's system turn, limited history, and as many new
turns as fit, based on prefix sums of token counts. Each turn is new in exactly one window, and the
loss mask covers assistant text only in that window, so repeated context never duplicates a target.

Long conversations are first split into *sections* with a fixed number of turns, each shuffled with
its own context. A task therefore buffers at most one section, regardless of conversation length.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from termloom.llm.batches import Batches, batch_by_size, iter_rows
from termloom.llm.chat_template import ChatTemplate, Vocabulary
from termloom.llm.staging import checkpoint, checkpoint_and_count
from termloom.operators.joins import anti_join, join
from termloom.operators.ranking import sequence_groups

_MARKERS_PER_TURN = 3
_BATCH_CHARACTERS = 2 << 20
_TURN_ORDER = ["is_unnumbered", "turn", "role", "text"]
_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "next_turn": pa.int64(),
        "n_repeated": pa.int32(),
        "n_tokens": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)
_DIGEST_OR_WINDOW_SCHEMA = pa.schema(
    {"digest": pa.struct(_DIGEST_SCHEMA), "window": pa.struct(_WINDOW_SCHEMA)}
)


@dataclass(frozen=True)
class TokenBudget:
    """Limits on tokens per window, repeated history (turns and tokens), and turns per section."""

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 1024


class _Turn(NamedTuple):
    conv_id: int | None
    section: int
    last_section: int
    is_opening: bool | None
    is_context: bool
    role: str
    text: str


class _Window(NamedTuple):
    conv_id: int | None
    first_turn: int
    next_turn: int | None
    n_repeated: int
    n_tokens: int
    text: str
    loss_spans: list[dict]


def format_chats(
    turns: DataFrame,
    vocabulary: Vocabulary,
    budget: TokenBudget = TokenBudget(),
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training windows.

    A window has ``conv_id``, ``first_turn`` (the zero-based position of its first new turn),
    ``next_turn`` (the next window's ``first_turn``, or null), ``n_repeated`` (the number of context
    turns before its first new turn), ``n_tokens``, ``text`` and ``loss_spans`` (code point ranges
    in ``text``). The first turn is treated as the system turn if its role is ``system``.

    Rows are not deduplicated. Turns are ordered by ``turn`` (nulls last), then by role and text. A
    null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Turns are never truncated: one that does not fit alongside the system turn gets its own window,
    whose ``n_tokens`` then exceeds the budget.
    """
    if not 0 <= budget.history_turns < budget.section_turns:
        raise ValueError("a section must be longer than the history")
    turns = turns.selectExpr(
        "struct(bigint(conv_id) AS id) AS conversation",
        "turn IS NULL AS is_unnumbered",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    format_partition = partial(
        _format_batches, vocabulary=vocabulary, budget=budget, template=template
    )
    return (
        _assign_sections(turns, budget)
        .withColumn("conv_id", F.col("conversation.id"))
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", *_TURN_ORDER)
        .select(*_Turn._fields)
        .mapInArrow(format_partition, from_arrow_schema(_WINDOW_SCHEMA))
    )


def digest_windows(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute checksums of each conversation from its windows to verify formatting was lossless.

    ``turns_sha256`` hashes each turn's role and text, each terminated by a newline. ``loss_chars``
    and ``loss_sha256`` are the length and hash of all unescaped text covered by the loss mask.

    Windows may arrive in any order. A conversation that is complete and ordered in one partition is
    hashed without a shuffle; this holds for all but the longest output of ``format_chats``. Only
    the remaining conversations are shuffled, then hashed incrementally, one window at a time.
    """
    digest_partition = partial(_digest_complete_conversations, template=template)
    first_pass = checkpoint(
        windows.select(*_Window._fields).mapInArrow(
            digest_partition, from_arrow_schema(_DIGEST_OR_WINDOW_SCHEMA)
        )
    )
    shuffled_digests = (
        first_pass.where(first_pass["window"].isNotNull())
        .select("window.*")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(
            partial(_digest_sorted, template=template),
            from_arrow_schema(_DIGEST_SCHEMA),
        )
    )
    return (
        first_pass.where(first_pass["digest"].isNotNull())
        .select("digest.*")
        .union(shuffled_digests)
    )


def choose_spans(
    token_counts: Sequence[int], n_history: int, capacity: int, budget: TokenBudget
) -> Iterator[tuple[int, int, int]]:
    """Split turns into windows of up to ``capacity`` tokens; an oversized turn gets its own window.

    The first ``n_history`` turns are context only. Yields each window's history start index and the
    start and exclusive end indices of its new turns. History is trimmed to fit the first new turn,
    so every window makes progress.
    """
    prefix_sums = list(accumulate(token_counts, initial=0))
    start = n_history
    while start < len(token_counts):
        history_budget = max(
            0, min(budget.history_tokens, capacity - token_counts[start])
        )
        history_start = max(
            start - budget.history_turns,
            bisect_left(prefix_sums, prefix_sums[start] - history_budget),
        )
        end = max(
            start + 1,
            bisect_right(prefix_sums, prefix_sums[history_start] + capacity) - 1,
        )
        yield history_start, start, end
        start = end


def _assign_sections(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Add ``section`` and ``last_section``, and replicate context turns into later sections.

    ``is_opening`` marks the first turn of a multi-section conversation.
    """
    section_size = budget.section_turns
    turn_counts = turns.groupBy("conversation").agg(F.count("*").alias("n_turns"))
    long_conversations, n_long = checkpoint_and_count(
        turn_counts.where(F.col("n_turns") > section_size)
    )
    unsplit_turns = turns.selectExpr(
        "*",
        "0L AS section",
        "0L AS last_section",
        "false AS is_opening",
        "false AS is_context",
    )
    if not n_long:
        return unsplit_turns

    max_section_expr = f"""CASE
        WHEN position = 1 AND role = 'system' THEN last_section
        ELSE (least(position + {budget.history_turns}, n_turns) - 1) div {section_size} END"""
    multi_section_turns = (
        sequence_groups(
            join(turns, long_conversations, "conversation"),
            ["conversation"],
            _TURN_ORDER,
        )
        .withColumn("home", F.expr(f"(position - 1) div {section_size}"))
        .withColumn("last_section", F.expr(f"(n_turns - 1) div {section_size}"))
        .withColumn("section", F.explode(F.expr(f"sequence(home, {max_section_expr})")))
        .withColumns(
            {
                "is_opening": F.expr("position = 1"),
                "is_context": F.expr("section > home"),
            }
        )
    )
    single_section_turns = anti_join(
        unsplit_turns,
        long_conversations.select("conversation"),
        "conversation",
        unique=True,
    )
    return single_section_turns.unionByName(
        multi_section_turns.select(*unsplit_turns.columns)
    )


def _build_section_windows(
    turns: list[_Turn],
    count_tokens: Callable[[str], int],
    budget: TokenBudget,
    template: ChatTemplate,
) -> Iterator[dict]:
    first_turn = turns[0]
    n_system = int(
        first_turn.role == "system"
        and (first_turn.is_opening or first_turn.section == 0)
    )
    n_context = sum(turn.is_context for turn in turns)
    texts = [template.escape(turn.text) for turn in turns]
    token_counts = [
        count_tokens(template.escape(turn.role))
        + count_tokens(text)
        + _MARKERS_PER_TURN
        for turn, text in zip(turns, texts)
    ]
    capacity = budget.max_tokens - sum(token_counts[:n_system])
    spans = list(
        choose_spans(
            token_counts[n_system:], max(0, n_context - n_system), capacity, budget
        )
    )

    n_seen, offset = n_context, first_turn.section * budget.section_turns - n_context
    for history_start, _, end in spans or [(0, 0, 0)]:
        turn_indices = [
            *range(n_system),
            *range(n_system + history_start, n_system + end),
        ]
        text, loss_spans = "", []
        for i in turn_indices:
            text += template.head(turns[i].role)
            if i >= n_seen and turns[i].role == "assistant":
                loss_spans.append((len(text), len(text) + len(texts[i])))
            text += texts[i] + template.end
        is_last = (
            first_turn.section == first_turn.last_section
            and n_system + end == len(turns)
        )
        yield {
            "conv_id": first_turn.conv_id,
            "first_turn": offset + n_seen,
            "next_turn": None if is_last else offset + n_system + end,
            "n_repeated": sum(i < n_seen for i in turn_indices),
            "n_tokens": sum(token_counts[i] for i in turn_indices),
            "text": text,
            "loss_spans": loss_spans,
        }
        n_seen = n_system + end


def _format_batches(
    batches: Batches,
    vocabulary: Vocabulary,
    budget: TokenBudget,
    template: ChatTemplate,
) -> Iterator[pa.RecordBatch]:
    def iter_windows() -> Iterator[dict]:
        count_tokens = None
        for _, section in groupby(
            map(_Turn._make, iter_rows(batches)), key=lambda turn: turn[:2]
        ):
            count_tokens = count_tokens or vocabulary.counter()
            yield from _build_section_windows(
                list(section), count_tokens, budget, template
            )

    for rows in batch_by_size(
        iter_windows(), lambda window: len(window["text"]), _BATCH_CHARACTERS
    ):
        yield pa.RecordBatch.from_pylist(rows, _WINDOW_SCHEMA)


def _group_by_conversation(batches: Batches) -> Iterator[Iterator[_Window]]:
    """Group consecutive windows by ``conv_id``."""
    windows = map(_Window._make, iter_rows(batches))
    return (group for _, group in groupby(windows, key=lambda window: window.conv_id))


def _digest_conversation(windows: Iterable[_Window], template: ChatTemplate) -> dict:
    row = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for window in windows:
        for role, text in list(template.parse(window.text))[window.n_repeated :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            row["n_turns"] += 1
        for span in window.loss_spans:
            target = template.unescape(window.text[span["start"] : span["end"]])
            loss_hash.update(target.encode())
            row["loss_chars"] += len(target)
        row["conv_id"] = window.conv_id
        row["formatted_chars"] += len(window.text)
        row["n_windows"] += 1
    return row | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _digest_complete_conversations(
    batches: Batches, template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    """Emit a ``digest`` per complete, ordered conversation; pass every other ``window`` through."""

    def iter_sized_rows() -> Iterator[tuple[int, dict]]:
        for conversation in _group_by_conversation(batches):
            for chunk in batch_by_size(
                conversation, lambda window: len(window.text), _BATCH_CHARACTERS
            ):
                if [*(w.first_turn for w in chunk), None] == [
                    0,
                    *(w.next_turn for w in chunk),
                ]:
                    digest = _digest_conversation(chunk, template)
                    yield digest["formatted_chars"], {"digest": digest}
                else:
                    yield from ((len(w.text), {"window": w._asdict()}) for w in chunk)

    for sized_rows in batch_by_size(
        iter_sized_rows(), itemgetter(0), _BATCH_CHARACTERS
    ):
        yield pa.RecordBatch.from_pylist(
            [row for _, row in sized_rows], _DIGEST_OR_WINDOW_SCHEMA
        )


def _digest_sorted(
    batches: Batches, template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    digests = (
        _digest_conversation(conversation, template)
        for conversation in _group_by_conversation(batches)
    )
    for rows in batch_by_size(
        digests, itemgetter("formatted_chars"), _BATCH_CHARACTERS
    ):
        yield pa.RecordBatch.from_pylist(rows, _DIGEST_SCHEMA)
