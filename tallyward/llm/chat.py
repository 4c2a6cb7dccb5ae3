"""Formatting of conversations as training examples that fit a token budget.

Long conversations are split into windows at turn boundaries. Each window repeats the system turn and recent history as
context. The loss mask includes only the assistant messages that are new in a window, so each is trained on once.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote_plus

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    explode,
    expr,
    first,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    url_encode,
    when,
)

from tallyward.llm.batches import make_batch_udf
from tallyward.llm.corpus import text_or_empty
from tallyward.llm.tokenizing import encoder_for, broadcast_tokenizer
from tallyward.operators.ordered import add_window_columns
from tallyward.operators.skew import ensure_skew_profile

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
SYSTEM, ASSISTANT = "system", "assistant"
# One special token for each of the two markers, plus the newline after the end marker.
_MARKER_TOKENS = 3
_TURN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_ESCAPED_OPENER = re.compile(r"<\\(\\*)\|")
_WINDOWS_SCHEMA = (
    "array<struct<first_turn long, new_turns int, repeated_turns int, n_tokens long, over_budget boolean,"
    " text string, loss_spans array<struct<start long, end long>>>>"
)


@dataclass(frozen=True)
class ChatBudget:
    """Window limits: `max_tokens` in total, with repeated history capped at `history_tokens` and `history_turns`.

    A window also ends at each section boundary, every `windows_per_section * max_tokens` tokens. A task only needs
    one section in memory, so a conversation of any length can be distributed across tasks.
    """

    max_tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 2
    windows_per_section: int = 64

    def __post_init__(self):
        if (
            not 0 <= self.history_tokens < self.max_tokens
            or self.history_turns < 0
            or self.windows_per_section < 1
        ):
            raise ValueError(f"{self} leaves no room for new turns")


class Turn(NamedTuple):
    role: str
    text: str


def escape(text: Column) -> Column:
    """Escape special tokens in the text by inserting an extra backslash into every `<|`, `<\\|` and so on."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: str) -> str:
    return _ESCAPED_OPENER.sub(r"<\1|", text)


def parse_turns(formatted: str) -> list[Turn]:
    """Parse a window's formatted text back into its original turns."""
    return [
        Turn(unquote_plus(role), unescape(text))
        for role, text in _TURN.findall(formatted)
    ]


def format_conversations(
    turns: DataFrame, budget: ChatBudget = ChatBudget(), tokenizer: str | None = None
) -> DataFrame:
    """Split conversations, given as (conv_id, turn, role, text) rows, into formatted training windows.

    Each window has a `conv_id`, `text`, `n_tokens`, and `loss_spans` as code point offsets into the text. The text
    holds `repeated_turns` context turns followed by `new_turns` new ones. `first_turn` is the zero-based index of the
    first new turn in the conversation. A system turn is retained if it opens the conversation and leaves room for the
    next new turn. A turn that exceeds the budget is never truncated: it gets its own window, flagged `over_budget`.

    Every row is a turn, including duplicates. Turns are ordered by `turn` (nulls last), then by role and text. Null
    roles and texts are treated as empty strings, and rows with a null conv_id form one conversation. Empty input
    produces no windows, and other columns are ignored.
    """
    spark = turns.sparkSession
    normalized = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    skew_profile = ensure_skew_profile(normalized, ["conv_id"])
    body = concat(url_encode("role"), lit("\n"), escape(col("text")))
    with_counts = normalized.withColumns(
        {"tokens": _token_count(spark, body, tokenizer), "unnumbered": isnull("turn")}
    )
    turn_struct = struct("role", body.alias("body"), "tokens")
    numbered_turns = add_window_columns(
        # The last sort column is only a tiebreaker for otherwise identical rows.
        with_counts.withColumn("copy", monotonically_increasing_id()),
        skew_profile,
        ["unnumbered", "turn", "role", "text", "copy"],
        running={"count": lit(1), "through": col("tokens")},
        firsts={
            "system": when(
                (col("role") == SYSTEM) & (col("tokens") < budget.max_tokens),
                turn_struct,
            )
        },
    )

    def cut_windows(
        sections: list[list[dict]], system_turns: list[dict | None]
    ) -> list[list[dict]]:
        return [
            list(_split_into_windows(section, system_turn, budget))
            for section, system_turn in zip(sections, system_turns, strict=True)
        ]

    windows = make_batch_udf(spark, cut_windows, _WINDOWS_SCHEMA)("turns", "system")
    return _group_into_sections(numbered_turns, turn_struct, budget).select(
        "conv_id", inline(windows)
    )


def _token_count(spark: SparkSession, body: Column, tokenizer: str | None) -> Column:
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer)

    def count_tokens(bodies: list[str]) -> np.ndarray:
        _, offsets = encoder_for(tokenizer_broadcast.value).encode(
            pa.array(bodies, pa.large_string())
        )
        return np.diff(offsets) + _MARKER_TOKENS

    return make_batch_udf(spark, count_tokens, "long")(body)


def _group_into_sections(
    numbered_turns: DataFrame, turn_struct: Column, budget: ChatBudget
) -> DataFrame:
    """Group turns by the section they start in, prepending turns from the previous section that may serve as history."""
    section_tokens = budget.max_tokens * budget.windows_per_section
    first_section = expr(f"(through - tokens) DIV {section_tokens}")
    last_section = expr(
        f"(through - tokens + {budget.history_tokens}) DIV {section_tokens}"
    )
    exploded = numbered_turns.withColumn(
        "section", explode(sequence(first_section, last_section))
    )
    turn_index = col("count") - 1
    is_new = col("section") == first_section
    entry = struct(
        turn_index.alias("number"), is_new.alias("is_new"), turn_struct.alias("turn")
    )
    return exploded.groupBy("conv_id", "section").agg(
        sort_array(collect_list(entry)).alias("turns"), first("system").alias("system")
    )


def _split_into_windows(
    section: Sequence[Mapping], system_turn: Mapping | None, budget: ChatBudget
) -> Iterator[dict]:
    """Split a section into windows of whole turns, using binary search on the prefix sums of their token counts."""
    turns = [entry["turn"] for entry in section]
    prefix_sums = [0, *accumulate(turn["tokens"] for turn in turns)]
    # If this section contains the system turn, exclude it from the history so it is not included twice.
    min_history_start = 1 if system_turn and section[0]["number"] == 0 else 0
    start = sum(not entry["is_new"] for entry in section)
    while start < len(turns):
        turn_tokens = turns[start]["tokens"]
        system_prefix = (
            [system_turn]
            if system_turn
            and start >= min_history_start
            and system_turn["tokens"] + turn_tokens <= budget.max_tokens
            else []
        )
        available_tokens = budget.max_tokens - sum(
            turn["tokens"] for turn in system_prefix
        )
        first_in_budget = bisect_left(
            prefix_sums,
            prefix_sums[start]
            - min(budget.history_tokens, available_tokens - turn_tokens),
        )
        history_start = min(
            start, max(first_in_budget, start - budget.history_turns, min_history_start)
        )
        stop = max(
            start + 1,
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
        )
        yield _build_window(
            [*system_prefix, *turns[history_start:start]],
            turns[start:stop],
            section[start]["number"],
            budget,
        )
        start = stop


def _build_window(
    context_turns: Sequence[Mapping],
    new_turns: Sequence[Mapping],
    first_turn: int,
    budget: ChatBudget,
) -> dict:
    turns = [*context_turns, *new_turns]
    formatted_turns = [f"{TURN_START}{turn['body']}{TURN_END}" for turn in turns]
    offsets = [0, *accumulate(map(len, formatted_turns))]
    token_count = sum(turn["tokens"] for turn in turns)
    return {
        "first_turn": first_turn,
        "new_turns": len(new_turns),
        "repeated_turns": len(context_turns),
        "n_tokens": token_count,
        "over_budget": token_count > budget.max_tokens,
        "text": "".join(formatted_turns),
        "loss_spans": [
            (
                offsets[position] + len(f"{TURN_START}{ASSISTANT}\n"),
                offsets[position + 1] - len(TURN_END),
            )
            for position, turn in enumerate(new_turns, len(context_turns))
            if turn["role"] == ASSISTANT
        ],
    }
