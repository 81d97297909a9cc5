"""Format conversations as training windows that fit a token budget.

Each turn is serialized as ``<turn>role<text>words</turn>``. Window boundaries are chosen from prefix sums of token
counts and always fall between turns. Later windows start with the conversation's system turn and some recent history.
The loss mask excludes these repeated turns, so every assistant message contributes to the loss exactly once.
"""

import base64
import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyweave.llm.batches import Batches, rows_of, batch_rows_by_size
from tallyweave.plans.ranking import with_running_total
from tallyweave.plans.scratch import materialize
from tallyweave.plans.sizes import require_positive
from tallyweave.plans.skew import lookup_join

MARKERS = OPEN, BODY, CLOSE = "<turn>", "<text>", "</turn>"

# Escape markers by inserting a backslash after "<". Already escaped markers get another, so escaping is reversible.
_ESCAPE_PATTERN = re.compile(r"<(?=\\*+(?:/?turn|text)>)")
_UNESCAPE_PATTERN = re.compile(r"<\\(?=\\*+(?:/?turn|text)>)")
_TURN_PATTERN = re.compile(f"{OPEN}(.*?){BODY}(.*?){CLOSE}", re.DOTALL)
# Pre-tokenization pattern that byte-level BPE applies before merging.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is slow on very long runs of whitespace or non-whitespace, so these are tokenized in chunks.
_LONG_RUN_PATTERN = re.compile(r"(?<!\S)\S{4096,}|(?<!\s)\s{4096,}")
_RUN_CHUNK_CHARS = 4096
_MAX_BUFFERED_WINDOWS = 128

_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "total_turns": pa.int64(),
        "first_turn": pa.int64(),
        "n_repeated": pa.int32(),
        "n_tokens": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(_SPAN_TYPE),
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
_WINDOW_OR_DIGEST_SCHEMA = pa.unify_schemas([_WINDOW_SCHEMA, _DIGEST_SCHEMA])


@dataclass(frozen=True)
class WindowBudget:
    """Limits on the length of a window and on the history it repeats.

    A task processes ``segment_turns`` turns of a conversation at a time, and each segment starts a new window.
    """

    max_tokens: int = 2_048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 128

    def __post_init__(self):
        require_positive("max_tokens", self.max_tokens)
        require_positive("segment_turns", self.segment_turns)
        if not 0 <= self.history_turns <= self.segment_turns:
            raise ValueError("history_turns must be from 0 to segment_turns")


def escape(text: str) -> str:
    """Escape any turn markers in ``text``."""
    return _ESCAPE_PATTERN.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Reverse ``escape``, restoring the original text."""
    return _UNESCAPE_PATTERN.sub("<", text)


def parse_turns(window: str) -> list[tuple[str, str]]:
    """Parse a window into one ``(role, text)`` pair per turn."""
    return [
        (unescape(role), unescape(text)) for role, text in _TURN_PATTERN.findall(window)
    ]


def format_conversations(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    vocabulary: str | None = None,
) -> DataFrame:
    """Build training windows from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each window has ``conv_id``, the conversation's ``total_turns``, ``first_turn`` (zero-based index of its first new
    turn), ``n_repeated`` (number of context turns before that one), ``n_tokens``, ``text`` and ``loss_spans`` (code
    point offsets, end-exclusive). The system turn is the conversation's first turn, if it has that role. Turns are
    never split: one that doesn't fit alongside the system turn gets its own window, with ``n_tokens`` over the budget.

    ``vocabulary`` is the path to a BPE ranks file in tiktoken format, by default ``byte_bpe_50k.tiktoken`` in
    ``TOKENIZER_DIR``. The file is only read on the driver. Each marker counts as one token.

    Every row is a turn, including duplicates. Null roles and texts become empty strings. Null turn numbers sort last,
    and ties are broken by role and text. Rows with a null id form one conversation. Other columns are ignored, and
    empty input produces no windows.
    """
    bpe_ranks = Path(
        vocabulary or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ).read_bytes()

    def format_segments(batches: Batches) -> Batches:
        rows = rows_of(batches)
        if (first_row := next(rows, None)) is None:
            return iter(())
        count_tokens = build_token_counter(bpe_ranks)
        segments = groupby(chain([first_row], rows), itemgetter("conv_id", "segment"))
        windows = (
            window
            for _, group in segments
            for window in _build_windows(list(group), count_tokens, budget)
        )
        return batch_rows_by_size(windows, _WINDOW_SCHEMA, "text")

    segments_df = _assign_segments(turns, budget).repartition("conversation", "segment")
    sorted_df = segments_df.sortWithinPartitions(
        "conversation", "segment", "is_new", "turn"
    )
    flattened_df = sorted_df.select(
        "conversation.conv_id", "segment", "is_new", "count", "turn.role", "turn.text"
    )
    return flattened_df.mapInArrow(format_segments, from_arrow_schema(_WINDOW_SCHEMA))


def audit_windows(windows: DataFrame) -> DataFrame:
    """Compute per-conversation digests for verifying that no turn was dropped, modified or trained on twice.

    ``turns_sha256`` hashes role, LF, text and LF for each of the ``n_turns`` turns. ``loss_sha256`` hashes the
    ``loss_chars`` unescaped characters in the loss spans. ``formatted_chars`` is the total length of all ``n_windows``.

    Conversations with contiguous windows are hashed before the shuffle, which covers all but the longest ones from
    ``format_conversations``. The rest are hashed after it: a digest can't be computed in parallel, so one task streams
    through the conversation's windows, keeping only a few in memory. A duplicate window shows up as a digest mismatch
    or as a second row for its conversation.
    """

    def digest_before_shuffle(batches: Batches) -> Batches:
        return batch_rows_by_size(
            _digest_complete_conversations(rows_of(batches)),
            _WINDOW_OR_DIGEST_SCHEMA,
            "text",
        )

    def digest_after_shuffle(batches: Batches) -> Batches:
        return batch_rows_by_size(
            _digest_remaining(rows_of(batches)), _DIGEST_SCHEMA, "turns_sha256"
        )

    partial_df = windows.select(*_WINDOW_SCHEMA.names).mapInArrow(
        digest_before_shuffle, from_arrow_schema(_WINDOW_OR_DIGEST_SCHEMA)
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_df.mapInArrow(digest_after_shuffle, from_arrow_schema(_DIGEST_SCHEMA))


def build_token_counter(bpe_ranks: bytes) -> Callable[[str], int]:
    """Build a token-counting function from the contents of a BPE ranks file."""
    merges = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, bpe_ranks.splitlines())
    }
    encode = tiktoken.Encoding(
        "chat", pat_str=_PRETOKENIZER_PATTERN, mergeable_ranks=merges, special_tokens={}
    ).encode_ordinary

    def count_tokens(text: str) -> int:
        long_runs = (
            _LONG_RUN_PATTERN.finditer(text) if len(text) > _RUN_CHUNK_CHARS else ()
        )
        offsets = [
            0,
            *(
                offset
                for run in long_runs
                for offset in range(
                    run.start() + _RUN_CHUNK_CHARS, run.end(), _RUN_CHUNK_CHARS
                )
            ),
        ]
        return sum(
            len(encode(text[start:end]))
            for start, end in zip(offsets, [*offsets[1:], None], strict=True)
        )

    return count_tokens


def _assign_segments(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign turns to segments, adding the total turn ``count`` for conversations that span multiple segments.

    Turns that a later segment may need as context are copied into it with ``is_new`` set to false.
    """
    string_cols = [
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in ("role", "text")
    ]
    keyed_df = turns.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("conversation"),
        struct(col("turn").isNull().alias("is_unnumbered"), "turn", *string_cols).alias(
            "turn"
        ),
    )
    turn_counts_df = keyed_df.groupBy("conversation").count()
    long_convs_df = materialize(
        turn_counts_df.where(col("count") > budget.segment_turns)
    )
    short_conv_turns_df = lookup_join(
        keyed_df, long_convs_df, ["conversation"], "left_anti"
    )
    single_segment_df = short_conv_turns_df.withColumns(
        {"segment": lit(0), "is_new": lit(True), "count": lit(None).cast("bigint")}
    )
    if long_convs_df.isEmpty():
        return single_segment_df

    long_conv_turns_df = lookup_join(
        keyed_df, long_convs_df, ["conversation"]
    ).withColumn("one", lit(1))
    numbered_df = with_running_total(
        long_conv_turns_df, "conversation", "turn", "one", "place"
    )
    turn_index = col("place") - 1
    last_index = col("count") - 1
    is_system = (turn_index == 0) & (col("turn.role") == "system")
    needed_until = when(is_system, last_index).otherwise(
        least(turn_index + budget.history_turns, last_index)
    )
    primary_segment = floor(turn_index / budget.segment_turns)
    exploded_df = numbered_df.withColumn(
        "segment",
        explode(sequence(primary_segment, floor(needed_until / budget.segment_turns))),
    )
    return single_segment_df.union(
        exploded_df.select(
            "conversation",
            "turn",
            "segment",
            col("segment") == primary_segment,
            "count",
        )
    )


def _build_windows(
    rows: list[dict], count_tokens: Callable[[str], int], budget: WindowBudget
) -> Iterator[dict]:
    """Yield the training windows for one segment."""
    turns = [(escape(row["role"]), escape(row["text"])) for row in rows]
    token_offsets = [
        0,
        *accumulate(
            len(MARKERS) + count_tokens(role) + count_tokens(text)
            for role, text in turns
        ),
    ]
    start = n_context = sum(not row["is_new"] for row in rows)
    has_system = rows[0]["role"] == "system" and _starts_at_first_turn(
        rows[0]["segment"], n_context, budget
    )
    while start < len(turns):
        n_system = int(has_system and start > 0)
        available_tokens = budget.max_tokens - token_offsets[n_system]
        history_budget = min(
            budget.history_tokens,
            available_tokens - (token_offsets[start + 1] - token_offsets[start]),
        )
        history_start = bisect_left(
            token_offsets,
            token_offsets[start] - history_budget,
            max(n_system, start - budget.history_turns),
            start,
        )
        end = max(
            start + 1,
            bisect_right(token_offsets, token_offsets[history_start] + available_tokens)
            - 1,
        )

        text, spans = "", []
        for turn_index in (*range(n_system), *range(history_start, end)):
            role, content = turns[turn_index]
            text += OPEN + role + BODY
            if turn_index >= start and role == "assistant":
                spans.append({"start": len(text), "end": len(text) + len(content)})
            text += content + CLOSE
        yield {
            "conv_id": rows[0]["conv_id"],
            "total_turns": rows[0]["count"] or len(rows),
            "first_turn": rows[0]["segment"] * budget.segment_turns + start - n_context,
            "n_repeated": n_system + start - history_start,
            "n_tokens": token_offsets[n_system]
            + token_offsets[end]
            - token_offsets[history_start],
            "text": text,
            "loss_spans": spans,
        }
        start = end


def _starts_at_first_turn(segment: int, n_context: int, budget: WindowBudget) -> bool:
    """Return whether a segment starts at turn 0, because its history reaches that far or the system turn was added."""
    return (
        n_context == segment * budget.segment_turns or n_context > budget.history_turns
    )


def _digest_complete_conversations(windows: Iterator[dict]) -> Iterator[dict]:
    """Replace consecutive windows that cover a complete conversation with its digest, and pass the rest through."""
    for conv_id, group in groupby(windows, itemgetter("conv_id")):
        buffered = sorted(
            islice(group, _MAX_BUFFERED_WINDOWS), key=itemgetter("first_turn")
        )
        if (
            sum(
                window["text"].count(OPEN) - window["n_repeated"] for window in buffered
            )
            == buffered[0]["total_turns"]
        ):
            buffered = [_digest_conversation(conv_id, buffered) | {"text": ""}]
        yield from chain(buffered, group)


def _digest_remaining(rows: Iterator[dict]) -> Iterator[dict]:
    for (conv_id, is_digested), group in groupby(
        rows, lambda row: (row["conv_id"], row["first_turn"] is None)
    ):
        yield from group if is_digested else [_digest_conversation(conv_id, group)]


def _digest_conversation(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    totals = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        for role, text in parse_turns(window["text"])[window["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in window["loss_spans"]:
            loss_text = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(window["text"])
        totals["n_windows"] += 1
    return totals | {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
