"""Format conversations for training with a declarative chat template, and validate turn order with a state machine.

Each turn is a row of `conv_id`, `turn`, `role` and `text`. A null role or text is treated as empty, and all rows with a
null `conv_id` form one conversation. Null turn numbers sort last. Ties are broken by the template's role order, then
by an arbitrary but deterministic order. Duplicate rows are treated as separate turns.
"""

import hashlib
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.documents import sanitize_text
from rowferry.llm.storage import storing_result
from rowferry.llm.tasks import Columns, map_partitions
from rowferry.operators.sequences import with_previous_non_null

# Template placeholders and the state machine's initial state.
ROLE, TEXT, START = "{role}", "{text}", None

_PLACEHOLDER = re.compile(f"({re.escape(ROLE)}|{re.escape(TEXT)})")
_UNKNOWN_STATE = 1 << 20


class Segment(NamedTuple):
    """A segment of a turn: literal text with placeholders, and whether it contributes to the training loss."""

    pattern: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Defines how turns are rendered and which role transitions are allowed.

    Roles and text are escaped by doubling backslashes and inserting a backslash after the first character of each
    control token. This prevents content from opening or closing a turn, and can be reversed with `unescape`.
    """

    # Turn segments for each role, and the fallback for unknown roles.
    turns: Mapping[str, Sequence[Segment]]
    other_turn: Sequence[Segment]
    controls: Sequence[str]
    # Allowed next roles for each state, and the accepting states. The state is the most recent role.
    transitions: Mapping[str | None, Collection[str]]
    final_states: Collection[str]

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "a control string needs two or more characters and no backslash"
            )
        referenced_roles = {
            *self.transitions,
            *self.final_states,
            *chain(*self.transitions.values()),
        }
        if unknown_roles := referenced_roles - {START, *self.turns}:
            raise ValueError(f"the template has no turn for {sorted(unknown_roles)}")

    def state(self, role: str | None) -> int:
        return [START, *self.turns].index(role)

    def escaped(self, value: Column) -> Column:
        control_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        return F.regexp_replace(value, "|".join([r"\\", *control_patterns]), r"$0\\")

    def segments(self, role: Column, text: Column) -> Column:
        """Render a turn as an array of (`text`, `loss`) structs. Newlines in the role are also escaped."""
        values = {
            ROLE: F.replace(self.escaped(role), F.lit("\n"), F.lit("\\\n")),
            TEXT: self.escaped(text),
        }

        def render(segment: Segment) -> Column:
            parts = (
                values.get(part, F.lit(part))
                for part in _PLACEHOLDER.split(segment.pattern)
            )
            return F.struct(
                F.concat(*parts).alias("text"), F.lit(segment.loss).alias("loss")
            )

        cases = (
            F.when(role == name, F.array(*map(render, turn)))
            for name, turn in self.turns.items()
        )
        return F.coalesce(*cases, F.array(*map(render, self.other_turn)))

    @cached_property
    def _readers(self) -> list[tuple[str, re.Pattern]]:
        capture_groups = {ROLE: r"(?P<role>(?:\\.|[^\\])*?)", TEXT: "(?P<text>.*)"}

        def compile_turn_regex(turn: Sequence[Segment]) -> re.Pattern:
            parts = _PLACEHOLDER.split("".join(segment.pattern for segment in turn))
            return re.compile(
                "".join(capture_groups.get(part, re.escape(part)) for part in parts),
                re.DOTALL,
            )

        return [
            (role, compile_turn_regex(turn))
            for role, turn in (*self.turns.items(), ("", self.other_turn))
        ]

    def parse_turn(self, formatted: str) -> tuple[str, str]:
        """Parse a formatted turn back into its original role and text."""
        for role, regex in self._readers:
            if match := regex.fullmatch(formatted):
                return (
                    unescape(match["role"]) if "role" in regex.groupindex else role
                ), unescape(match["text"])
        raise ValueError(f"not a turn of this template: {formatted[:80]!r}")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _build_chatml_turn(loss: bool) -> list[Segment]:
    return [
        Segment(f"<|im_start|>{ROLE}\n"),
        Segment(TEXT, loss),
        Segment("<|im_end|>\n"),
    ]


# ChatML template, with loss computed only on assistant text.
CHATML = ChatTemplate(
    turns={
        "system": _build_chatml_turn(False),
        "user": _build_chatml_turn(False),
        "assistant": _build_chatml_turn(True),
    },
    other_turn=_build_chatml_turn(False),
    controls=("<|im_start|>", "<|im_end|>"),
    transitions={
        START: {"system", "user"},
        "system": {"user"},
        "user": {"assistant"},
        "assistant": {"user"},
    },
    final_states={"assistant"},
)


def _with_turn_order(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return the turns with their sort keys: `lacks_number`, `number`, and the `state` each turn transitions to."""
    state = F.nullif(
        F.array_position(F.lit(list(template.turns)), sanitize_text("role")), F.lit(0)
    )
    return turns.select(
        "conv_id",
        F.isnull("turn").alias("lacks_number"),
        F.zeroifnull("turn").cast("bigint").alias("number"),
        F.coalesce(state, F.lit(_UNKNOWN_STATE)).alias("state"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )


@storing_result
def check_turn_order(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Flag each `conv_id` as `valid` if all transitions are allowed, and `complete` if it also ends in a final state.

    Text is not shuffled. Very long conversations are validated in chunks, carrying each chunk's last state forward.
    """
    sort_keys = ["lacks_number", "number", "state"]
    df = (
        _with_turn_order(turns, template)
        .groupBy("conv_id", *sort_keys)
        .count()
        .withColumn("reached", F.col("state"))
    )
    df = with_previous_non_null(df, ["conv_id"], sort_keys, {"reached": "previous"})
    allowed = [
        [template.state(a), template.state(b)]
        for a, targets in template.transitions.items()
        for b in targets
    ]

    def can_follow(previous_state: Column) -> Column:
        return F.array_contains(
            F.lit(allowed).cast("array<array<bigint>>"),
            F.array(previous_state, "state"),
        )

    is_valid = can_follow(F.zeroifnull("previous")) & (
        (F.col("count") == 1) | can_follow(F.col("state"))
    )
    ends_in_final_state = F.max(F.struct(*sort_keys)).state.isin(
        list(map(template.state, template.final_states))
    )
    return df.groupBy("conv_id").agg(
        F.bool_and(is_valid).alias("valid"),
        (F.bool_and(is_valid) & ends_in_final_state).alias("complete"),
    )


def format_turns(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Apply the chat template to every turn. Filtering out invalid conversations is left to the caller.

    Returns one row per turn: `conv_id`, the sort key `place`, `segments` (`text`, `loss`), and the conversation's
    `valid` and `complete` flags. No conversation needs to be collected into a single task.
    """
    rendered_df = _with_turn_order(turns, template).select(
        "conv_id",
        F.struct(
            "lacks_number", "number", "state", F.xxhash64("role", "text").alias("tie")
        ).alias("place"),
        template.segments(F.col("role"), F.col("text")).alias("segments"),
    )
    validation_df = check_turn_order(turns, template).withColumnRenamed(
        "conv_id", "judged_id"
    )
    return rendered_df.join(validation_df, F.expr("conv_id <=> judged_id")).drop(
        "judged_id"
    )


def _read_conversation(
    turns: Iterator[dict], template: ChatTemplate
) -> dict[str, object]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    summary = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for turn in turns:
        segments = turn.pop("segments")
        formatted = "".join(segment["text"] for segment in segments)
        loss_text = unescape(
            "".join(segment["text"] for segment in segments if segment["loss"])
        )
        role, text = template.parse_turn(formatted)
        turns_hash.update(f"{role}\n{text}\n".encode())
        loss_hash.update(loss_text.encode())
        summary |= turn
        summary["n_turns"] += 1
        summary["loss_chars"] += len(loss_text)
        summary["formatted_chars"] += len(formatted)
    return summary | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def parse_and_digest(
    formatted_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Parse the output of `format_turns` and compute checksums for verifying the round trip and the loss mask.

    Returns one row per integer `conv_id`: `n_turns`, `turns_sha256` (over each newline-terminated role and text),
    `loss_chars` and `loss_sha256` (over the unescaped loss segments), `formatted_chars`, `valid` and `complete`.

    SHA-256 cannot be parallelized, so each conversation streams through a single task, one batch at a time.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        conversations = groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter("conv_id"),
        )
        summaries = (_read_conversation(turns, template) for _, turns in conversations)
        while rows := list(islice(summaries, 10_000)):
            yield {name: [row[name] for row in rows] for name in rows[0]}

    schema = """
        conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING,
        formatted_chars BIGINT, valid BOOLEAN, complete BOOLEAN
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "place"
    )
    return map_partitions(
        sorted_df.select("conv_id", "segments", "valid", "complete"),
        digest_partition,
        schema,
    )
