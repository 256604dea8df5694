"""Format conversations as training text, with role order validation and per-segment loss masks.

A chat template defines the markers, the roles to train on, and a finite-state machine whose state is
the previous turn's role. Each turn is validated against the allowed transitions and rendered as a
header, a body and an end marker. Everything is implemented with native column expressions.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankloom.llm.rows import sanitize_text
from bankloom.operators.ordering import running_total
from bankloom.operators.skew import skew_splittable_join
from bankloom.storage.scratch import materialize


def _default_role_transitions() -> dict[str, tuple[str, ...]]:
    return {
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format, the roles to train on, and the allowed role order.

    A turn is rendered as `turn_start`, the role, `role_end`, the text and `turn_end`. Within roles
    and texts, the escape character and the markers are encoded as the escape character followed by
    a digit. This prevents a text from injecting a turn and keeps the formatting reversible.

    Attributes:
        first_roles, transitions, last_roles: The state machine: the roles that may start a
            conversation, the roles that may follow each role, and the roles that may end it.
        loss_roles: The roles whose texts contribute to the loss.
        loss_on_turn_end: Whether their end markers also contribute, so a model learns when to stop.
    """

    turn_start: str = "### "
    role_end: str = ": "
    turn_end: str = "</turn>\n"
    escape_character: str = "\\"
    first_roles: Sequence[str] = ("system", "user")
    transitions: Mapping[str, Sequence[str]] = field(
        default_factory=_default_role_transitions
    )
    last_roles: Sequence[str] = ("assistant",)
    loss_roles: Sequence[str] = ("assistant",)
    loss_on_turn_end: bool = False

    def __post_init__(self) -> None:
        escape, *markers = self._control_strings(in_role=True)
        if len(escape) != 1 or escape.isdigit():
            raise ValueError("the escape character must be one character, and no digit")
        if any(
            not marker or marker[0].isdigit() or escape in marker for marker in markers
        ):
            raise ValueError(
                "a marker may not be empty, start with a digit or hold the escape"
            )
        for end in (self.role_end, self.turn_end):
            if any(end.endswith(end[:length]) for length in range(1, len(end))):
                raise ValueError(
                    f"{end!r} ends as it begins, so it could not be found again"
                )

    def escape(self, text: Column, in_role: bool = False) -> Column:
        """Replace the control strings in a text or role with their escape sequences."""
        for code, control in enumerate(self._control_strings(in_role)):
            text = F.replace(
                text, F.lit(control), F.lit(f"{self.escape_character}{code}")
            )
        return text

    def unescape(self, text: Column, in_role: bool = False) -> Column:
        """Restore the control strings replaced by `escape`."""
        for code, control in reversed(list(enumerate(self._control_strings(in_role)))):
            text = F.replace(
                text, F.lit(f"{self.escape_character}{code}"), F.lit(control)
            )
        return text

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the transition from `state` to `role` is valid. The initial state is null."""
        allowed = F.when(state.isNull(), role.isin(list(self.first_roles)))
        for prev_role, next_roles in self.transitions.items():
            allowed = allowed.when(state == prev_role, role.isin(list(next_roles)))
        return allowed.otherwise(False)

    def segments(self, role: Column, text: Column) -> Column:
        """Render a turn's header, body and end marker as an array of `text` and `loss` structs."""
        is_loss_role = role.isin(list(self.loss_roles))
        escaped_role = self.escape(role, in_role=True)
        segments = [
            (
                F.concat(F.lit(self.turn_start), escaped_role, F.lit(self.role_end)),
                F.lit(False),
            ),
            (self.escape(text), is_loss_role),
            (F.lit(self.turn_end), is_loss_role & F.lit(self.loss_on_turn_end)),
        ]
        return F.array(
            *[
                F.struct(content.alias("text"), loss.alias("loss"))
                for content, loss in segments
            ]
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of `role` and `text` structs."""

        def parse_turn(turn: Column) -> Column:
            body = turn.substr(F.lit(len(self.turn_start) + 1), F.length(turn))
            role_and_text = F.split(body, re.escape(self.role_end), 2)
            role = self.unescape(role_and_text[0], in_role=True)
            text = self.unescape(role_and_text[1])
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def _control_strings(self, in_role: bool) -> list[str]:
        markers = [self.turn_start.strip(), self.turn_end.strip()]
        return [self.escape_character, *markers, *([self.role_end] if in_role else [])]


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n", loss_on_turn_end=True)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Apply a chat template to rows of `conv_id`, `turn`, `role` and `text`, ignoring other columns.

    Returns one row per `conv_id` and `part`, each with at most `turns_per_part` turns. A typical
    conversation fits in one part (`is_whole`). Longer ones are split across tasks, and each part
    resumes from the previous part's exit state. Each row contains the `segments`, their concatenated
    `text`, `n_turns`, `n_out_of_order` (the number of invalid role transitions) and `is_complete`
    (the conversation ends in this part, in an accepting state). Invalid conversations are still
    formatted, so the caller can decide whether to filter them out.

    Turns are ordered by `turn`, nulls last, with ties broken by role and text. Duplicate rows are
    kept as separate turns. A null role or text is treated as an empty string, and rows with a null
    `conv_id` form a single conversation. Texts are never truncated, and an empty input returns an
    empty DataFrame.
    """
    keyed_turns = _split_into_parts(turns, turns_per_part)

    # This window only processes one role per part, not the turn texts.
    part_window = Window.partitionBy("key.conv_id").orderBy("key.part")
    boundary_states = keyed_turns.groupBy("key").agg(
        F.max("order")["role"].alias("exit_state")
    )
    boundary_states = boundary_states.select(
        "*",
        F.lag("exit_state").over(part_window).alias("entry_state"),
        F.lead("exit_state").over(part_window).isNull().alias("is_last"),
    )

    def advance_state(acc: Column, turn: Column) -> Column:
        is_invalid = ~template.allows(acc.state, turn.order.role)
        return _make_state_struct(
            turn.order.role, acc.faults + is_invalid.cast("bigint")
        )

    def render_turn(turn: Column) -> Column:
        return template.segments(turn.order.role, turn.text)

    sorted_turns = F.sort_array(F.collect_list(F.struct("order", "text")))
    parts = (
        keyed_turns.groupBy("key")
        .agg(sorted_turns.alias("turns"))
        .join(boundary_states, "key")
    )
    validation = F.aggregate(
        "turns",
        _make_state_struct(F.col("entry_state"), F.lit(0).cast("bigint")),
        advance_state,
    )
    is_accepting_state = F.col("exit_state").isin(list(template.last_roles))
    return parts.withColumn(
        "segments", F.flatten(F.transform("turns", render_turn))
    ).select(
        "key.conv_id",
        "key.part",
        (F.isnull("entry_state") & F.col("is_last")).alias("is_whole"),
        F.size("turns").cast("bigint").alias("n_turns"),
        validation.faults.alias("n_out_of_order"),
        (F.col("is_last") & is_accepting_state).alias("is_complete"),
        "segments",
        _concat_segments(F.col("segments")).alias("text"),
    )


def assemble_conversations(parts: DataFrame) -> DataFrame:
    """Combine the parts from `format_conversations` into one row per conversation.

    Each conversation must fit in a single row. Single-part conversations are not shuffled again.
    """
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "segments")))
    assembled = (
        parts.filter(~F.col("is_whole"))
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.sum("n_out_of_order").alias("n_out_of_order"),
            F.bool_or("is_complete").alias("is_complete"),
            F.flatten(sorted_parts["segments"]).alias("segments"),
        )
        .withColumn("text", _concat_segments(F.col("segments")))
    )
    return parts.filter("is_whole").select(assembled.columns).unionByName(assembled)


def digest_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse assembled conversations and compute digests for validation against the source data.

    `turns_sha256` hashes the role and text of each turn parsed from the formatted text, each
    followed by a newline. `loss_sha256` and `loss_chars` are the hash and length of the unescaped
    text that contributes to the loss.
    """
    return _compute_digests(_parse_formatted(conversations, template))


def digest_parts(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute the result of `digest_conversations` directly from `format_conversations` output.

    Each part is parsed and counted before the shuffle. Only the two strings to hash are collected
    per conversation. They must fit in a single row, because partial SHA-256 hashes cannot be merged.
    """

    def concat_in_part_order(col_name: str) -> Column:
        sorted_parts = F.sort_array(
            F.collect_list(F.struct("part", F.col(col_name).alias("text")))
        )
        return _concat_segments(sorted_parts).alias(col_name)

    assembled = (
        _parse_formatted(parts.filter(~F.col("is_whole")), template)
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.sum("loss_chars").alias("loss_chars"),
            F.sum("formatted_chars").alias("formatted_chars"),
            F.sum("n_out_of_order").alias("n_out_of_order"),
            F.bool_or("is_complete").alias("is_complete"),
            concat_in_part_order("listing"),
            concat_in_part_order("trained"),
        )
    )
    single_part_df = _parse_formatted(parts.filter("is_whole"), template)
    return _compute_digests(
        single_part_df.select(assembled.columns).unionByName(assembled)
    )


def _parse_formatted(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    loss_text = _concat_segments(F.filter("segments", lambda segment: segment.loss))
    parsed_df = formatted_df.withColumns(
        {
            "turns": template.read_turns(F.col("text")),
            "trained": template.unescape(loss_text),
        }
    )
    newline = F.lit("\n")
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    return parsed_df.withColumns(
        {
            "listing": F.array_join(serialized_turns, ""),
            "n_turns": F.size("turns").cast("bigint"),
            "loss_chars": F.length("trained").cast("bigint"),
            "formatted_chars": F.length("text").cast("bigint"),
        }
    )


def _compute_digests(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.select(
        "conv_id",
        "n_turns",
        F.sha2("listing", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_out_of_order",
        "is_complete",
    )


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each turn's `order` and `text`, with a `key` struct of its conversation id and part.

    Row numbers are computed only for multi-part conversations, using a distributed running total.
    """
    sort_keys = [
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
    ]
    df = turns.select(
        F.struct("conv_id").alias("key"),
        F.struct(*sort_keys).alias("order"),
        sanitize_text().alias("text"),
        F.lit(0).cast("bigint").alias("part"),
    )
    turn_counts = df.groupBy("key").count()
    oversized_keys = materialize(
        turn_counts.filter(F.col("count") > turns_per_part), "long_conversations"
    )
    if not oversized_keys.isEmpty():
        oversized_df = skew_splittable_join(df, oversized_keys, ["key"], "left_semi")
        oversized_df = materialize(
            oversized_df.withColumn("serial", F.monotonically_increasing_id()),
            "long_turns",
        )
        numbered_df = running_total(
            oversized_df, F.lit(1), ["key"], ["order", "text", "serial"]
        )
        split_df = numbered_df.withColumn(
            "part", F.floor((F.col("running_total") - 1) / turns_per_part)
        )
        df = skew_splittable_join(df, oversized_keys, ["key"], "left_anti").union(
            split_df.select(df.columns)
        )
    return df.select(F.struct("key.conv_id", "part").alias("key"), "order", "text")


def _make_state_struct(state: Column, error_count: Column) -> Column:
    return F.struct(state.alias("state"), error_count.alias("faults"))


def _concat_segments(segments: Column) -> Column:
    return F.array_join(segments["text"], "")
