"""Render conversations as training examples, one from each participant's perspective."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyweir.functions.arithmetic import floor_div
from tallyweir.llm.arrays import SPANS_TYPE
from tallyweir.operators.ordered import (
    Scan,
    apply_with_skew_handling,
    running_max,
    running_sum,
    scan_whole,
)
from tallyweir.operators.skew import lookup_join
from tallyweir.session import shuffle_partitions

CHARS_PER_ROW = 2**22


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, its role, a newline, its text, ``closing`` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    system: str = "system"
    assistant: str = "assistant"
    named_user: str = "user name="
    unknown_name: str = "unknown"

    def defuse(self, text: Column) -> Column:
        """Escape turn markers in ``text`` by inserting spaces, to prevent turn injection."""
        for marker in (self.opening, self.closing):
            text = replace(text, lit(marker), lit(f"{marker[:1]} {marker[1:]} "))
        return text

    def head(self, role: Column, speaker: Column) -> Column:
        """Build the header of a turn by ``role``, from the perspective of ``speaker``."""
        name = regexp_replace(
            self.defuse(coalesce(role, lit(self.unknown_name))), r"\s", "_"
        )
        label = (
            when(role == self.system, self.system)
            .when(role == speaker, self.assistant)
            .otherwise(concat(lit(self.named_user), name))
        )
        return concat(lit(self.opening), label, lit("\n"))


def render_per_participant(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
    context_turns: int | None = None,
    chars_per_row: int = CHARS_PER_ROW,
) -> DataFrame:
    """Render each conversation once per participant, as the assistant among named users.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Every
    non-system role is a participant. The output has ``conv_id``, ``part``, ``speaker``,
    ``n_turns``, the rendered ``text`` and ``mask_spans``. The spans are the loss mask: zero-based,
    end-exclusive character ranges covering the speaker's texts and their closing markers.

    By default, each participant's view contains every turn, as part 0. To keep a task from holding
    a very large conversation in memory, a new row starts at the first turn after each multiple of
    ``chars_per_row`` characters. Concatenating the rows in ``part`` order gives the exact view.

    ``turns_per_part`` instead produces a separate example for each part of that many turns,
    numbered from 0. A part is rendered for every participant who speaks in it, with all earlier
    turns prepended as context. Context turns count towards ``n_turns`` but are excluded from the
    mask, so each turn is trained on once. For shorter examples, ``context_turns`` limits the
    context to that many preceding turns, plus all earlier system turns.

    Rows are deduplicated and ordered by ``turn`` (nulls last), then role and text. Null text is
    treated as empty. A null role is rendered as an unknown user and gets no view of its own. Rows
    with a null ``conv_id`` are dropped.
    """
    if turns_per_part is not None and turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    if context_turns is not None and context_turns < 0:
        raise ValueError("context_turns cannot be negative")
    if chars_per_row < 1:
        raise ValueError("chars_per_row must be positive")
    valid_turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        "role",
        coalesce("text", lit("")).alias("text"),
    )
    order_cols = ["is_unnumbered", "turn", "role", "text"]
    body = concat(template.defuse(col("text")), lit(template.closing))
    # Compute turn lengths once for all views. With a null speaker, all participants are named users.
    speaker = col("speaker")
    null_speaker = lit(None).cast("string")
    length = F.length(template.head(col("role"), null_speaker)) + F.length(body) + 1
    offset = col("chars_so_far") - col("length")

    def deduplicate_and_add_length(df: DataFrame, scan: Scan) -> DataFrame:
        # Regular conversations need one shuffle. Skewed ones must be deduplicated before it.
        df = df.repartition("conv_id") if scan is scan_whole else df
        return df.distinct().withColumn("length", length)

    def collect_turns(df: DataFrame, is_context: Column) -> DataFrame:
        fields = (
            offset.alias("offset"),
            "role",
            body.alias("body"),
            is_context.alias("is_context"),
        )
        sorted_turns = sort_array(collect_list(struct(*fields)))
        return df.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))

    def split_by_chars(df: DataFrame, scan: Scan) -> DataFrame:
        speakers = df.select("conv_id", col("role").alias("speaker"))
        speakers = speakers.filter(speaker != template.system).distinct()
        df = scan(
            deduplicate_and_add_length(df, scan),
            ["conv_id"],
            order_cols,
            chars_so_far=running_sum("length"),
        )
        df = df.withColumn("part", floor_div(offset, chars_per_row))
        if scan is scan_whole:
            return collect_turns(df, lit(False)).join(
                speakers.hint("shuffle_hash"), "conv_id"
            )
        df = df.repartition(shuffle_partitions(df.sparkSession), "conv_id", "part")
        return lookup_join(collect_turns(df, lit(False)), speakers, ["conv_id"])

    def get_part_index(turn_number: Column) -> Column:
        return floor_div(turn_number - 1, turns_per_part)

    def split_by_turns(df: DataFrame, scan: Scan) -> DataFrame:
        df = scan(
            deduplicate_and_add_length(df, scan),
            ["conv_id"],
            order_cols,
            number=running_sum(lit(1)),
        )
        df = scan(df, ["conv_id"], ["number"], last=running_max("number").from_end())
        turn_number = col("number")
        last_turn = col("last")
        is_system = col("role") == template.system
        context_end = (
            last_turn
            if context_turns is None
            else least(last_turn, turn_number + context_turns)
        )
        visible_until = when(is_system, last_turn).otherwise(context_end)
        df = df.withColumn(
            "part",
            explode(
                sequence(get_part_index(turn_number), get_part_index(visible_until))
            ),
        )
        df = scan_whole(
            df, ["conv_id", "part"], ["number"], chars_so_far=running_sum("length")
        )
        parts = collect_turns(df, col("part") > get_part_index(turn_number))
        roles = F.filter("turns", lambda turn: ~turn.is_context).role
        speakers = F.filter(array_distinct(roles), lambda role: role != template.system)
        return parts.withColumn("speaker", explode(speakers))

    def render_turn(turn: Column) -> Column:
        return concat(template.head(turn.role, speaker), turn.body, lit("\n"))

    assistant_header = template.head(speaker, speaker)
    user_header = template.head(speaker, null_speaker)
    return apply_with_skew_handling(
        valid_turns,
        ["conv_id"],
        split_by_chars if turns_per_part is None else split_by_turns,
    ).select(
        "conv_id",
        "part",
        "speaker",
        size("turns").alias("n_turns"),
        array_join(transform("turns", render_turn), "").alias("text"),
        _assistant_spans(col("turns"), speaker, assistant_header, user_header).alias(
            "mask_spans"
        ),
    )


def _assistant_spans(
    turns: Column, speaker: Column, assistant_header: Column, user_header: Column
) -> Column:
    # Each of the speaker's turns uses the assistant header instead, shifting all later offsets.
    shift = F.length(assistant_header) - F.length(user_header)

    def build_span(turn: Column, index: Column) -> Column:
        start = (
            turn.offset - turns[0].offset + index * shift + F.length(assistant_header)
        )
        return when(~turn.is_context, struct(start, start + F.length(turn.body)))

    speaker_turns = F.filter(turns, lambda turn: turn.role == speaker)
    return array_compact(transform(speaker_turns, build_span)).cast(SPANS_TYPE)
