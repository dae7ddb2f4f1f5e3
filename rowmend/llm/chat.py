"""Build training examples from multi-speaker dialogues, one from each participant's perspective."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowmend.functions.names import column
from rowmend.llm.scratch import save
from rowmend.operators.lookup import look_up, look_up_all
from rowmend.operators.ordered import split_hot_keys, with_running_total

SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"

TURN_OVERHEAD_CHARS = 50
"""Per-turn overhead added to the speaker name and text lengths when sizing a part."""


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders a turn as ``start``, the role, a newline, the text, ``end`` and a newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    named_user: str = "user name="

    def defused(self, text: Column) -> Column:
        """Escape each marker in ``text`` with a space after its first character to prevent turn injection."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def render_per_participant(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = 2**18,
) -> DataFrame:
    """Render each dialogue once per participant, with that participant as the assistant and the rest as named users.

    ``turns`` must contain ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``. The result has
    ``conv_id``, ``part``, ``perspective``, ``n_turns``, the rendered ``text``, and ``loss_spans``: the half-open
    character ranges to compute training loss on, covering the assistant's messages and end markers.

    The ``system`` speaker keeps its role and is never a perspective. A system-only dialogue is rendered once
    with a null perspective. Null speakers become ``unknown``, null text becomes an empty string, and rows with
    a null ``conv_id`` form one dialogue. Null turn numbers sort last, ties are broken by the MD5 of speaker and
    text, and duplicate rows are kept.

    Dialogues longer than ``part_chars`` are split at turn boundaries into parts of roughly that size, so that
    each fits in a task. Every part is rendered for every participant in the dialogue, with empty ``loss_spans``
    if the participant has no turns in it. ``part`` starts at 0, and concatenating a perspective's parts in
    ascending order gives the full dialogue.
    """
    turns = turns.select(
        F.struct("conv_id").alias("dialogue"),
        "turn",
        F.coalesce(column(speaker_col).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    expanded_turns = _with_part_and_perspective(
        turns.withColumn("order", _turn_sort_key()), part_chars
    )

    is_assistant = F.col("speaker").eqNullSafe(F.col("perspective"))
    user_role = F.concat(
        F.lit(template.named_user),
        template.defused(F.translate("speaker", "\r\n", "  ")),
    )
    role = (
        F.when(is_assistant, "assistant")
        .when(F.col("speaker") == SYSTEM, SYSTEM)
        .otherwise(user_role)
    )
    content = F.concat(template.defused(F.col("text")), F.lit(template.end))
    example_keys = ["dialogue", "part", "perspective"]
    rendered_turns = expanded_turns.select(
        *example_keys,
        "order",
        F.concat(F.lit(template.start), role, F.lit("\n"), content, F.lit("\n")).alias(
            "rendered"
        ),
        F.when(is_assistant, F.length(content)).alias("trained"),
    )
    running_window = (
        Window.partitionBy(*example_keys)
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    loss_span = F.expr("IF(trained IS NULL, NULL, struct(end - trained AS start, end))")
    return (
        rendered_turns.withColumn(
            "end", F.sum(F.length("rendered")).over(running_window).cast("int") - 1
        )
        .groupBy(*example_keys)
        .agg(
            F.count("*").alias("n_turns"),
            F.expr(
                "array_join(sort_array(collect_list(struct(end, rendered))).rendered, '') AS text"
            ),
            F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
        )
        .select(
            "dialogue.conv_id", "part", "perspective", "n_turns", "text", "loss_spans"
        )
    )


def _turn_sort_key() -> Column:
    return F.expr(
        "struct(turn IS NULL AS is_last, turn, md5(concat(speaker, '\\n', text)) AS tie, speaker)"
    )


def _size() -> Column:
    return F.length("speaker") + F.length("text") + TURN_OVERHEAD_CHARS


def _with_part_and_perspective(turns: DataFrame, part_chars: int) -> DataFrame:
    """Expand each turn to one row per dialogue participant. Only long dialogues need offsets and a join."""
    dialogue_sizes = turns.groupBy("dialogue").agg(F.sum(_size()).alias("size"))
    long_dialogues = save(dialogue_sizes.filter(F.col("size") > part_chars))
    if not long_dialogues.count:
        long_dialogues.staged.discard()
        return _expand_short_dialogues(turns)
    flagged = look_up(turns, long_dialogues.for_join(), ["dialogue"], "long")
    short_turns = flagged.filter("long IS NULL").drop("long")
    long_turns = flagged.filter("long IS NOT NULL").drop("long")
    return _expand_short_dialogues(short_turns).unionByName(
        _expand_long_dialogues(long_turns, part_chars)
    )


def _expand_short_dialogues(turns: DataFrame) -> DataFrame:
    participants = F.collect_set(F.nullif("speaker", F.lit(SYSTEM))).over(
        Window.partitionBy("dialogue")
    )
    with_participants = turns.withColumns(
        {"part": F.lit(0).cast("long"), "participants": participants}
    )
    return with_participants.select(
        *turns.columns, "part", F.explode_outer("participants").alias("perspective")
    )


def _expand_long_dialogues(turns: DataFrame, part_chars: int) -> DataFrame:
    """Split long dialogues into parts and expand each turn to one row per participant.

    Uses a sliced running total and a join, because a window would put an entire dialogue in one task.
    """
    with_offsets = with_running_total(
        split_hot_keys(turns, ["dialogue"], ["order"]), ["dialogue"], _size(), "offset"
    )
    with_parts = with_offsets.withColumn(
        "part", F.floor((F.col("offset") - _size()) / part_chars)
    )
    participants = (
        turns.filter(F.col("speaker") != SYSTEM)
        .select("dialogue", "speaker")
        .distinct()
    )
    expanded_turns = look_up_all(with_parts, participants, ["dialogue"], "participant")
    return expanded_turns.select(
        *turns.columns, "part", F.col("participant.speaker").alias("perspective")
    )
