"""Renders a dialogue once for each participant, with that speaker as the assistant and the others as named users.

Everything runs as Spark expressions. Dialogues are never truncated: they are split into parts with a bounded
number of turns, and concatenating the parts' texts in order gives the complete rendering.

Turns are sorted by turn number (nulls first), then by speaker and text. Duplicate rows are dropped and null text
is treated as empty. A turn with a null speaker is attributed to a user named ``unknown``, who gets no perspective.
Rows with a null conv_id form a single dialogue, and a dialogue without participants produces no rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_element_at,
    when,
)

from stationlake.sources.storage import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM_SPEAKERS = ("system",)
TURNS_PER_PART = 512

_BLOCK_KEY = ["dialogue", "block"]


def rotate_perspectives(
    turns_df: DataFrame,
    speaker: str = "role",
    system_speakers: Sequence[str] = SYSTEM_SPEAKERS,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one row (conv_id, perspective, part, messages, text, loss_spans) per participant and dialogue part.

    ``turns_df`` must have conv_id, turn, text and the column named by ``speaker``. The output ``text`` is ChatML.
    Each message has a turn, role, name and ``loss`` flag, plus zero-based ``start`` and ``end`` code point offsets
    spanning its content and end marker. ``loss_spans`` covers the assistant's messages, the only text to train on.
    ChatML markers inside a turn are sanitized so that a speaker cannot inject another speaker's turn.
    """
    assigned_df = _assign_parts(turns_df, speaker, part_turns)
    is_participant = isnotnull("speaker") & ~col("speaker").isin(*system_speakers)
    part_speakers_df = assigned_df.groupBy("place").agg(
        collect_set(when(is_participant, col("speaker"))).alias("speakers")
    )
    part_index = (
        row_number().over(Window.partitionBy("place.dialogue").orderBy("place")) - 1
    )
    numbered_df = materialize(
        part_speakers_df.select(
            "place", "place.dialogue", "speakers", part_index.alias("part")
        ),
        "chat-parts",
    )
    participants_df = numbered_df.select(
        "dialogue", explode("speakers").alias("perspective")
    ).distinct()
    perspectives_df = numbered_df.join(participants_df, "dialogue").select(
        "place", "perspective", "part"
    )

    parts_df = assigned_df.groupBy("place").agg(
        sort_array(collect_set(struct("turn", "speaker", "text"))).alias("turns")
    )
    rendered_turns = transform(
        "turns", lambda turn: _render_turn(turn, col("perspective"), system_speakers)
    )
    rendered_df = parts_df.join(perspectives_df.hint("merge"), "place").select(
        "place.dialogue.conv_id",
        "perspective",
        "part",
        rendered_turns.alias("rendered"),
    )
    loss_messages = F.filter("messages", lambda message: message["loss"])
    return rendered_df.select(
        "conv_id",
        "perspective",
        "part",
        _compute_loss_spans(col("rendered")).alias("messages"),
        array_join("rendered.text", "").alias("text"),
    ).withColumn(
        "loss_spans",
        transform(
            loss_messages,
            lambda message: message.dropFields("turn", "role", "name", "loss"),
        ),
    )


def _assign_parts(turns_df: DataFrame, speaker: str, part_turns: int) -> DataFrame:
    """Add ``place``, a sortable key that identifies the part each turn belongs to.

    Turns are bucketed into blocks by turn number, with null and negative numbers in the first block. Each block
    is one part, unless it has more than ``part_turns`` distinct turns and is split in order into chunks of that size.
    """
    bucketed_df = turns_df.select(
        struct("conv_id").alias("dialogue"),
        greatest(floor(col("turn") / part_turns), lit(0)).alias("block"),
        col("turn").cast("long").alias("turn"),
        col(speaker).cast("string").alias("speaker"),
        coalesce("text", lit("")).alias("text"),
    )
    block_sizes_df = bucketed_df.groupBy(*_BLOCK_KEY).count()
    oversized_df = materialize(
        block_sizes_df.filter(col("count") > part_turns).select(*_BLOCK_KEY),
        "chat-blocks",
    )
    chunked_df = bucketed_df.withColumn("run", lit(0).cast("long"))
    if not oversized_df.isEmpty():
        ranked_df = _rank_within_block(
            bucketed_df.join(oversized_df, _BLOCK_KEY, "left_semi").distinct()
        )
        split_df = ranked_df.withColumn("run", expr(f"rank div {part_turns}")).select(
            *chunked_df.columns
        )
        chunked_df = chunked_df.join(oversized_df, _BLOCK_KEY, "left_anti").unionByName(
            split_df
        )
    keyed_df = chunked_df.select(
        struct(*_BLOCK_KEY, "run").alias("place"), "turn", "speaker", "text"
    )
    # Make the key's fields nullable to match its schema when read back. This avoids a join cast and a second shuffle.
    return keyed_df.withColumn(
        "place", col("place").cast(keyed_df.schema["place"].dataType.toNullable())
    )


def _rank_within_block(turns_df: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per block to distinct turns. Range partitioning sorts large blocks in parallel."""
    sort_keys = [*_BLOCK_KEY, "turn", "speaker", "text"]
    sorted_df = turns_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    position_columns = {
        "task": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    numbered_df = materialize(sorted_df.withColumns(position_columns), "chat-turns")
    partition_stats_df = numbered_df.groupBy(*_BLOCK_KEY, "task").agg(
        count("*").alias("size"), F.min("position").alias("first")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*_BLOCK_KEY).orderBy("task")
    ) - col("size")
    offsets_df = partition_stats_df.select(
        *_BLOCK_KEY, "task", (preceding_count - col("first")).alias("shift")
    )
    return numbered_df.join(offsets_df, [*_BLOCK_KEY, "task"]).withColumn(
        "rank", col("position") + col("shift")
    )


def _render_turn(
    turn: Column, perspective: Column, system_speakers: Sequence[str]
) -> Column:
    speaker = turn["speaker"]
    role = (
        when(speaker == perspective, "assistant")
        .when(speaker.isin(*system_speakers), "system")
        .otherwise("user")
    )
    name = when(
        role == "user",
        regexp_replace(coalesce(speaker, lit("unknown")), r"[\p{Cntrl}<|>]", "_"),
    )
    header = concat(lit(TURN_START), concat_ws(" name=", role, name), lit("\n"))
    content = turn["text"]
    for marker in (TURN_START, TURN_END):
        content = replace(content, lit(marker), lit(marker.replace("|", "")))
    return struct(
        turn["turn"].alias("turn"),
        role.alias("role"),
        name.alias("name"),
        length(header).alias("header_chars"),
        concat(header, content, lit(f"{TURN_END}\n")).alias("text"),
    )


def _compute_loss_spans(rendered_turns: Column) -> Column:
    def append_message(acc: Column, message: Column) -> Column:
        offset = coalesce(try_element_at(acc, lit(-1))["end"] + 1, lit(0))
        message_with_span = struct(
            *(message[name].alias(name) for name in ("turn", "role", "name")),
            (message["role"] == "assistant").alias("loss"),
            (offset + message["header_chars"]).alias("start"),
            (offset + length(message["text"]) - 1).alias("end"),
        )
        return concat(acc, array(message_with_span))

    message_fields = (
        "turn: long, role: string, name: string, loss: boolean, start: long, end: long"
    )
    empty_messages = array().cast(f"array<struct<{message_fields}>>")
    return aggregate(rendered_turns, empty_messages, append_message)
