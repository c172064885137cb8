"""Build training samples from multi-party conversations, one per participant perspective.

The target participant gets the assistant role and everyone else is rendered as a named user. The loss is computed
only on the target participant's turns:

    <|im_start|>user name=Ann
    Who has the key?<|im_end|>
    <|im_start|>assistant
    I do.<|im_end|>
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltwork.llm.arrays import lengths_to_offsets
from smeltwork.llm.steps import text_or_empty
from smeltwork.llm.tokens import BATCH_BYTES, Vocabulary
from smeltwork.llm.workers import map_texts
from smeltwork.operators.ordering import with_running_total
from smeltwork.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Approximate template overhead per turn, excluding the text and the speaker name.
_TURN_CHARS = 32
_MASKS_SCHEMA = "loss_spans array<struct<start: long, end: long>>, input_ids array<int>, loss_mask array<boolean>"


def rotate_perspectives(
    turns: DataFrame,
    vocabulary: Vocabulary,
    part_chars: int = 65_536,
    system_speaker: str = "system",
) -> DataFrame:
    """Render `turns` `(conv_id, turn, speaker, text)` once for each participant of each conversation.

    Returns `conv_id`, `part`, `perspective` (the participant), and:

    - `text` and `loss_spans`, the code point offsets of each of the participant's messages and its end marker.
    - `input_ids` and `loss_mask`. The two turn markers use the first two ids after the vocabulary. No text
      encodes to those ids, so a turn that contains a literal marker cannot impersonate another speaker.

    Conversations up to roughly `part_chars` long have a single part, numbered 0. Longer ones are split at turn
    boundaries so that no task holds a whole conversation at once. Every participant gets every part, including
    those in which they do not speak. Parts are not standalone samples: concatenating a perspective's texts, ids
    and masks in `part` order reproduces the full conversation, regardless of `part_chars`. Part numbers may
    have gaps. Span offsets are relative to the start of their part.

    `system_speaker` keeps the system role, and a null speaker is rendered as an unnamed user. Neither gets a
    perspective, so a conversation with only such turns produces no rows. Null text is treated as empty, and rows
    with a null `conv_id` form one conversation. Turns are ordered by `turn` (nulls first), speaker and text.
    Duplicate rows are kept as repeated turns. Other columns are ignored.
    """
    speaker = F.col("speaker").cast("string")
    turns = turns.select(
        F.struct("conv_id").alias("key"),
        "turn",
        speaker.alias("speaker"),
        text_or_empty().alias("text"),
    )
    dialogue = F.sort_array(F.collect_list(F.struct("turn", "speaker", "text")))
    turns_with_parts = _with_parts(turns, part_chars)
    participants = (
        turns.filter(speaker != system_speaker)
        .select("key", speaker.alias("perspective"))
        .distinct()
    )
    # Join only speakers and part numbers on the conversation key, so a long conversation's text stays distributed.
    part_perspectives = materialize(
        turns_with_parts.select("key", "part").distinct().join(participants, "key")
    )
    views = (
        turns_with_parts.groupBy("key", "part")
        .agg(dialogue.alias("dialogue"))
        .join(part_perspectives, ["key", "part"])
        .withColumn(
            "segments",
            F.flatten(
                F.transform(
                    "dialogue", lambda turn: _render_segments(turn, system_speaker)
                )
            ),
        )
        .select(
            "key.conv_id",
            "part",
            "perspective",
            F.array_join("segments.text", "").alias("text"),
            "segments",
        )
    )
    schema = f"conv_id {dict(views.dtypes)['conv_id']}, part long, perspective string, text string, {_MASKS_SCHEMA}"
    return map_texts(views, partial(_with_masks, vocabulary), schema, BATCH_BYTES // 4)


def _with_parts(turns: DataFrame, part_chars: int) -> DataFrame:
    """Add a `part` number to each turn. Only conversations longer than `part_chars` need to be sorted."""
    turn_chars = (F.length("text") + F.zeroifnull(F.length("speaker"))).cast(
        "long"
    ) + _TURN_CHARS
    oversized_keys = materialize(
        turns.groupBy("key")
        .agg(F.sum(turn_chars).alias("chars"))
        .filter(F.col("chars") > part_chars)
        .select("key")
    )
    first_part = F.lit(0).cast("long")
    if oversized_keys.isEmpty():
        return turns.withColumn("part", first_part)
    running_totals = with_running_total(
        turns.join(oversized_keys, "key", "left_semi"),
        ["key"],
        ["turn", "speaker", "text"],
        turn_chars,
        "reached",
    )
    chunked = running_totals.withColumn(
        "part", F.floor((F.col("reached") - turn_chars) / part_chars)
    ).drop("reached")
    return (
        turns.join(oversized_keys, "key", "left_anti")
        .withColumn("part", first_part)
        .unionByName(chunked)
    )


def _render_segments(turn: Column, system_speaker: str) -> Column:
    """Render a turn as an array of segments, each with its text, loss flag and marker index (-1 for plain text)."""
    is_assistant = turn["speaker"].eqNullSafe(F.col("perspective"))
    name = F.concat(
        F.lit("name="), F.regexp_replace(turn["speaker"], r"(?U)[\s<>|]+", "_")
    )
    role = (
        F.when(is_assistant, "assistant")
        .when(turn["speaker"] == system_speaker, "system")
        .otherwise(F.concat_ws(" ", F.lit("user"), name))
    )

    def make_segment(
        text: Column | str, in_loss: Column | bool = False, marker: int = -1
    ) -> Column:
        return F.struct(
            F.lit(text).alias("text"),
            F.lit(in_loss).alias("trained"),
            F.lit(marker).alias("marker"),
        )

    return F.array(
        make_segment(TURN_START, marker=0),
        make_segment(F.concat(role, F.lit("\n"))),
        make_segment(turn["text"], is_assistant),
        make_segment(TURN_END, is_assistant, marker=1),
        make_segment("\n"),
    )


def _with_masks(vocabulary: Vocabulary, views: pa.RecordBatch) -> pa.RecordBatch:
    """Add loss spans, token ids and the loss mask. Segments are encoded separately so no token crosses a mask edge."""
    texts, in_loss, markers = views["segments"].flatten().flatten()
    in_loss = in_loss.to_numpy(zero_copy_only=False)
    markers = markers.to_numpy()
    segment_offsets = lengths_to_offsets(views["segments"].value_lengths().to_numpy())

    char_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    starts = char_offsets[:-1] - np.repeat(
        char_offsets[segment_offsets[:-1]], np.diff(segment_offsets)
    )
    spans = pa.StructArray.from_arrays(
        [starts[in_loss], (starts + np.diff(char_offsets))[in_loss]], ["start", "end"]
    )

    encoder = vocabulary.encoder(parse_special=False)
    is_marker = markers >= 0
    token_ids, token_offsets = encoder.encode(pc.if_else(is_marker, "", texts))
    token_ids = np.insert(
        token_ids.astype(np.int32),
        token_offsets[:-1][is_marker],
        encoder.size + markers[is_marker],
    )
    token_counts = np.diff(token_offsets) + is_marker
    row_offsets = lengths_to_offsets(token_counts)[segment_offsets]
    return (
        views.drop_columns("segments")
        .append_column(
            "loss_spans",
            pa.ListArray.from_arrays(
                lengths_to_offsets(in_loss)[segment_offsets], spans
            ),
        )
        .append_column("input_ids", pa.ListArray.from_arrays(row_offsets, token_ids))
        .append_column(
            "loss_mask",
            pa.ListArray.from_arrays(row_offsets, np.repeat(in_loss, token_counts)),
        )
    )
