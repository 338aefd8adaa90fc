"""Format preference pairs as a shared prompt and two completions with loss masks.

The prompt is the longest common prefix of turns in the chosen and rejected conversations. It is
rendered and tokenised once, so both completions follow exactly the same token ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.batches import lengths_to_offsets, to_list_array, iter_run_bounds
from quotehouse.llm.frames import with_exclusive_prefix_sum
from quotehouse.llm.tokenizing import BATCH_BYTES, Encoder
from quotehouse.operators.joins import skew_join
from quotehouse.operators.selection import first_per_key
from quotehouse.sources.scratch import materialize

_SIDES = ("chosen", "rejected")
_TURN_OVERHEAD_BYTES = 64
_FORMATTED_SCHEMA = (
    "conv_id long, part long, status string, prompt_turns int, prompt string, prompt_ids array<int>, "
    "chosen string, chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected string, rejected_ids array<int>, rejected_mask array<boolean>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``before_role + role + after_role + text + end``. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = 16 << 20,
) -> DataFrame:
    """Build tokenised preference pairs from two ``conv_id, turn, role, text`` tables, matched on ``conv_id``.

    Returns ``conv_id, part, status, prompt_turns``, plus the text and token ids of ``prompt``,
    ``chosen`` and ``rejected``. A completion's loss mask is true for the text and end marker of the
    trained role's turns, and false for headers and other roles. ``turn`` is only a sort key within each
    side. The prompt ends before the first position where the role or text differs, or where only one
    side has a turn. ``status`` is ``ok``, ``identical``, or ``one_sided`` if one completion is empty.

    A pair normally produces one row, with ``part`` 0. A pair larger than ``part_bytes``, far beyond any
    context window, is split at turn boundaries so that it need not fit in a single task. Its rows all
    have the status ``fragment``; concatenate them in ascending ``part`` order to reconstruct the pair.

    A null role or text is treated as empty. Rows with a null ``conv_id`` or ``turn`` are dropped. Rows
    with the same turn number are deduplicated, keeping the one that sorts first by role and text.
    """
    turns = _assign_parts(
        _select_turns(chosen, "chosen").union(_select_turns(rejected, "rejected")),
        part_bytes,
    )
    parts = turns.groupBy("conv_id", "part", "is_cut", "has_forked").agg(
        *(_collect_sorted_turns(side) for side in _SIDES)
    )

    mismatches = F.zip_with(*_SIDES, lambda left, right: ~left.eqNullSafe(right))
    prefix_len_expr = F.when(F.col("has_forked"), 0).otherwise(
        F.array_position(F.array_append(mismatches, True), True) - 1
    )
    prefix_len = F.col("prefix")
    turn_counts = [F.size(side) for side in _SIDES]
    status = (
        F.when(F.col("is_cut"), "fragment")
        .when(F.greatest(*turn_counts) == prefix_len, "identical")
        .when(F.least(*turn_counts) == prefix_len, "one_sided")
        .otherwise("ok")
    )
    pairs = parts.withColumn("prefix", prefix_len_expr.cast("int")).select(
        "conv_id",
        "part",
        status.alias("status"),
        F.slice("chosen", 1, prefix_len).alias("prompt"),
        *(
            F.slice(side, prefix_len + 1, turn_count).alias(side)
            for side, turn_count in zip(_SIDES, turn_counts)
        ),
    )
    render = partial(
        _render_pairs,
        template=template,
        encoder=Encoder(chosen.sparkSession, tokenizer_path),
    )
    return pairs.mapInArrow(render, _FORMATTED_SCHEMA)


def _select_turns(conversations: DataFrame, side: str) -> DataFrame:
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    conv_id, turn = (
        F.col(name).cast("long").alias(name) for name in ("conv_id", "turn")
    )
    message = F.struct(role, text).alias("said")
    return conversations.select(
        conv_id, turn, F.lit(side).alias("side"), message
    ).dropna(subset=["conv_id", "turn"])


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Add ``part``, ``is_cut`` (the pair is split) and ``has_forked`` (the sides diverged in an earlier part)."""
    size_bytes = F.sum(
        F.octet_length("said.role").cast("long")
        + F.octet_length("said.text")
        + _TURN_OVERHEAD_BYTES
    )
    oversized = materialize(
        turns.groupBy("conv_id")
        .agg(size_bytes.alias("size"))
        .where(F.col("size") > part_bytes)
    )
    unsplit_turns = turns.withColumns(
        {
            "part": F.lit(0).cast("long"),
            "is_cut": F.lit(False),
            "has_forked": F.lit(False),
        }
    )
    if oversized.isEmpty():
        return unsplit_turns

    deduplicated = first_per_key(
        turns.join(oversized, "conv_id", "left_semi"),
        ["conv_id", "side", "turn"],
        "said",
    )
    indexed_turns = with_exclusive_prefix_sum(
        deduplicated, ["conv_id", "side"], ["turn"], F.lit(1), "position"
    )
    is_common = (F.count("*") == 2) & (F.min("said") == F.max("said"))
    positions = indexed_turns.groupBy("conv_id", "position").agg(
        size_bytes.alias("size"), is_common.alias("is_common")
    )
    positions = with_exclusive_prefix_sum(
        positions, ["conv_id"], ["position"], F.col("size"), "before"
    )
    positions = positions.withColumn("part", F.floor(F.col("before") / part_bytes))
    pairs = positions.groupBy("conv_id").agg(
        (F.max("part") > 0).alias("is_cut"),
        F.min(F.when(~F.col("is_common"), F.col("part"))).alias("fork"),
    )
    split_turns = indexed_turns.join(
        skew_join(positions, pairs, ["conv_id"]), ["conv_id", "position"]
    )
    split_turns = split_turns.withColumn(
        "has_forked", F.coalesce(F.col("fork") < F.col("part"), F.lit(False))
    )
    return unsplit_turns.join(oversized, "conv_id", "left_anti").unionByName(
        split_turns.select(*unsplit_turns.columns)
    )


def _collect_sorted_turns(side: str) -> Column:
    """Return an aggregate that collects one side's messages in turn order, keeping the smallest per turn number."""

    def deduplicate_turns(turns: Column) -> Column:
        return F.filter(
            turns, lambda turn, i: ~F.get(turns, i - 1)["turn"].eqNullSafe(turn["turn"])
        )["said"]

    sorted_turns = F.array_sort(
        F.collect_set(F.when(F.col("side") == side, F.struct("turn", "said")))
    )
    return F.transform(F.array(sorted_turns), deduplicate_turns)[0].alias(side)


def _render_pairs(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate, encoder: Encoder
) -> Iterator[pa.RecordBatch]:
    for input_batch in filter(len, batches):
        for start, end in iter_run_bounds(
            np.arange(len(input_batch))
            * (input_batch.nbytes // len(input_batch))
            // BATCH_BYTES
        ):
            batch = input_batch.slice(start, end - start)
            columns = {name: batch[name] for name in ("conv_id", "part", "status")}
            columns["prompt_turns"] = batch["prompt"].value_lengths()
            for name in ("prompt", *_SIDES):
                columns[name], columns[f"{name}_ids"], mask = _render_turns(
                    batch[name], template, encoder
                )
                columns |= {f"{name}_mask": mask} if name in _SIDES else {}
            yield pa.record_batch(columns)


def _render_turns(
    turn_lists: pa.ListArray, template: ChatTemplate, encoder: Encoder
) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return the rendered text, token ids and loss mask for each list of turns.

    The header, text and end marker are tokenised separately so that no token spans a mask boundary.
    """
    turns = turn_lists.flatten()
    row_offsets = 3 * lengths_to_offsets(turn_lists.value_lengths().to_numpy())
    roles = turns.field("role").cast(pa.string())
    texts = turns.field("text").cast(pa.string())
    headers = pc.binary_join_element_wise(
        template.before_role, roles, template.after_role, ""
    )
    segments_by_type = pa.concat_arrays(
        [headers, texts, pa.repeat(template.end, len(turns))]
    )
    segments = segments_by_type.take(
        np.arange(len(segments_by_type)).reshape(3, -1).T.ravel()
    )
    segment_mask = np.outer(
        pc.equal(roles, template.trained_role).to_numpy(zero_copy_only=False),
        [False, True, True],
    )
    ids, token_offsets = encoder.encode(segments)
    return (
        pc.binary_join(
            pa.ListArray.from_arrays(pa.array(row_offsets, pa.int32()), segments), ""
        ),
        to_list_array(ids.astype(np.int32), token_offsets[row_offsets]),
        to_list_array(
            np.repeat(segment_mask.ravel(), np.diff(token_offsets)),
            token_offsets[row_offsets],
        ),
    )
