"""Tests for renumbering rows consecutively after filtering."""

from __future__ import annotations

import random

import pytest

from quotehouse.operators.numbering import MAX_BROADCAST_WORDS, filter_and_renumber
from quotehouse.sources.scratch import ScratchDir
from tests.support import make_df, sum_plan_metric, rows_of


@pytest.mark.parametrize(
    "max_words", [MAX_BROADCAST_WORDS, 1], ids=["broadcast", "shuffled"]
)
def test_matches_reference_enumeration(any_session, max_words):
    rng = random.Random(1)
    boundaries = [0, 1 << 22, 1 << 40]
    ids = [boundary + offset for boundary in boundaries for offset in range(-150, 150)]
    # Cover a full bitmap word, both ends of a word and of a block of words, and a random half of the IDs.
    selected_ids = sorted(
        {*range(64, 128), -1, 0, 63, (1 << 22) - 1, 1 << 22, *rng.sample(ids, 450)}
    )
    df = make_df(
        any_session,
        [(row_id, str(row_id)) for row_id in [*ids, None]],
        "n long, was string",
    )
    selected_df = make_df(
        any_session, [(row_id,) for row_id in selected_ids * 2], "n long"
    )
    result_df = filter_and_renumber(
        df, selected_df, "n", 8, ScratchDir(any_session), max_words
    )
    assert result_df.dtypes == df.dtypes and rows_of(result_df) == list(
        enumerate(map(str, selected_ids), 8)
    )


def test_avoids_shuffle_and_handles_empty_selection(spark):
    df = spark.range(10_000)
    every_third_df = filter_and_renumber(
        df, df.where("id % 3 = 0"), "id", 1, ScratchDir(spark)
    )
    assert (
        sum_plan_metric(every_third_df, "Exchange", "shuffleRecordsWritten") == 0
        and every_third_df.count() == 3334
    )
    assert (
        rows_of(filter_and_renumber(df, df.where("id < 0"), "id", 1, ScratchDir(spark)))
        == []
    )
