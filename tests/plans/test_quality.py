from __future__ import annotations

from datetime import date

import pytest

from quotehouse.plans.quality import profiles
from tests.support import make_quote, make_quotes_df, rows_of

MAX_RANK = 2**31 - 1


@pytest.mark.parametrize("block", [1, 4, 1000])
def test_rank_gaps_do_not_depend_on_block_size(spark, block):
    quote_rows = [
        make_quote("2025-01-01 22:00", "a", 1.0, rank=rank)
        for rank in (-5, 0, 3, 3, 4, 7, 8, 21, MAX_RANK)
    ]
    gaps_df = profiles.find_rank_gaps(
        make_quotes_df(
            spark, [*quote_rows, make_quote("2025-01-01 21:59", "a", 1.0, rank=1)]
        ),
        block,
    )
    assert rows_of(gaps_df) == [
        (date(2025, 1, 2), gap_start, gap_end, gap_end - gap_start + 1)
        for gap_start, gap_end in [(1, 2), (5, 6), (9, 20), (22, MAX_RANK - 1)]
    ]
