from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotehouse.llm.packing import (
    DeficitRoundRobinSchedule,
    assemble_windows,
    pack_mixture,
)
from quotehouse.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_reference_encoder,
    generate_text,
)
from tests.support import rows_of

TOKENIZER = "word_bpe_49k.json"
END = 1
WINDOW = 128
ROWS = [(n, generate_text(n, 10 + n), None, "aab"[n % 3]) for n in range(60)]
ROWS += [
    (100 + n, text, None, [None, "rare"][n % 2])
    for n, text in enumerate(EDGE_CASE_TEXTS)
]


def compute_output_order(sizes, weights, window: int) -> list[int]:
    """Return the source queue index of each output token."""
    sizes = np.array(sizes)
    weights = np.array(weights, float)
    queues, rounds, _, lengths = DeficitRoundRobinSchedule(
        sizes, weights, window
    ).turns(sizes, weights, 0 * sizes, sizes)
    order = np.lexsort((queues, rounds))
    return np.repeat(queues[order], lengths[order]).tolist()


def compute_reference_order(sizes, weights, window: int) -> list[int]:
    """Simulate deficit round robin with exact fractions, redistributing the unused quantum of exhausted queues."""
    remaining, deficits, order = list(sizes), [Fraction(0)] * len(sizes), []
    while any(remaining):
        budget = Fraction(window)
        while budget and (
            active_queues := [
                queue
                for queue, tokens in enumerate(remaining)
                if tokens > deficits[queue]
            ]
        ):
            total_weight = sum(weights[queue] for queue in active_queues)
            grants = {
                queue: min(
                    budget * weights[queue] / total_weight,
                    remaining[queue] - deficits[queue],
                )
                for queue in active_queues
            }
            deficits = [
                deficit + grants.get(queue, 0) for queue, deficit in enumerate(deficits)
            ]
            budget -= sum(grants.values())
        for queue, deficit in enumerate(deficits):
            order += [queue] * int(deficit)
            remaining[queue], deficits[queue] = (
                remaining[queue] - int(deficit),
                deficit % 1,
            )
    return order


def test_schedule_matches_sequential_deficit_round_robin():
    quanta = [4.75, 3.0, 0.25]
    deficits = [0.0] * 3
    expected = []
    for _ in range(40):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            expected += [queue] * int(deficits[queue])
            deficits[queue] %= 1
    assert compute_output_order([190, 120, 10], quanta, window=8) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 300), st.floats(1e-3, 10)), min_size=1, max_size=6
    ),
    st.integers(1, 40),
)
def test_every_token_is_scheduled_exactly_once(queues, window):
    sizes, weights = zip(*queues)
    assert np.bincount(compute_output_order(sizes, weights, window)).tolist() == list(
        sizes
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 120), st.integers(1, 30)), min_size=1, max_size=6
    ),
    st.integers(1, 40),
)
def test_quantum_of_exhausted_queues_is_redistributed(queues, window):
    assert compute_output_order(*zip(*queues), window) == compute_reference_order(
        *zip(*queues), window
    )


def test_many_sources_stay_within_one_quantum_of_cumulative_target(spark):
    docs_df = documents(
        spark,
        [
            (n, generate_text(n, 3 + n % 9 + 600 * (n == 7)), None, f"source {n}")
            for n in range(1000)
        ],
    )
    pieces = pack_mixture(
        docs_df, resolve_tokenizer_path(TOKENIZER), END, window=2048
    ).toPandas()
    cumulative_tokens = (
        pieces.pivot_table("length", "sequence_id", "source", "sum", fill_value=0)
        .cumsum()
        .to_numpy()
    )
    shares = cumulative_tokens[-1] / cumulative_tokens[-1].sum()
    assert cumulative_tokens.shape[1] == 1000 and len(cumulative_tokens) > 5
    assert (
        np.abs(cumulative_tokens - np.outer(cumulative_tokens.sum(axis=1), shares))
        <= 2048 * shares + 1
    ).all()


def test_packing_preserves_all_tokens_and_fills_windows_by_weight(spark):
    docs_df = documents(spark, [*ROWS, ROWS[0], (None, "no id")])
    encode = get_reference_encoder(TOKENIZER)
    options = {"window": WINDOW, "weights": {"a": 3, "b": 1}}
    packed_df = pack_mixture(docs_df, resolve_tokenizer_path(TOKENIZER), END, **options)
    pieces = packed_df.toPandas().sort_values(["sequence_id", "offset"])
    for doc_id, text, *_ in ROWS:
        doc_pieces = pieces[pieces["doc_id"] == doc_id]
        expected_ids = [*encode(text), END]
        assert np.frombuffer(
            b"".join(doc_pieces["ids"]), "<u4"
        ).tolist() == expected_ids * (2 if doc_id == 0 else 1)
        assert list(doc_pieces["start"]) == list(
            (doc_pieces["length"].cumsum() - doc_pieces["length"])
            % doc_pieces["doc_tokens"]
        )
    assert list(pieces["sequence_id"] * WINDOW + pieces["offset"]) == list(
        pieces["length"].cumsum() - pieces["length"]
    )
    assert (pieces["offset"] + pieces["length"] <= WINDOW).all()

    early_token_counts = pieces[pieces["sequence_id"] < 20].pivot_table(
        "length", "sequence_id", "source", "sum"
    )
    assert ((early_token_counts["a"] - 3 * early_token_counts["b"]).abs() <= 8).all()

    windows = (
        assemble_windows(packed_df, WINDOW, pad_id=9).orderBy("sequence_id").collect()
    )
    stream = np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist()
    assert np.frombuffer(
        b"".join(row.ids for row in windows), "<u4"
    ).tolist() == stream + [9] * (-len(stream) % WINDOW)
    assert rows_of(
        pack_mixture(
            docs_df.repartition(7), resolve_tokenizer_path(TOKENIZER), END, **options
        )
    ) == rows_of(packed_df)


def test_rejects_non_positive_weight(spark):
    with pytest.raises(ValueError, match="positive"):
        pack_mixture(
            documents(spark, ROWS),
            resolve_tokenizer_path(TOKENIZER),
            END,
            weights={"a": 0},
        )
