from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from quotehouse.llm import token_files
from quotehouse.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_reference_encoder,
    generate_text,
)

TOKENIZER = "byte_bpe_50k.json"
END = 2
LENGTH = 16
# "#" encodes to the end-of-document token ID, so document boundaries can't be inferred from token IDs alone.
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            "a # b#",
            generate_text(1, 9_000),
            *(generate_text(n, 7 * n) for n in range(40)),
        ],
        -5,
    ),
    (5, "a # b#"),
]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("with space") / "tokens"
    docs_df = documents(spark, [*reversed(ROWS), (None, "no id")])
    manifest_df = token_files.write_token_files(
        docs_df,
        str(output_dir),
        resolve_tokenizer_path(TOKENIZER),
        END,
        LENGTH,
        file_tokens=6_000,
    )
    encode = get_reference_encoder(TOKENIZER)
    expected = [
        (doc_id, [*encode(text), END])
        for doc_id, text in sorted(ROWS, key=lambda row: (row[0], row[1] or ""))
    ]
    return output_dir, manifest_df.orderBy("start").collect(), expected


def test_documents_round_trip_in_id_order_ignoring_orphaned_files(spark, written):
    output_dir, manifest, expected = written
    (output_dir / "tokens-lost.arrow").write_text("half a file, made up for the test")
    rows = token_files.read_documents(spark, str(output_dir)).orderBy("start").collect()
    assert len(manifest) > 1
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ] == expected
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]


def test_sequences_support_zero_copy_random_access(written):
    output_dir, manifest, expected = written
    stream = np.concatenate([ids for _, ids in expected])
    for entry in manifest:
        token_file = token_files.TokenFile(str(output_dir / entry.file))
        allocated_bytes = pa.total_allocated_bytes()
        assert len(token_file) == entry.n_sequences
        for sequence_index in (len(token_file) - 1, 0, len(token_file) // 2):
            ids, mask = token_file[sequence_index]
            unpadded_len = min(LENGTH, entry.n_tokens - sequence_index * LENGTH)
            assert (
                pa.total_allocated_bytes() == allocated_bytes and not ids.flags.owndata
            )
            assert mask.to_pylist() == [True] * unpadded_len + [False] * (
                LENGTH - unpadded_len
            )
            assert ids.tolist() == [
                *stream[entry.start + sequence_index * LENGTH :][:unpadded_len],
                *[0] * (LENGTH - unpadded_len),
            ]


def test_refuses_to_overwrite_completed_output(spark, written):
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            documents(spark, ROWS),
            str(written[0]),
            resolve_tokenizer_path(TOKENIZER),
            END,
        )
