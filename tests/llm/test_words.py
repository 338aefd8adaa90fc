from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from quotehouse.llm.tokenizing import Encoder, PieceCache, resolve_tokenizer_path
from quotehouse.llm.words import Words, shingle_sets
from tests.llm.corpus import EDGE_CASE_TEXTS, get_reference_encoder, words_of

TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from([*"ab \n\té\x00", "x" * 8, "y" * 31])).map("".join),
    min_size=1,
)
EDGE_CASE_STRINGS = st.lists(
    st.sampled_from(
        [*"aZ1 ,.'\n\t\u00a0\u0085\u2003éΣ\u0301<|語", "'s", "  ", "<|endoftext|>"]
    )
).map("".join)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(pa.array([None, *texts], pa.string()).slice(1))
    expected = list(map(words_of, texts))
    assert list(words.counts) == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes().tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_set_overlap_matches_word_ngram_overlap(texts, size):
    shingles, offsets = shingle_sets(Words(pa.array(texts, pa.string())), size)
    actual = [set(shingles[start:end].tolist()) for start, end in pairwise(offsets)]
    expected = [
        {tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, bool(w)))}
        for w in map(words_of, texts)
    ]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(spark, name):
    encoder = Encoder(spark, resolve_tokenizer_path(name))
    reference_encode = get_reference_encoder(name)

    @settings(deadline=None, max_examples=150)
    @given(
        st.lists(
            EDGE_CASE_STRINGS | st.sampled_from(EDGE_CASE_TEXTS), min_size=1, max_size=5
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            [*reference_encode(text), 7] for text in texts
        ]

    assert_matches_reference()


def test_encodes_full_text_when_tokenizer_merges_across_words(spark, tmp_path):
    vocabulary = {"a": 0, " ": 1, "a ": 2, "a a": 70_000}
    Tokenizer(models.BPE(vocabulary, [("a", " "), ("a ", "a")])).save(
        str(tmp_path / "merging.json")
    )
    assert Encoder(spark, str(tmp_path / "merging.json")).encode(pa.array(["a a"]))[
        0
    ].tolist() == [70_000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batched_uncached_words_get_correct_token_ids(spark, name):
    # Synthetic texts that contain the piece separator, plus more uncached words than fit in one tokenizer call.
    texts = [
        "\0a,\0",
        "x\0a,\0y \0a",
        ",\0 a,\0\0a,\0",
        " \n ",
        "",
        " ".join(f"w{n}x," for n in range(200)),
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = Encoder(spark, resolve_tokenizer_path(name))
    for _ in ("new", "remembered"):
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


@pytest.mark.parametrize(
    ("capacity", "slots", "most_repeated"),
    [(500, 1 << 24, 4), (500, 7, 200), (50, 1 << 24, 153)],
)
def test_cache_reencodes_correctly_when_full_or_on_slot_collision(
    capacity, slots, most_repeated
):
    cache = PieceCache(capacity, slots)
    encode_calls = []
    pieces = [b"x" * 100, *(b"piece%d" % i for i in range(200))]

    def reverse_pieces(cache_misses: list[bytes]) -> pa.Array:
        encode_calls.append(cache_misses)
        return pa.array([piece[::-1] for piece in cache_misses], pa.binary())

    for batch in (pieces, pieces[::-1], []):
        assert cache.look_up(
            pa.array(batch, pa.binary()), reverse_pieces
        ).to_pylist() == [piece[::-1] for piece in batch]
    assert (
        encode_calls[0] == pieces
        and pieces[0] in encode_calls[1]
        and len(encode_calls[1]) <= most_repeated
    )
