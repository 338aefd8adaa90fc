"""Tests for preference pair formatting. All chat turns are synthetic."""

from __future__ import annotations

import random
from itertools import compress, takewhile

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotehouse.llm.preferences import ChatTemplate, format_preferences
from quotehouse.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import generate_text
from tests.support import make_df

TOKENIZER = "byte_bpe_50k.json"
TEMPLATE = ChatTemplate("[", "]", ";", "bot")
PROMPT_TURNS = [("user", "Hi"), ("bot", "Hello"), ("user", "Sum?")]
LONG_CONVERSATION = [("user", generate_text(1, 20_000)), *[("bot", "and")] * 9]
PAIRS = {
    1: (
        [*PROMPT_TURNS, ("bot", "Four"), ("user", "Sure?"), ("bot", "Yes")],
        [*PROMPT_TURNS, ("bot", "Five"), ("user", "Sure?")],
    ),
    2: (PROMPT_TURNS, PROMPT_TURNS),
    3: (PROMPT_TURNS, PROMPT_TURNS[:1]),
    4: ([], PROMPT_TURNS[:1]),
    5: ([("bot", "A"), (None, None)], [("user", "A"), ("", "")]),
    6: ([*LONG_CONVERSATION, ("bot", "yes")], [*LONG_CONVERSATION, ("bot", "no")]),
}


def run_formatting(spark, pairs, **options):
    """Format the preference pairs and return the rows keyed by (conv_id, part).

    Chosen turns are numbered from 0, and rejected turns from 1 in steps of 2000.
    """

    def make_turns_df(side: int):
        step = 2000 if side else 1
        rows = [
            (conv_id, side + step * i, *turn)
            for conv_id, pair in pairs.items()
            for i, turn in enumerate(pair[side])
        ]
        rows = [
            *reversed(rows),
            *rows[:2],
            (None, 0, "bot", "no pair"),
            (1, None, "bot", "no turn"),
        ]
        rows += [(7, 0, "user", text) for text in ("twice", "sent") if pairs]
        return make_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        ).withColumn("fork", F.lit(0))

    rows = format_preferences(
        make_turns_df(0),
        make_turns_df(1),
        resolve_tokenizer_path(TOKENIZER),
        TEMPLATE,
        **options,
    ).collect()
    return {(row.conv_id, row.part): row for row in rows}


@pytest.fixture(scope="module")
def found(spark):
    return run_formatting(spark, PAIRS)


def test_prompt_is_longest_common_prefix(found):
    compared_keys = found.keys() - {(6, 0), (7, 0)}
    assert {
        key: (row.status, row.prompt, row.chosen, row.rejected)
        for key, row in found.items()
        if key in compared_keys
    } == {
        (1, 0): (
            "ok",
            "[user]Hi;[bot]Hello;[user]Sum?;",
            "[bot]Four;[user]Sure?;[bot]Yes;",
            "[bot]Five;[user]Sure?;",
        ),
        (2, 0): ("identical", "[user]Hi;[bot]Hello;[user]Sum?;", "", ""),
        (3, 0): ("one_sided", "[user]Hi;", "[bot]Hello;[user]Sum?;", ""),
        (4, 0): ("one_sided", "", "", "[user]Hi;"),
        (5, 0): ("ok", "", "[bot]A;[];", "[user]A;[];"),
    }
    assert (found[6, 0].status, found[6, 0].prompt_turns, found[6, 0].rejected) == (
        "ok",
        10,
        "[bot]no;",
    )
    assert (found[7, 0].status, found[7, 0].prompt_turns) == ("identical", 1)


def test_token_ids_decode_to_text_and_masks_cover_only_trained_role(found):
    decode = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER)).decode
    assert all(
        decode(row[f"{name}_ids"]) == row[name]
        for row in found.values()
        for name in ("prompt", "chosen", "rejected")
    )
    trained_texts = [
        decode(list(compress(found[1, 0][f"{name}_ids"], found[1, 0][f"{name}_mask"])))
        for name in ("chosen", "rejected")
    ]
    assert trained_texts == ["Four;Yes;", "Five;"]


def test_unsplit_and_oversized_pairs_match_reference(spark):
    def generate_turns(count: int) -> list[tuple]:
        return [(rng.choice(["user", "bot"]), rng.choice("ab")) for _ in range(count)]

    rng, pairs = random.Random(0), {}
    for conv_id in range(10, 70):
        prefix = generate_turns(rng.randint(1, 9))
        suffix = generate_turns(rng.randint(0, 9))
        pairs[conv_id] = [*prefix, *generate_turns(rng.randint(0, 2)), *suffix], [
            *prefix,
            *generate_turns(rng.randint(0, 2)),
            *suffix,
        ]
    result = run_formatting(spark, pairs, part_bytes=1000)
    for conv_id, (chosen, rejected) in pairs.items():
        prefix_len = len(
            list(takewhile(lambda pair: pair[0] == pair[1], zip(chosen, rejected)))
        )
        parts = [result[key] for key in sorted(result) if key[0] == conv_id]
        for name, turns in {
            "prompt": chosen[:prefix_len],
            "chosen": chosen[prefix_len:],
            "rejected": rejected[prefix_len:],
        }.items():
            assert "".join(part[name] for part in parts) == "".join(
                f"[{role}]{text};" for role, text in turns
            )
        assert all((part.status == "fragment") == (len(parts) > 1) for part in parts)
    assert {row.status for row in result.values()} >= {"ok", "fragment"}


def test_no_valid_turns_returns_no_pairs(spark):
    assert run_formatting(spark, {}) == {}
