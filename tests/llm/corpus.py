"""Small test corpora. All texts are synthetic, mostly generated from random syllables."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotehouse.llm.tokenizing import resolve_tokenizer_path
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er on an re he in ed nd ing ly".split(),
    "de": "sch ung ein ver ö ä ch keit zu pf".split(),
    "ru": "ко на сть про ли же ва щи бы".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "cuts",
    "stretches",
    "keys",
    "node",
    "row",
    "queue",
    "first",
    "score",
    "kept",
    "ids",
    "task",
    "_slice",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two words",
    "12 34 !!",
    "a\u00a0b\u2003 c\x00d\x1f",
    "é" * 3000,
    "<|endoftext|>",
]


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text[, lang[, source]])``, adding conflicting columns."""
    padded_rows = [(*row, None, None)[:4] + (len(row[1] or ""),) for row in rows]
    return (
        make_df(spark, padded_rows, DOCUMENT_SCHEMA)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
        .repartition(3)
    )


def get_reference_encoder(tokenizer_name: str):
    """Return a function that encodes a whole text directly with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
