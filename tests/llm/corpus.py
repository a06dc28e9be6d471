"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tests.helpers import create_df

SYLLABLES = {
    "en": "th er an in on re ed ing tion ly st wh ea".split(),
    "de": "sch ein ung keit ber ge ach lich tz pf ü ö".split(),
    "fr": "eau oi que ment ier é è ç eux elle ou ai".split(),
    "ru": "ст но то на ен ов ни ра во ко пр жи".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\v\f ",
    "a",
    "\x00",
    "  two  spaces \n\n and\ttabs  ",
    "<s> x </s> <unk> <0x41>",
    "▁marked▁▁spaces",
    "no break line\u0085next\x1cseparator",
    "日本語のテキスト、空白なし。𠮷野家 🙂🙂 👩‍👩‍👧",
    "é é İ ß ǅ � \U0010ffff",
    "12345 67.89 !!! ### $$$",
    "line\r\nline\r\nline\n",
    "x" * 3000,
    " " * 700 + "end",
    "same " * 400,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def fold(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: object, num_words: int, language: str = "en") -> str:
    rng = random.Random(f"{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    rng = random.Random(f"{seed}")
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with three partitions."""
    return create_df(spark, "doc_id BIGINT, text STRING", rows).repartition(3)
