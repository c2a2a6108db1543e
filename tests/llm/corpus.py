"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.words import WORD_PATTERN

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"

SYLLABLES = {
    "en": "th er an on ing ly wh ed st ea".split(),
    "de": "sch ung keit ach ü ß ein ge pf tz".split(),
    "ru": "жи ло ка ст ны ов пр ая че му".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "  Two\x0bWORDS\x0c",
    "12 34 ... !!!",
    "no break em\x85next\x1cfile\x00nul",
    "İstanbul ΟΔΟΣ Straße é ́x 漢字かな 🙂🙂",
    "it's they'LL   <|endoftext|> \r\n\r\n x",
]

# Names that collide with the operators' own columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = "_0 value row doc key size score kept copies ids least target words _word _bits _salt a.b".split()


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    rng = random.Random(f"{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(f"{seed}")
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.random()}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding a column for each conflicting name."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENTS_DDL).select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
