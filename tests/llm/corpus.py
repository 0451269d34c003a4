"""Small synthetic corpora for tests."""

from __future__ import annotations

import os
import random
from collections.abc import Callable, Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()
WORDS = [
    "".join(parts) for count in (1, 2, 3) for parts in product(SYLLABLES, repeat=count)
]
# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = "score predicted kept component_id size copies rate findings blob node row key doc length rank page".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words with a heavily skewed frequency distribution."""
    rng = random.Random(seed)
    sampled_words = [WORDS[int(len(WORDS) ** rng.random()) - 1] for _ in range(words)]
    return " ".join(
        f"{' '.join(sampled_words[start : start + 9]).capitalize()}."
        for start in range(0, words, 9)
    )


# Null, empty, blank, non-ASCII and very long texts, a duplicate text, a duplicate row and a null id.
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "Ünï \U0001f6b2 漢字 é \x00 <|endoftext|> <|ENDOFTEXT|>."),
    (5, prose(5, 40_000)),
    (6, prose(6)),
    (7, prose(6)),
    (-8, prose(8)),
    (-8, prose(8)),
    (None, prose(9)),
]


def documents(spark: SparkSession, records: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    values = [
        (doc_id, text, None, (*source, None)[0], text and len(text) or None)
        for doc_id, text, *source in records
    ]
    return create_df(spark, values, DOCUMENTS_SCHEMA).repartition(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def get_tokenizer_path(filename: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def brute_force_connected_components(
    items: dict[int, object], is_linked: Callable[[object, object], bool]
) -> dict[int, int]:
    """Map each id to the minimum id in its connected component by comparing all pairs."""
    components = {doc_id: doc_id for doc_id in items}
    for left, right in combinations(items, 2):
        if components[left] != components[right] and is_linked(
            items[left], items[right]
        ):
            low, high = sorted((components[left], components[right]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return components
