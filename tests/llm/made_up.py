"""Synthetic test documents, including edge cases."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import table

# Names that collide with the operators' internal columns, or that Spark parses as a nested field.
CLASHING_NAMES = """
    block bucket commit component count digest fingerprint first fold found key label meta.url n
    node offset original part place rank row salt score segment shard speaker start statistics value
""".split()


def generate_text(seed: int, n_words: int, topic: str = "") -> str:
    """Generate sentences of random words, about a third prefixed with ``topic`` if given."""
    rng = random.Random(seed)
    syllables = ["ba", "co", "di", "fu", "ge", "lo", "mi", "né", "po", "ru", "sa", "ti"]

    def generate_word() -> str:
        if topic and rng.random() < 1 / 3:
            return topic + rng.choice(syllables)
        return "".join(rng.choices(syllables, k=rng.randint(1, 4)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=n_words)
    return "".join(generate_word() + separator for separator in separators).strip()


EDGE_CASE_DOCUMENTS = [
    (-7, "A negative id, and  two   spaces"),
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "ÉTÉ été \u00a0\u2003 漢字 \U0001f600 \x00 it's <|endoftext|> ###"),
    (6, generate_text(6, 60_000)),
    (7, "x" * 20_000),
    (8, generate_text(8, 50)),
    (8, generate_text(8, 50)),
    (9, generate_text(8, 50)),
    (2**40, generate_text(9, 400)),
    (None, "a row without an id"),
]
DOCUMENTS_WITH_IDS = [
    (doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS if doc_id is not None
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal names, and coalesce to 3 partitions."""
    extra_columns = {
        name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns
    }
    return df.withColumns(extra_columns).coalesce(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with extra columns to test for name collisions."""
    return with_clashing_columns(table(spark, "doc_id long, text string", rows))
