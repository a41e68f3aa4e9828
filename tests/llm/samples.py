"""Small sample inputs shared by the corpus tests. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCS = "doc_id long, text string"

# Column names that operators use internally.
CONFLICTING_COLUMNS = (
    "spans ids offsets digest size score lines count locator length start kept".split()
)


def documents(spark: SparkSession, texts: list | dict) -> DataFrame:
    """Create a multi-partition document DataFrame with extra columns to expose name collisions."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return (
        create_df(spark, DOCS, rows)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x")))
    )


def generate_text(seed: int, word_count: int) -> str:
    rng = random.Random(seed)
    syllables = "an ber ci do en fa go hu in ké lo mi ñu or pa qui ro ßa tu ver".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(word_count)
    )
