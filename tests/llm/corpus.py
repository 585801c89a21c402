"""Synthetic text and DataFrame helpers for the corpus tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """key row order block rank count first run runs fingerprint mask component links shard
    slot position score keep words window anchors host path lines part vector offset weight"""

_SYLLABLES = "an ber ci dor el fu gan hi ör ka lé mo nu pra res sto ti ven".split()
_FUNCTION_WORDS = "a of to in the and is it".split()


def words(rng: Random, count: int) -> list[str]:
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_prose(rng: Random, num_sentences: int) -> str:
    sentences = (" ".join(words(rng, rng.randint(5, 15))) for _ in range(num_sentences))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in CONFLICTING_COLUMNS.split() if name not in df.columns
    ]
    return df.select(
        "*", *(lit("extra").alias(name) for name in [*extra_columns, "a.b"])
    )


def make_documents_df(
    spark: SparkSession, records: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with internal names."""
    return with_conflicting_columns(make_df(spark, records, schema).repartition(3))
