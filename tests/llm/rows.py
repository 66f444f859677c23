"""Small tables made up for the tests, with the odd rows every operator must handle."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[str | None], first_id: int = 0, source: str | None = "a") -> DataFrame:
    """A documents table with the given texts, ids counting up from ``first_id``."""
    rows = [(first_id + i, t, "en", source, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in any column, empty and blank texts, a very long text, a repeated row and a repeated id."""
    long_text = " ".join(f"word{i % 977}" for i in range(60_000))
    rows = [
        (1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t ", "en", None, 4), (4, long_text, "en", "a", len(long_text)),
        (5, "One line.\nOne line.\n", "de", "b", 20), (5, "One line.\nOne line.\n", "de", "b", 20), (5, "another text", "de", "b", 12),
        (None, "no id here", "en", "c", 10), (6, "x" * 5000, "fr", "c", 5000), (7, "été 12 👍 ünï", "fr", "c", 12),
    ]
    return spark.createDataFrame(rows, SCHEMA)
