"""Article feed: validate, dedupe and clean the posts, enrich each body with a
caller-supplied model (summary or sentiment), and export posts as JSON.

Model calls go through ``operators.enrich.enrich_text``: one call per distinct
body, answers stored and reused on reruns, NULL or empty bodies never sent.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import lower_trim
from ledgerloom.operators import clean as C
from ledgerloom.operators import enrich as E
from ledgerloom.operators import load as L
from ledgerloom.operators import validate as V
from ledgerloom.session import run_folder
from ledgerloom.sources.files import import_deliveries
from ledgerloom.sources.tables import read_table

log = logging.getLogger(__name__)

REQUIRED = ["userId", "id", "title", "body"]

# The instruction sent before each article body.
SUMMARY_INSTRUCTION = "Summarize this article in one short sentence:"


def validate_articles(raw: DataFrame) -> None:
    """Required columns (case-sensitive) and a non-empty table; duplicates are logged."""
    V.require_columns(raw, REQUIRED)
    V.require_rows(raw)
    log.info("duplicate article rows: %d", C.duplicate_row_count(raw))


def clean_articles(raw: DataFrame, ingestion_time: datetime) -> DataFrame:
    """Deduped posts with normalized names, a cleaned title, its length and the load time."""
    df = raw.dropDuplicates().transform(C.normalize_names)
    title = lower_trim(F.coalesce(F.col("title"), F.lit("unknown")))
    return df.withColumn("title", title).withColumns({
        "title_length": F.length("title"),
        "ingestion_time": F.lit(ingestion_time).cast("timestamp"),
    })


ARTICLE_SCHEMA = "userId long, id long, title string, body string"


def article_files_import(spark: SparkSession, deliveries: dict[str, str], target: str | None = None) -> DataFrame:
    """Articles delivered as CSV and JSON files (format to folder), in one stored table, without a character changed."""
    return L.load_replace(import_deliveries(spark, deliveries, ARTICLE_SCHEMA), target or run_folder(spark, "imported_articles"))


def summary_prompt(body):
    """The summary instruction, a newline, then the body."""
    return F.concat(F.lit(SUMMARY_INSTRUCTION + "\n"), body)


def articles_enrich_load(spark: SparkSession, folder: str, summarizer: Callable[[], Any],
                         target: str | None = None, answers: str | None = None,
                         ingestion_time: datetime | None = None) -> DataFrame:
    """Validate, clean, summarize every body and replace the enriched table.

    ``answers`` is the stored-answer table shared between runs; by default it
    sits beside the target.
    """
    raw = read_table(spark, folder, "articles")
    validate_articles(raw)
    ingestion_time = ingestion_time or datetime.now(timezone.utc)
    cleaned = clean_articles(raw, ingestion_time)
    target = target or run_folder(spark, "articles")
    answers = answers or target + "_answers"
    prompt = F.when(F.col("body").isNotNull(), summary_prompt(F.col("body")))
    enriched = E.enrich_text(cleaned, prompt, summarizer, "ai_summary string", answers)
    out = enriched.select("userid", "id", "title", "body", "title_length", "ingestion_time", "ai_summary")
    return L.load_replace(out, target)


def article_sentiment(spark: SparkSession, folder: str, classifier: Callable[[], Any],
                      answers: str | None = None) -> DataFrame:
    """Label and score of each deduplicated article body from a caller sentiment model."""
    posts = read_table(spark, folder, "articles").dropDuplicates()
    answers = answers or run_folder(spark, "sentiment_answers")
    scored = E.enrich_text(posts, F.col("body"), classifier, "label string, score double", answers)
    return scored.select("id", "label", "score", "error")


def articles_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated posts as compact JSON objects (keys in table order, NULLs kept)."""
    posts = read_table(spark, folder, "articles").dropDuplicates()
    doc = F.to_json(F.struct("userId", "id", "title", "body"), {"ignoreNullFields": "false"})
    return posts.select("id", doc.alias("json"))


# ---------------------------------------------------------------- expected results, as DuckDB SQL

ARTICLES_JSON_EXPORT_SQL = """
SELECT id, CAST(to_json({'userId': userId, 'id': id, 'title': title, 'body': body}) AS VARCHAR) AS json
FROM (SELECT DISTINCT * FROM articles)
"""
