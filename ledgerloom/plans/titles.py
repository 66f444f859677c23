"""Title catalogue: profile and load the raw catalogue, build the typed titles
table and its director, genre and country bridge rows, and answer questions
that join titles to the bridges.

The raw list columns (``director``, ``listed_in``, ``country``) hold
comma-and-space separated names.  ``title_bridges`` splits them into one row
per ``(show_id, kind, value)``; the queries join those rows to the titles on
``show_id``.  Distinct counts per director or country are exact
(``count(DISTINCT show_id)``), which Spark plans as a two-level aggregate, so
no director's titles are gathered in one place.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_name_date
from ledgerloom.operators.clean import int_mean
from ledgerloom.operators import load as L
from ledgerloom.operators import profile as P
from ledgerloom.operators.relational import top_n_per_group
from ledgerloom.session import run_folder
from ledgerloom.sources.tables import read_table

log = logging.getLogger(__name__)

# Bridge kinds and the raw list column each is split from.
BRIDGE_SOURCES = {"director": "director", "genre": "listed_in", "country": "country"}

TITLE_COLUMNS = ["show_id", "type", "title", "director", "cast", "country", "date_added", "release_year", "rating",
                 "duration", "listed_in", "description"]


def typed_titles_of(raw: DataFrame) -> DataFrame:
    """One row per title; ``date_added`` read as an English ``Month d, yyyy`` date."""
    return raw.withColumn("date_added", month_name_date("date_added")).select(*TITLE_COLUMNS)


def typed_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The typed titles table as a lazy plan over the raw catalogue."""
    return typed_titles_of(read_table(spark, folder, "catalog_titles"))


def bridges_of(raw: DataFrame) -> DataFrame:
    """Distinct ``(show_id, kind, value)`` rows from the comma-separated list columns.

    Each piece is trimmed of spaces; empty pieces and NULL lists give no row.
    """
    parts = []
    for kind, col in BRIDGE_SOURCES.items():
        parts.append(raw.select("show_id", F.lit(kind).alias("kind"),
                                F.explode(F.split(F.col(col), ",")).alias("value")))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.withColumn("value", F.trim(F.col("value"))).where(F.col("value") != "").distinct()


def title_bridges(spark: SparkSession, folder: str) -> DataFrame:
    """All bridge rows of the catalogue."""
    return bridges_of(read_table(spark, folder, "catalog_titles"))


def title_bridges_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the director, genre and country bridge tables (one folder per kind)."""
    target = target or run_folder(spark, "title_bridges")
    stored = L.load_replace(title_bridges(spark, folder), target, partition_by=["kind"])
    return stored.select("show_id", "kind", "value")


def _bridge(spark: SparkSession, folder: str, kind: str, name: str) -> DataFrame:
    return title_bridges(spark, folder).where(F.col("kind") == kind).select("show_id", F.col("value").alias(name))


def titles_profile_load(spark: SparkSession, folder: str, target: str | None = None,
                        database_url: str | None = None, database_properties: dict | None = None) -> DataFrame:
    """Profile the raw catalogue, append it with sized text columns, and write the typed titles.

    Side outputs, written as small tables under ``<target>/profile_*``: NULL
    count per column, exact duplicate rows, and the longest value per text
    column.  The lengths size the ``VARCHAR`` columns when the raw table is
    appended to a database (``database_url``); without one the raw table is
    appended to ``<target>/raw``.  Returns the typed titles table.
    """
    from ledgerloom.sources import database

    raw = read_table(spark, folder, "catalog_titles")
    target = target or run_folder(spark, "titles")
    nulls = L.load_replace(P.null_counts(raw), target + "/profile_nulls")
    dups = L.load_replace(P.duplicate_row_count(raw), target + "/profile_duplicates")
    lengths_df = L.load_replace(P.max_text_lengths(raw), target + "/profile_max_lengths")
    lengths = {r["column_name"]: r["max_length"] for r in lengths_df.collect()}
    log.info("catalog nulls=%s duplicate_rows=%s max_lengths=%s",
             {r["column_name"]: r["nulls"] for r in nulls.collect()}, dups.first()["duplicate_rows"], lengths)
    if database_url:
        database.write_database(raw, database_url, "catalog_titles_raw", mode="append",
                                column_types=P.varchar_types(lengths), properties=database_properties)
    else:
        L.load_append(raw, target + "/raw")
    return L.load_replace(typed_titles_of(raw), target + "/titles")


# ---------------------------------------------------------------- queries


def movies(spark: SparkSession, folder: str) -> DataFrame:
    """Typed titles whose type is exactly 'Movie'."""
    return typed_titles(spark, folder).where(F.col("type") == "Movie")


def directors_of_both_types(spark: SparkSession, folder: str) -> DataFrame:
    """Directors with both movies and TV shows, with distinct counts of each."""
    t = typed_titles(spark, folder).select("show_id", "type")
    d = _bridge(spark, folder, "director", "director")
    j = d.join(t, "show_id")
    per = j.groupBy("director").agg(
        F.count_distinct(F.when(F.col("type") == "Movie", F.col("show_id"))).alias("no_of_movies"),
        F.count_distinct(F.when(F.col("type") == "TV Show", F.col("show_id"))).alias("no_of_tv_shows"),
        F.count_distinct("type").alias("_types"))
    return per.where(F.col("_types") > 1).drop("_types")


def top_country_for_genre(spark: SparkSession, folder: str, genre: str = "Comedies") -> DataFrame:
    """The one country with the most distinct movies of a genre; ties by country name."""
    m = movies(spark, folder).select("show_id")
    g = _bridge(spark, folder, "genre", "genre").where(F.col("genre") == genre).select("show_id")
    c = _bridge(spark, folder, "country", "country")
    per = (m.join(g, "show_id").join(c, "show_id").groupBy("country")
           .agg(F.count_distinct("show_id").alias("no_of_movies")))
    return per.orderBy(F.desc("no_of_movies"), F.asc("country")).limit(1)


def top_director_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """For each year titles were added, the director with the most movies (ties to the first name)."""
    m = movies(spark, folder).where(F.col("date_added").isNotNull()).select(
        "show_id", F.year("date_added").alias("date_year"))
    d = _bridge(spark, folder, "director", "director")
    per = m.join(d, "show_id").groupBy("date_year", "director").agg(F.count_distinct("show_id").alias("no_of_movies"))
    best = top_n_per_group(per, ["date_year"], [F.desc("no_of_movies"), F.asc("director")], 1, "_rn")
    return best.select("date_year", "director", "no_of_movies")


def mean_duration_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Mean movie minutes per genre, truncated to an integer."""
    minutes = F.when(F.col("duration").endswith(" min"),
                     F.regexp_replace(F.col("duration"), " min$", "").try_cast("int"))
    m = movies(spark, folder).select("show_id", minutes.alias("minutes"))
    g = _bridge(spark, folder, "genre", "genre")
    per = m.join(g, "show_id").groupBy("genre").agg(
        int_mean("minutes").alias("avg_duration"))
    return per


def directors_of_both_genres(spark: SparkSession, folder: str, a: str = "Comedies", b: str = "Documentaries") -> DataFrame:
    """Directors of movies in both genres, with the distinct count of each."""
    m = movies(spark, folder).select("show_id")
    g = _bridge(spark, folder, "genre", "genre").where(F.col("genre").isin(a, b))
    d = _bridge(spark, folder, "director", "director")
    j = m.join(g, "show_id").join(d, "show_id")
    per = j.groupBy("director").agg(
        F.count_distinct(F.when(F.col("genre") == a, F.col("show_id"))).alias("no_of_comedy"),
        F.count_distinct(F.when(F.col("genre") == b, F.col("show_id"))).alias("no_of_documentaries"))
    return per.where((F.col("no_of_comedy") > 0) & (F.col("no_of_documentaries") > 0))


def genre_title_countries(spark: SparkSession, folder: str, genre: str = "Comedies") -> DataFrame:
    """Distinct (title, country) pairs for titles of a genre."""
    t = typed_titles(spark, folder).select("show_id")
    g = _bridge(spark, folder, "genre", "genre").where(F.col("genre") == genre).select("show_id")
    c = _bridge(spark, folder, "country", "country")
    return t.join(g, "show_id", "left_semi").join(c, "show_id").select("show_id", "country").distinct()


def genres_of_director(spark: SparkSession, folder: str, director: str | None = None) -> DataFrame:
    """Genre rows of the titles one director made, by genre.

    Without a name, the director with the most titles (ties to the first
    name) is checked; the name is found by a scalar subquery.
    """
    d = _bridge(spark, folder, "director", "director")
    if director is None:
        busiest = (d.groupBy("director").agg(F.count_distinct("show_id").alias("n"))
                   .orderBy(F.desc("n"), F.asc("director")).limit(1).select("director"))
        name = busiest.scalar()
    else:
        name = F.lit(director)
    mine = d.where(F.col("director") == name).select("show_id")
    g = _bridge(spark, folder, "genre", "genre")
    return g.join(mine, "show_id", "left_semi").select("show_id", "genre").orderBy("genre", "show_id")


def titles_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct non-NULL values per column of the raw catalogue."""
    return P.distinct_counts(read_table(spark, folder, "catalog_titles"))


# ---------------------------------------------------------------- expected results, as DuckDB SQL

# Typed titles and bridge rows over catalog_titles.
TITLES_SQL = """
WITH titles AS (
  SELECT show_id, type, title, director, "cast", country,
         CAST(try_strptime(trim(date_added), '%B %-d, %Y') AS DATE) AS date_added,
         release_year, rating, duration, listed_in, description
  FROM catalog_titles
),
bridges AS (
  SELECT DISTINCT show_id, kind, value FROM (
    SELECT show_id, 'director' AS kind, trim(unnest(string_split(director, ','))) AS value FROM catalog_titles
    UNION ALL
    SELECT show_id, 'genre', trim(unnest(string_split(listed_in, ','))) FROM catalog_titles
    UNION ALL
    SELECT show_id, 'country', trim(unnest(string_split(country, ','))) FROM catalog_titles
  ) WHERE value <> ''
),
directors AS (SELECT show_id, value AS director FROM bridges WHERE kind = 'director'),
genres AS (SELECT show_id, value AS genre FROM bridges WHERE kind = 'genre'),
countries AS (SELECT show_id, value AS country FROM bridges WHERE kind = 'country'),
movies AS (SELECT * FROM titles WHERE type = 'Movie')
"""

TITLES_PROFILE_LOAD_SQL = TITLES_SQL + "SELECT * FROM titles"

TITLE_BRIDGES_SQL = TITLES_SQL + "SELECT show_id, kind, value FROM bridges"

DIRECTORS_OF_BOTH_TYPES_SQL = TITLES_SQL + """
SELECT d.director,
       count(DISTINCT CASE WHEN t.type = 'Movie' THEN t.show_id END) AS no_of_movies,
       count(DISTINCT CASE WHEN t.type = 'TV Show' THEN t.show_id END) AS no_of_tv_shows
FROM directors d JOIN titles t ON d.show_id = t.show_id
GROUP BY d.director HAVING count(DISTINCT t.type) > 1
"""

TOP_COUNTRY_FOR_GENRE_SQL = TITLES_SQL + """
SELECT c.country, count(DISTINCT m.show_id) AS no_of_movies
FROM movies m JOIN genres g ON m.show_id = g.show_id JOIN countries c ON m.show_id = c.show_id
WHERE g.genre = 'Comedies'
GROUP BY c.country ORDER BY no_of_movies DESC, c.country LIMIT 1
"""

TOP_DIRECTOR_PER_YEAR_SQL = TITLES_SQL + """
SELECT CAST(date_year AS INTEGER) AS date_year, director, no_of_movies FROM (
  SELECT date_year, director, no_of_movies,
         row_number() OVER (PARTITION BY date_year ORDER BY no_of_movies DESC, director) AS rn
  FROM (SELECT year(m.date_added) AS date_year, d.director, count(DISTINCT m.show_id) AS no_of_movies
        FROM movies m JOIN directors d ON m.show_id = d.show_id
        WHERE m.date_added IS NOT NULL GROUP BY 1, 2)
) WHERE rn = 1
"""

MEAN_DURATION_BY_GENRE_SQL = TITLES_SQL + """
SELECT g.genre,
       CAST(sum(CASE WHEN m.duration LIKE '% min' THEN TRY_CAST(replace(m.duration, ' min', '') AS INTEGER) END)
            // count(CASE WHEN m.duration LIKE '% min' THEN TRY_CAST(replace(m.duration, ' min', '') AS INTEGER) END)
            AS BIGINT) AS avg_duration
FROM movies m JOIN genres g ON m.show_id = g.show_id
GROUP BY g.genre
"""

DIRECTORS_OF_BOTH_GENRES_SQL = TITLES_SQL + """
SELECT director, no_of_comedy, no_of_documentaries FROM (
  SELECT d.director,
         count(DISTINCT CASE WHEN g.genre = 'Comedies' THEN m.show_id END) AS no_of_comedy,
         count(DISTINCT CASE WHEN g.genre = 'Documentaries' THEN m.show_id END) AS no_of_documentaries
  FROM movies m JOIN genres g ON m.show_id = g.show_id JOIN directors d ON m.show_id = d.show_id
  WHERE g.genre IN ('Comedies', 'Documentaries')
  GROUP BY d.director
) WHERE no_of_comedy > 0 AND no_of_documentaries > 0
"""

GENRE_TITLE_COUNTRIES_SQL = TITLES_SQL + """
SELECT DISTINCT c.show_id, c.country FROM countries c
WHERE c.show_id IN (SELECT show_id FROM genres WHERE genre = 'Comedies')
  AND c.show_id IN (SELECT show_id FROM titles)
"""

GENRES_OF_DIRECTOR_SQL = TITLES_SQL + """
SELECT show_id, genre FROM genres
WHERE show_id IN (SELECT show_id FROM directors WHERE director = (
  SELECT director FROM directors GROUP BY director ORDER BY count(DISTINCT show_id) DESC, director LIMIT 1))
"""

TITLES_DISTINCT_COUNTS_SQL = """
SELECT column_name, distinct_values FROM (
  SELECT 'show_id' AS column_name, count(DISTINCT show_id) AS distinct_values FROM catalog_titles
  UNION ALL SELECT 'type', count(DISTINCT type) FROM catalog_titles
  UNION ALL SELECT 'title', count(DISTINCT title) FROM catalog_titles
  UNION ALL SELECT 'director', count(DISTINCT director) FROM catalog_titles
  UNION ALL SELECT 'cast', count(DISTINCT "cast") FROM catalog_titles
  UNION ALL SELECT 'country', count(DISTINCT country) FROM catalog_titles
  UNION ALL SELECT 'date_added', count(DISTINCT date_added) FROM catalog_titles
  UNION ALL SELECT 'release_year', count(DISTINCT release_year) FROM catalog_titles
  UNION ALL SELECT 'rating', count(DISTINCT rating) FROM catalog_titles
  UNION ALL SELECT 'duration', count(DISTINCT duration) FROM catalog_titles
  UNION ALL SELECT 'listed_in', count(DISTINCT listed_in) FROM catalog_titles
  UNION ALL SELECT 'description', count(DISTINCT description) FROM catalog_titles
)
"""
