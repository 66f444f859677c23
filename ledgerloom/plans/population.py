"""Population sheet: profile the country table and report the largest and
smallest countries, correlations, continent means per census year and the
numbers behind a box plot of every numeric column.

The sheet is wide (one population column per census year); the year-based
reports unpivot it to ``(country, year, population)`` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import profile as P
from ledgerloom.sources.tables import read_table

# Census years with a population column, oldest first.
CENSUS_YEARS = [1970, 1980, 1990, 2000, 2010, 2015, 2020, 2022]


def population_top_bottom(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k most and k least populous countries in 2022 (ties by country name)."""
    t = (read_table(spark, folder, "country_population").where(F.col("population_2022").isNotNull())
         .select(F.col("country_territory").alias("country"), "population_2022"))
    top = t.orderBy(F.desc("population_2022"), F.asc("country")).limit(k).withColumn("side", F.lit("top"))
    bottom = t.orderBy(F.asc("population_2022"), F.asc("country")).limit(k).withColumn("side", F.lit("bottom"))
    return top.unionByName(bottom).select("side", "country", "population_2022")


def countries_matching_continent(spark: SparkSession, folder: str, pattern: str = "Oceania") -> DataFrame:
    """Countries in whose continent the regular expression matches anywhere; case matters and NULL never matches."""
    return read_table(spark, folder, "country_population").where(F.col("continent").rlike(pattern))


def by_year(df: DataFrame) -> DataFrame:
    """``(continent, country, year, population)`` rows from the wide sheet."""
    return df.select("continent", "country_territory", F.explode(F.array(*[
        F.struct(F.lit(y).alias("year"), F.col(f"population_{y}").alias("population")) for y in CENSUS_YEARS
    ])).alias("x")).select("continent", "country_territory", "x.*")


def population_continent_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean population per continent for each census year (NULL continents dropped)."""
    t = read_table(spark, folder, "country_population").where(F.col("continent").isNotNull())
    return (by_year(t).groupBy("year", "continent").agg(F.avg("population").alias("mean_population"))
            .select(F.col("year").cast("int").alias("year"), "continent", "mean_population"))


def population_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, IQR and whiskers of every numeric column of the sheet."""
    t = read_table(spark, folder, "country_population")
    return P.box_stats(t, P.numeric_columns(t))


def population_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole exploration as one long table ``(section, item, metric, value)``.

    Sections: ``overview`` (rows and columns), ``nulls`` and ``distinct`` per
    column, ``describe`` per numeric column, ``top``/``bottom`` countries,
    ``correlation`` per pair of numeric columns, ``continent_mean`` per
    continent and year, and ``box`` statistics per numeric column.
    """
    t = read_table(spark, folder, "country_population")
    numeric = P.numeric_columns(t)
    pieces = [
        t.agg(F.count(F.lit(1)).alias("v")).select(F.lit("overview").alias("section"), F.lit("table").alias("item"),
                                                   F.lit("rows").alias("metric"), F.col("v").cast("double").alias("value")),
        spark.createDataFrame([("overview", "table", "columns", float(len(t.columns)))],
                              "section string, item string, metric string, value double"),
        P.null_counts(t).select(F.lit("nulls"), "column_name", F.lit("nulls"), F.col("nulls").cast("double")),
        P.distinct_counts(t).select(F.lit("distinct"), "column_name", F.lit("distinct"),
                                    F.col("distinct_values").cast("double")),
        P.describe_numeric(t).unpivot(["column_name"], ["count", "mean", "std", "min", "p25", "p50", "p75", "max"],
                                      "metric", "value").select(F.lit("describe"), "column_name", "metric",
                                                                F.col("value").cast("double")),
        population_top_bottom(spark, folder).select("side", "country", F.lit("population_2022"),
                                                    F.col("population_2022").cast("double")),
        P.correlation_matrix(t, numeric).select(F.lit("correlation"), "column_a", "column_b", "corr"),
        population_continent_means(spark, folder).select(F.lit("continent_mean"), "continent",
                                                         F.col("year").cast("string"), "mean_population"),
        P.box_stats(t, numeric).unpivot(["column_name"], ["q1", "median", "q3", "iqr", "lower_whisker",
                                                          "upper_whisker"], "metric", "value")
        .select(F.lit("box"), "column_name", "metric", F.col("value").cast("double")),
    ]
    out = pieces[0]
    for p in pieces[1:]:
        out = out.union(p.toDF("section", "item", "metric", "value"))
    return out


# ---------------------------------------------------------------- expected results, as DuckDB SQL

POPULATION_TOP_BOTTOM_SQL = """
(SELECT 'top' AS side, country_territory AS country, population_2022 FROM country_population
 WHERE population_2022 IS NOT NULL ORDER BY population_2022 DESC, country_territory LIMIT 5)
UNION ALL
(SELECT 'bottom', country_territory, population_2022 FROM country_population
 WHERE population_2022 IS NOT NULL ORDER BY population_2022, country_territory LIMIT 5)
"""

POPULATION_CONTINENT_MEANS_SQL = " UNION ALL ".join(
    f"SELECT {y} AS year, continent, avg(population_{y}) AS mean_population FROM country_population "
    f"WHERE continent IS NOT NULL GROUP BY continent"
    for y in CENSUS_YEARS
)

_BOX_COLUMNS = ["rank"] + [f"population_{y}" for y in reversed(CENSUS_YEARS)] + [
    "area_km2", "density_per_km2", "growth_rate", "world_population_percentage"]

POPULATION_BOX_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, q1, med AS median, q3, q3 - q1 AS iqr,
       (SELECT CAST(min({c}) AS DOUBLE) FROM country_population WHERE {c} >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       (SELECT CAST(max({c}) AS DOUBLE) FROM country_population WHERE {c} <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
       FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS med, quantile_cont({c}, 0.75) AS q3
             FROM country_population)"""
    for c in _BOX_COLUMNS
)

COUNTRIES_MATCHING_CONTINENT_SQL = "SELECT * FROM country_population WHERE regexp_matches(continent, 'Oceania')"
