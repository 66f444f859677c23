"""Call list cleanup: dedupe the contact list, clean surnames and phones, split
addresses, normalize flags, blank missing values, keep contactable rows and
renumber them.

Everything up to the renumbering is per row (built-in expressions in one
projection).  The final 0-based row index comes from ``reindex``, which ranks
across range partitions instead of one global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import normalize_flag, normalize_phone, split_part_or_null, strip_chars
from ledgerloom.operators.relational import reindex
from ledgerloom.sources.tables import read_table

# Characters stripped from either end of a surname.
SURNAME_JUNK = "123._/"

CALL_COLUMNS = ["customer_id", "first_name", "last_name", "phone_number", "street_address", "state", "zip_code",
                "paying_customer", "do_not_contact"]


def clean_contacts(raw: DataFrame) -> DataFrame:
    """Per-row cleaning, up to and including the contactable filter."""
    df = raw.dropDuplicates().drop("not_useful_column")
    shaped = df.select(
        "customer_id", "first_name",
        strip_chars("last_name", SURNAME_JUNK).alias("last_name"),
        normalize_phone("phone_number").alias("phone_number"),
        split_part_or_null("address", ",", 0, 3).alias("street_address"),
        split_part_or_null("address", ",", 1, 3).alias("state"),
        split_part_or_null("address", ",", 2, 3).alias("zip_code"),
        normalize_flag("paying_customer").alias("paying_customer"),
        normalize_flag("do_not_contact").alias("do_not_contact"),
    )
    blanked = shaped.select("customer_id", *[
        F.when(F.col(c).isNull() | (F.col(c) == "N/a"), F.lit("")).otherwise(F.col(c)).alias(c)
        for c in CALL_COLUMNS[1:]
    ])
    return blanked.where((F.col("do_not_contact") != "Y") & (F.col("phone_number") != ""))


def call_list_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned call list with a 0-based ``row_index`` by customer id."""
    cleaned = clean_contacts(read_table(spark, folder, "contact_list"))
    return reindex(cleaned, ["customer_id"], "row_index").select(*CALL_COLUMNS, "row_index")


# ---------------------------------------------------------------- expected results, as DuckDB SQL

CALL_LIST_CLEANUP_SQL = """
WITH d AS (SELECT DISTINCT * FROM contact_list),
s AS (
  SELECT customer_id, first_name,
         trim(last_name, '123._/') AS last_name,
         regexp_replace(phone_number, '[^a-zA-Z0-9]', '', 'g') AS digits,
         string_split(address, ',') AS parts,
         CASE paying_customer WHEN 'Yes' THEN 'Y' WHEN 'No' THEN 'N' ELSE paying_customer END AS paying_customer,
         CASE do_not_contact WHEN 'Yes' THEN 'Y' WHEN 'No' THEN 'N' ELSE do_not_contact END AS do_not_contact
  FROM d
),
p AS (
  SELECT customer_id, first_name, last_name,
         CASE WHEN digits IS NULL OR digits IN ('', 'Na') THEN ''
              ELSE substr(digits, 1, 3) || '-' || substr(digits, 4, 3) || '-' || substr(digits, 7, 4) END AS phone_number,
         parts[1] AS street_address, parts[2] AS state,
         CASE WHEN len(parts) >= 3 THEN array_to_string(parts[3:], ',') END AS zip_code,
         paying_customer, do_not_contact
  FROM s
),
b AS (
  SELECT customer_id,
         CASE WHEN first_name IS NULL OR first_name = 'N/a' THEN '' ELSE first_name END AS first_name,
         CASE WHEN last_name IS NULL OR last_name = 'N/a' THEN '' ELSE last_name END AS last_name,
         CASE WHEN phone_number IS NULL OR phone_number = 'N/a' THEN '' ELSE phone_number END AS phone_number,
         CASE WHEN street_address IS NULL OR street_address = 'N/a' THEN '' ELSE street_address END AS street_address,
         CASE WHEN state IS NULL OR state = 'N/a' THEN '' ELSE state END AS state,
         CASE WHEN zip_code IS NULL OR zip_code = 'N/a' THEN '' ELSE zip_code END AS zip_code,
         CASE WHEN paying_customer IS NULL OR paying_customer = 'N/a' THEN '' ELSE paying_customer END AS paying_customer,
         CASE WHEN do_not_contact IS NULL OR do_not_contact = 'N/a' THEN '' ELSE do_not_contact END AS do_not_contact
  FROM p
)
SELECT *, row_number() OVER (ORDER BY customer_id) - 1 AS row_index FROM b
WHERE do_not_contact <> 'Y' AND phone_number <> ''
"""
