"""Loading records whose shape changed into a table that has a schema.

The records are JSON objects, so every key names a column and every value shows
its own type.  One pass over them finds which types each key holds; the table's
columns then widen as far as the values need, and new keys become new columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import validate as V
from ledgerloom.operators.load import ContractViolation

#: A number outside of quotes, with all that stands between it and the one before.
NUMBER = r'\G((?:[^"\-0-9]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+\-]*+)'
VALUES = "SELECT key, texts[key] AS text, schema_of_variant(value) AS shape FROM {records}, LATERAL variant_explode(parsed)"
WHOLE_NUMBERS = {"tinyint", "smallint", "int", "bigint"}


def common_type(types: Iterable[str]) -> str:
    """The narrowest of boolean, bigint, double and string that holds values of all given types; without any, string."""
    wanted = {"bigint" if t in WHOLE_NUMBERS else "double" if t == "float" else t for t in types}
    if len(wanted) == 1:
        return wanted.pop()
    return "double" if wanted == {"bigint", "double"} else "string"


def texts_of(column: str) -> Column:
    """The values of a JSON object as text, by key: numbers as written, lists and objects as JSON."""
    plain, quoted = (F.from_json(record, "map<string,string>") for record in (F.col(column), F.regexp_replace(column, NUMBER, '$1"$2"')))
    return F.map_zip_with(plain, quoted, lambda key, text, number: F.when(text.rlike(r"^[\[{]"), text).otherwise(number))


def record_types(records: DataFrame, column: str) -> dict[str, set[str]]:
    """The types that the non-null values of each key have: boolean, bigint, double or string.

    A number with a point or an exponent is a double; a whole number that
    bigint can't hold, a list and an object are text as written.
    """
    parsed = records.select(F.parse_json(column).alias("parsed"), texts_of(column).alias("texts"))
    shape, text = F.col("shape"), F.col("text")
    number = F.when(text.rlike("[.eE]"), "double").when(text.try_cast("bigint").isNotNull(), "bigint").otherwise("string")
    other = shape.rlike("^(STRING|OBJECT|ARRAY)")
    kind = F.when(shape == "VOID", None).when(shape == "BOOLEAN", "boolean").when(other, "string").otherwise(number)
    found = records.sparkSession.sql(VALUES, records=parsed).groupBy("key").agg(F.collect_set(kind).alias("types"))
    return {row.key: set(row.types) for row in found.collect()}  # one row per column of the table to be


def replace_by_records(table: DataFrame, records: DataFrame, key: str, column: str, frozen: Iterable[str] = ()) -> DataFrame:
    """``table`` after each record in ``column`` replaced the whole row of its ``key``, or added one.

    A key of a record that is missing or null gives NULL.  A column's type is
    the narrowest that holds its known type and all new values; where that is
    text, values stay as written.  ``frozen`` may name ``columns`` (no new ones)
    and ``data_type`` (no other types); records that break this, and texts that
    are no JSON objects, are refused before anything can be written.
    ``records`` has one row per key.
    """
    is_object = F.coalesce(F.schema_of_variant(F.try_parse_json(column)).startswith("OBJECT"), F.lit(False))
    V.gate(V.check_rules(records, {"not_a_json_object": ~is_object}))
    known = {f.name: f.dataType.simpleString() for f in table.schema}
    seen = {name: types for name, types in record_types(records, column).items() if name != key}
    types = {name: common_type({*([known[name]] if name in known else []), *seen.get(name, ())}) if seen.get(name) or name not in known else known[name]
             for name in [*known, *sorted(seen.keys() - known.keys())]}
    changes = {"columns": sorted(types.keys() - known.keys()), "data_type": sorted(n for n in known if types[n] != known[n])}
    broken = {what: names for what, names in changes.items() if names and what in set(frozen)}
    if broken:
        raise ContractViolation(f"the records need changes to a frozen schema: {broken}")
    texts = records.select(key, texts_of(column).alias("texts"))
    new = texts.select(*[F.col(key) if name == key else F.col("texts")[name].cast(kind).alias(name) for name, kind in types.items()])
    kept = table.join(records.select(key), key, "left_anti")
    return kept.select(*[F.col(f"`{n}`").cast(t).alias(n) if n in known else F.lit(None).cast(t).alias(n) for n, t in types.items()]).unionByName(new)
