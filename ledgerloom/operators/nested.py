"""Nested data: flatten structs into columns and split lists into child tables.

Both walk the ``StructType`` on the driver (schemas only) and emit one
``select`` per output table, so the data itself is read and reshaped by
executors in a single pass per table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _leaves(dtype: T.StructType, prefix: list[str]):
    for f in dtype.fields:
        path = prefix + [f.name]
        if isinstance(f.dataType, T.StructType):
            yield from _leaves(f.dataType, path)
        else:
            yield path, f.dataType


def _col(path: list[str]) -> Column:
    c = F.col(f"`{path[0]}`")
    for p in path[1:]:
        c = c.getField(p)
    return c


def nested_field(path: str, default=None) -> Column:
    """A nested field by dotted path (``main.temp``; ``weather.0.description`` takes
    a list element); missing levels, NULLs and short lists give ``default``."""
    parts = path.split(".")
    c = F.col(f"`{parts[0]}`")
    for p in parts[1:]:
        c = F.get(c, int(p)) if p.isdigit() else c.getField(p)
    return c if default is None else F.coalesce(c, F.lit(default))


def flatten_structs(df: DataFrame, sep: str = ".", keep_arrays: bool = True) -> DataFrame:
    """Every nested struct field becomes a top-level column named by its path.

    Fails when two flattened names collide.  Array columns stay as they are
    (or are dropped with ``keep_arrays=False``).
    """
    cols, names = [], []
    for path, dtype in _leaves(df.schema, []):
        if isinstance(dtype, T.ArrayType) and not keep_arrays:
            continue
        name = sep.join(path)
        cols.append(_col(path).alias(name))
        names.append(name)
    if len(set(names)) != len(names):
        raise ValueError(f"flattened column names collide: {names}")
    return df.select(*cols)


def explode_child(df: DataFrame, key: str, path: list[str], value_name: str = "value") -> DataFrame:
    """One ``(key, position, value)`` row per element of a nested list; a NULL or
    empty list gives no row."""
    return df.select(F.col(key).alias("parent_id"), F.posexplode(_col(path)).alias("position", value_name))


def normalize_nested(df: DataFrame, key: str, root: str, sep: str = "__") -> dict[str, DataFrame]:
    """A root table plus one child table per list, recursively.

    Every distinct record gets a ``row_id`` (a hash of its content; exact
    copies of a record collapse into one).  The root holds ``row_id`` and
    every non-list field flattened (``key`` among them).  Each list at path
    ``p`` becomes table ``<root><sep><p joined by sep>`` with ``parent_id``
    (the parent row's id), ``position`` (0-based) and ``child_id`` (a hash of
    parent id, path and position), plus the element -- flattened when it is a
    struct, or as ``value``.  Lists inside list elements become grandchild
    tables keyed by the child's ``child_id``.
    """
    tables: dict[str, DataFrame] = {}
    with_id = df.withColumn("row_id", F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])), 256))
    _normalize(with_id.dropDuplicates(["row_id"]), "row_id", root, sep, tables, is_root=True)
    return tables


def _normalize(df: DataFrame, id_col: str, name: str, sep: str, tables: dict, is_root: bool) -> None:
    scalar_cols, lists = [], []
    skip = {id_col} if is_root else {id_col, "parent_id", "position"}
    for path, dtype in _leaves(df.schema, []):
        if path[0] in skip:
            continue
        if isinstance(dtype, T.ArrayType):
            lists.append((path, dtype))
        else:
            scalar_cols.append(_col(path).alias(sep.join(path)))
    if is_root:
        tables[name] = df.select(F.col(id_col), *scalar_cols)
    else:
        tables[name] = df.select("parent_id", F.col(id_col).alias("child_id"), "position", *scalar_cols)
    for path, dtype in lists:
        child_name = sep.join([name] + path)
        pathtext = ".".join(path)
        exploded = df.select(F.col(id_col).alias("parent_id"), F.posexplode(_col(path)).alias("position", "_elem"))
        child_id = F.sha2(F.concat_ws("|", F.col("parent_id"), F.lit(pathtext), F.col("position").cast("string")), 256)
        exploded = exploded.withColumn("_child_id", child_id)
        if isinstance(dtype.elementType, T.StructType):
            inner = exploded.select("parent_id", "position", "_child_id",
                                    *[F.col("_elem").getField(f.name).alias(f.name) for f in dtype.elementType.fields])
        else:
            inner = exploded.select("parent_id", "position", "_child_id", F.col("_elem").alias("value"))
        _normalize(inner, "_child_id", child_name, sep, tables, is_root=False)
