"""Schema-driven reshaping of nested documents into flat tables.

All operators walk the ``StructType`` of the input on the driver (schema only,
never data) and emit one ``select`` per output table, so every table is a
narrow projection or generator over its parent: no shuffle, full codegen.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantlens.functions.derive import json_has_key
from tenantlens.operators.schemas import as_type


def conform(df: DataFrame, schema: T.StructType,
            renames: Mapping[str, str] | None = None) -> DataFrame:
    """Select, rename, order and cast to ``schema``.

    ``renames`` maps output names to input names. Missing input fields become
    typed nulls, values that do not fit the type become null, extra fields go.
    """
    renames = dict(renames or {})
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        src = renames.get(field.name, field.name)
        if src in present:
            col = F.col(f"`{src}`")
            if df.schema[src].dataType != field.dataType:
                col = col.try_cast(field.dataType)
            cols.append(col.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def normalize_types(df: DataFrame) -> DataFrame:
    """Dates become timestamps and small integers become bigint."""
    small = (T.ByteType, T.ShortType, T.IntegerType)
    changes = {}
    for field in df.schema.fields:
        if isinstance(field.dataType, T.DateType):
            changes[field.name] = F.col(f"`{field.name}`").cast("timestamp")
        elif isinstance(field.dataType, small):
            changes[field.name] = F.col(f"`{field.name}`").cast("bigint")
    return df.withColumns(changes) if changes else df


def _struct_leaves(dtype: T.StructType, path: list[str]) -> list[tuple[list[str], T.DataType]]:
    leaves = []
    for field in dtype.fields:
        p = path + [field.name]
        if isinstance(field.dataType, T.StructType):
            leaves.extend(_struct_leaves(field.dataType, p))
        else:
            leaves.append((p, field.dataType))
    return leaves


def _path_col(path: Sequence[str]) -> Column:
    col = F.col(f"`{path[0]}`")
    for name in path[1:]:
        col = col.getField(name)
    return col


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Struct leaves become ``a_b_c`` columns; arrays and maps stay as they are.

    Raises ``ValueError`` when two leaves would get one name.
    """
    leaves = _struct_leaves(df.schema, [])
    names = [sep.join(p) for p, _ in leaves]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"flattened names collide: {dupes}")
    return df.select(*[_path_col(p).alias(n) for (p, _), n in zip(leaves, names)])


def project_scalars(df: DataFrame, struct_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Lifts a struct column's scalar fields; nested structs, arrays and maps are dropped."""
    dtype = df.schema[struct_col].dataType
    nested = (T.StructType, T.ArrayType, T.MapType)
    fields = [f.name for f in dtype.fields if not isinstance(f.dataType, nested)]
    return df.select(*keep, *[F.col(struct_col).getField(f).alias(f) for f in fields])


def project_leaves(df: DataFrame, child: str, keep: Sequence[str] = ()) -> DataFrame:
    """Selects the columns in ``keep`` and a struct column's leaves by short name.

    Of leaves that share a name (letter case aside) the least nested one has it. The
    others, and those named like a kept column, become ``<child>_<path>``, so no value
    is overwritten.
    """
    leaves = [path for path, _ in _struct_leaves(df.schema[child].dataType, [child])]
    taken = {name.lower() for name in keep}
    names = {}
    for path in sorted(leaves, key=len):
        name = path[-1] if path[-1].lower() not in taken else "_".join(path)
        while name.lower() in taken:
            name = f"{child}_{name}"
        taken.add(name.lower())
        names[tuple(path)] = name
    return df.select(*(F.col(f"`{name}`") for name in keep), *(_path_col(path).alias(names[tuple(path)]) for path in leaves))


def flatten(df: DataFrame, explode_outer: bool = True, explode_pos: bool = True,
            name: str = "root", sep: str = "_") -> dict[str, DataFrame]:
    """Decomposes a nested frame into a family of flat tables.

    The root table holds every scalar and struct leaf. Each array (or map) at
    flattened path ``p`` gives a child table ``<parent>_<p>`` with ``p_pos`` and
    the element (struct elements flattened; map entries as ``p_key``/``p_value``),
    repeating every scalar of its parent except ``*_pos`` columns. Sibling
    arrays go to separate tables, so rows are never multiplied across them.
    With ``explode_outer`` a null or empty array keeps one row with null
    position and value. Raises ``ValueError`` when two tables get one name.
    """
    family: dict[str, DataFrame] = {}

    def add(table: str, frame: DataFrame) -> None:
        if table in family:
            raise ValueError(f"two tables named {table!r}")
        family[table] = frame

    def walk(frame: DataFrame, table: str) -> None:
        flat = flatten_structs(frame, sep)
        nested = {f.name for f in flat.schema.fields if isinstance(f.dataType, (T.ArrayType, T.MapType))}
        scalars = [c for c in flat.columns if c not in nested]
        add(table, flat.select(*[F.col(f"`{c}`") for c in scalars]))
        carried = [F.col(f"`{c}`") for c in scalars if not c.endswith(f"{sep}pos")]
        for col_name in sorted(nested):
            dtype = flat.schema[col_name].dataType
            src = F.col(f"`{col_name}`")
            if isinstance(dtype, T.MapType):
                gen = (F.posexplode_outer if explode_outer else F.posexplode)(src)
                outs = [f"{col_name}{sep}pos", f"{col_name}{sep}key", f"{col_name}{sep}value"]
                child = flat.select(*carried, gen.alias(*outs))
                if not explode_pos:
                    child = child.drop(outs[0])
            else:
                if explode_pos:
                    gen = (F.posexplode_outer if explode_outer else F.posexplode)(src)
                    child = flat.select(*carried, gen.alias(f"{col_name}{sep}pos", col_name))
                else:
                    gen = (F.explode_outer if explode_outer else F.explode)(src)
                    child = flat.select(*carried, gen.alias(col_name))
            walk(child, f"{table}{sep}{col_name}")

    walk(df, name)
    return family


def explode_child(df: DataFrame, column: str, parent_keys: Sequence[str | Column]) -> DataFrame:
    """One row per non-null element of an array column, its struct leaves lifted by short name.

    ``parent_keys`` are carried onto every row. A column the input does not
    have gives an empty table of the parent keys.
    """
    keys = [F.col(k) if isinstance(k, str) else k for k in parent_keys]
    if column not in df.columns:
        return df.select(*keys).limit(0)
    exploded = df.select(*keys, F.explode(F.col(column)).alias(column)).where(F.col(column).isNotNull())
    if isinstance(df.schema[column].dataType.elementType, T.StructType):
        return project_leaves(exploded, column, exploded.columns[:-1])
    return exploded


def array_fields(dtype: T.StructType) -> list[str]:
    """Names of the array-typed fields of a struct type, in schema order."""
    return [f.name for f in dtype.fields if isinstance(f.dataType, T.ArrayType)]


def unpivot_positions(df: DataFrame, ids: Sequence[str], array_col: str,
                      pos_name: str = "position", value_name: str = "value") -> DataFrame:
    """Melts an array into (ids..., position, value) rows, one per element."""
    return df.select(*ids, F.posexplode(F.col(array_col)).alias(pos_name, value_name))


def unpivot_fields(df: DataFrame, ids: Sequence[str], struct_col: str,
                   field_name: str = "field", value_name: str = "value") -> DataFrame:
    """Melts a struct into (ids..., field, value) rows, one per field, nulls included.

    Fields differ in type, so values are text; nested ones are JSON.
    """
    pairs = [F.struct(F.lit(f.name).alias(field_name), as_type(F.col(struct_col).getField(f.name), f.dataType, T.StringType()).alias(value_name))
             for f in df.schema[struct_col].dataType.fields]
    return df.select(*ids, F.inline(F.array(*pairs)))


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Keeps rows whose key is neither null nor empty text."""
    return df.where(F.col(key).isNotNull() & (F.col(key) != ""))


def filter_has_key(df: DataFrame, text_col: str, key: str) -> DataFrame:
    """Rows whose JSON text holds an object member ``key`` at any depth."""
    return df.where(json_has_key(text_col, key))
