"""Types that hold what every version of a feed sends, and the way into them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Number types, each of which holds the ones before it. Only whole numbers beyond 2**53 lose digits as double.
NUMBERS = (T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType(), T.FloatType(), T.DoubleType())
NESTED = (T.StructType, T.ArrayType, T.MapType)


def common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The narrowest type for values of both types.

    Structs keep the fields of both, arrays and maps widen what they hold, and a type
    without values gives way to any other. Types with nothing in common become text.
    """
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        known = {f.name: f.dataType for f in b.fields}
        both = [T.StructField(f.name, common_type(f.dataType, known.pop(f.name, T.NullType()))) for f in a.fields]
        return T.StructType([*both, *(T.StructField(name, dtype) for name, dtype in known.items())])
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(common_type(a.elementType, b.elementType))
    if isinstance(a, T.MapType) and isinstance(b, T.MapType):
        return T.MapType(common_type(a.keyType, b.keyType), common_type(a.valueType, b.valueType))
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    if a in NUMBERS and b in NUMBERS:
        wider = max(a, b, key=NUMBERS.index)
        return T.DoubleType() if wider == T.FloatType() else wider
    if {a, b} == {T.DateType(), T.TimestampType()}:
        return T.TimestampType()
    return T.StringType()


def as_type(column: Column, source: T.DataType, target: T.DataType) -> Column:
    """A column of type ``source`` as ``target``, a type that ``common_type`` made from it; nested values as text are JSON."""
    if source == target:
        return column
    if isinstance(source, T.StructType) and isinstance(target, T.StructType):
        known = {f.name: f.dataType for f in source.fields}
        fields = [(as_type(column.getField(f.name), known[f.name], f.dataType) if f.name in known else F.lit(None).cast(f.dataType)).alias(f.name)
                  for f in target.fields]
        return F.when(column.isNotNull(), F.struct(*fields))
    if isinstance(source, T.ArrayType) and isinstance(target, T.ArrayType):
        return F.transform(column, lambda element: as_type(element, source.elementType, target.elementType))
    if isinstance(source, NESTED) and isinstance(target, T.StringType):
        return F.to_json(column)
    return column.cast(target)


def union_snapshots(*dfs: DataFrame) -> DataFrame:
    """All rows of all parts, by column name, repeats included.

    Parts may differ in their columns, nested fields and types: what a part lacks is
    null in its rows, and differing types widen to their common type.
    """
    schema = reduce(common_type, [df.schema for df in dfs])
    parts = []
    for df in dfs:
        known = {f.name: f.dataType for f in df.schema.fields}
        parts.append(df.select(*((as_type(F.col(f"`{f.name}`"), known[f.name], f.dataType) if f.name in known
                                  else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields)))
    return reduce(DataFrame.unionByName, parts)
