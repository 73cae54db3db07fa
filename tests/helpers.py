"""Builders for small graphs used by the unit tests."""

from pyspark.sql import types as T

ARC_SCHEMA = T.StructType([
    T.StructField("src", T.StringType()),
    T.StructField("dst", T.StringType()),
    T.StructField("edge_kinds", T.ArrayType(T.StringType())),
    T.StructField("edge_tables", T.ArrayType(T.StringType())),
    T.StructField("edge_table_count", T.IntegerType()),
])


def arcs(spark, rows):
    """rows: (src, dst) or (src, dst, tables) or (src, dst, tables, kinds)."""
    out = []
    for r in rows:
        src, dst = r[0], r[1]
        tables = sorted(r[2]) if len(r) > 2 else []
        kinds = sorted(r[3]) if len(r) > 3 else (["DEPENDENCY"] if tables else ["TRIGGER"])
        out.append((src, dst, kinds, tables, len(tables)))
    return spark.createDataFrame(out, ARC_SCHEMA)


def roots(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "root string")
