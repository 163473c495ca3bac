"""Reading the input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditpanel.schema import COUNTED_COLUMNS, LOADED_AT, ROW_ID

#: Types of the export's declarations.  Half precision is only how the issuer stores numbers.
DECLARED_TYPES = {"object": T.StringType(), "int64": T.LongType(), "float16": T.DoubleType()}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``: column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def counted_columns(spark: SparkSession, folder: str) -> list[str]:
    """Columns flagged ``counted`` in ``column_dictionary``, in declared order.

    The dictionary is a fixed-size description of the export (190 rows), so
    reading it to the driver is bounded.
    """
    rows = (read_table(spark, folder, "column_dictionary").where(F.col("counted"))
            .orderBy("position").select("column_name").collect())
    return [r[0] for r in rows] or list(COUNTED_COLUMNS)


def feature_set(spark: SparkSession, folder: str, set_name: str) -> list[str]:
    """Ordered feature names of one named set in ``feature_sets`` (a short list)."""
    rows = (read_table(spark, folder, "feature_sets").where(F.col("set_name") == set_name)
            .select("position", "feature").distinct().orderBy("position").collect())
    return [r["feature"] for r in rows]


def raw_columns(spark: SparkSession, folder: str) -> list[str]:
    """The declared raw layout (customer_ID, S_2, measures) in declared order."""
    rows = read_table(spark, folder, "column_dictionary").orderBy("position").select("column_name").collect()
    return [r[0] for r in rows]


def declared_schema(dictionary: DataFrame) -> T.StructType:
    """The layout of the statement export by its ``column_dictionary``, then row number and load time."""
    rows = dictionary.orderBy("position").select("column_name", "declared_type").collect()
    return T.StructType([*(T.StructField(name, DECLARED_TYPES[kind]) for name, kind in rows),
                         T.StructField(ROW_ID, T.LongType()), T.StructField(LOADED_AT, T.TimestampType())])


def read_statements(spark: SparkSession, folder: str, name: str = "statements") -> DataFrame:
    """A statements table with the declared type of each column, assigned by name.

    A value that does not fit its type ends the job that reads it.
    """
    table = read_table(spark, folder, name)
    declared = declared_schema(read_table(spark, folder, "column_dictionary"))
    types = {f.name: f.dataType for f in declared.fields}
    return table.select(*[F.col(f.name).cast(types[f.name]).alias(f.name)
                          if types.get(f.name, f.dataType) != f.dataType else F.col(f.name) for f in table.schema.fields])
