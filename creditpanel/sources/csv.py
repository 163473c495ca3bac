"""Headed CSV, read with types by column name.

Spark applies a CSV schema by position; exports are typed by *name*.  So the
typed reader takes every field as text, turns the missing-value tokens into
NULL, and casts each column by its name with a strict (ANSI) cast, so an
unparseable number fails the read instead of silently becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field texts read as a missing number.
MISSING_TOKENS = ["", "NA", "NaN", "nan", "null"]
# Field texts read as infinities.
POSITIVE_INF = ["inf", "+inf", "Infinity", "+Infinity"]
NEGATIVE_INF = ["-inf", "-Infinity"]

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
#: Files with line breaks inside fields cannot be split between tasks, so they are kept small.
RECORDS_PER_FILE = 100_000
#: An unquoted empty field is NULL and a quoted one is an empty text: no field holds the NULL mark.
_EXACT_TEXT = {"multiLine": "true", "nullValue": "\x00NULL\x00", "emptyValue": ""}


def _number_text(c: str, dtype) -> F.Column:
    col = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return (F.when(F.isnan(col), F.lit("NaN"))
                .when(col == float("inf"), F.lit("inf"))
                .when(col == float("-inf"), F.lit("-inf"))
                .otherwise(col.cast("string")))
    return col.cast("string")


def write_csv(df: DataFrame, path: str, reverse: bool = False, short_inf: bool = False) -> None:
    """Write a headed CSV folder, overwriting what is there.

    NULL becomes an empty field and NaN ``NaN``; infinities are ``Infinity``,
    or ``inf``/``-inf`` with ``short_inf`` (one extra expression per number
    column, so it is only used where that spelling is wanted).  Timestamps keep
    microseconds.  ``reverse`` writes the columns in reverse order (readers
    must go by the header).
    """
    fields = list(df.schema.fields)
    if reverse:
        fields = fields[::-1]
    cols = []
    for f in fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.date_format(f.name, TIMESTAMP_FORMAT).alias(f.name))
        elif short_inf and isinstance(f.dataType, T.NumericType):
            cols.append(_number_text(f.name, f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    (df.select(*cols).write.mode("overwrite")
     .option("header", True).option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("maxRecordsPerFile", RECORDS_PER_FILE)
     .csv(path))


def _typed(c: str, dtype) -> F.Column:
    raw = F.col(f"`{c}`")
    if isinstance(dtype, T.StringType):
        return raw.alias(c)
    missing = raw.isNull() | raw.isin(MISSING_TOKENS)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        value = (F.when(missing, F.lit(None).cast(dtype))
                 .when(raw.isin(POSITIVE_INF), F.lit(float("inf")).cast(dtype))
                 .when(raw.isin(NEGATIVE_INF), F.lit(float("-inf")).cast(dtype))
                 .otherwise(raw.cast(dtype)))
        return value.alias(c)
    if isinstance(dtype, T.TimestampType):
        return F.when(missing, F.lit(None).cast(dtype)).otherwise(
            F.to_timestamp(raw, TIMESTAMP_FORMAT)).alias(c)
    return F.when(missing, F.lit(None).cast(dtype)).otherwise(raw.cast(dtype)).alias(c)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV, giving each column the type its *name* has in ``schema``.

    Columns come back in ``schema`` order wherever they sit in the file.
    Unknown header names are an error, as are unparseable numbers (at action time).
    """
    text = (spark.read.option("header", True).option("inferSchema", False)
            .options(**_EXACT_TEXT).csv(path))
    header = set(text.columns)
    missing = [f.name for f in schema.fields if f.name not in header]
    extra = sorted(header - {f.name for f in schema.fields})
    if missing or extra:
        raise ValueError(f"CSV header does not match: missing {missing}, unexpected {extra}")
    return text.select(*[_typed(f.name, f.dataType) for f in schema.fields])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV inferring types; integers are widened to 64 bits."""
    df = spark.read.option("header", True).option("inferSchema", True).options(**_EXACT_TEXT).csv(path)
    return df.select(*[F.col(f.name).cast("long").alias(f.name) if isinstance(f.dataType, (T.IntegerType, T.ShortType))
                       else F.col(f.name) for f in df.schema.fields])
