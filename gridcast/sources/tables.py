"""Scans of stored tables and frames (Parquet, CSV, whole files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType, TimestampType

from gridcast.functions.values import nan_to_null, parse_offset_time


def table_path(data_dir: str, name: str) -> str:
    """Path of the stored table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan the stored table ``name`` under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_frame(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet frame written by an earlier step; a missing path is an error."""
    return spark.read.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV frame with a header, binding columns by header name, not position."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV {path} lacks columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "timestamp":
            cols.append(F.try_to_timestamp(c).alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def read_csv_records(spark: SparkSession, path: str, schema: StructType, rejected: str | None = None) -> DataFrame:
    """Every record of CSV files with a header, typed by header name, with what is wrong with it in ``error``.

    ``error`` is ``fields`` for a record with more or fewer fields than the
    header, else the name of the first time column that can't be read, else
    NULL.  Records with an error are NULL in all columns; as they stand in the
    file, they go to the new text folder ``rejected``, if given.  Empty fields
    are NULL, and so are numbers that can't be read.  Quoted fields may hold
    any characters, line breaks included.
    """
    options = {"header": True, "multiLine": True, "escape": '"', "enforceSchema": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    names = spark.read.options(**options).csv(path).columns
    if missing := [f.name for f in schema.fields if f.name not in names]:
        raise ValueError(f"CSV {path} lacks columns {missing}")
    texts = StructType([StructField(f"c{i}", StringType()) for i in range(len(names))] + [StructField("record", StringType())])
    records = spark.read.options(**options, columnNameOfCorruptRecord="record").schema(texts).csv(path)
    text = {name: F.col(f"c{i}") for i, name in enumerate(names)}
    times = [f.name for f in schema.fields if isinstance(f.dataType, TimestampType)]
    typed = {
        f.name: parse_offset_time(text[f.name]) if f.name in times else text[f.name] if isinstance(f.dataType, StringType) else text[f.name].try_cast(f.dataType)
        for f in schema.fields
    }
    unread = [F.when(text[name].isNotNull() & typed[name].isNull(), F.lit(name)) for name in times]
    error = F.coalesce(F.when(F.col("record").isNotNull(), F.lit("fields")), *unread)
    if rejected:
        line = F.coalesce("record", F.to_csv(F.struct(*[f"c{i}" for i in range(len(names))]), {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}))
        records.where(error.isNotNull()).select(line).write.text(rejected)
    return records.select(*[F.when(error.isNull(), column).alias(name) for name, column in typed.items()], error.alias("error"))


def without_nan(df: DataFrame) -> DataFrame:
    """Every floating-point column with NaN read as NULL."""
    return df.select(
        *[
            nan_to_null(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (DoubleType, FloatType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def file_checksums(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """SHA-256 of every file under ``path`` (one task per file; 2 GB per file at most)."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select(
        F.col("path"),
        F.col("length").alias("bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.sha2(F.col("content"), 256).alias("sha256"),
    )
