"""Reading the service's Parquet tables with fixed, typed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuepulse import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one table with its declared schema; ``columns`` prunes the scan."""
    df = spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text files under ``path`` (column ``value``)."""
    return spark.read.text(path)


def read_stored(spark: SparkSession, target: str, fmt: str = "parquet", columns: list[str] | None = None,
                schema=None, **options: str) -> DataFrame:
    """Read chosen columns of a stored table in any data source format, such as a dimension."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(target) if target else reader.load()
    return df.select(*columns) if columns else df


def conform(df: DataFrame, schema, renames: dict[str, str] | None = None) -> DataFrame:
    """Select, rename and cast columns to ``schema`` (a StructType), in its order.

    ``renames`` maps an input name to a schema name, such as ``avg(rating)`` to
    ``rating`` or ``lon`` to ``longitude``.
    """
    source = {target: original for original, target in (renames or {}).items()}
    return df.select(*[F.col(f"`{source.get(f.name, f.name)}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a table; order them first for a repeatable preview."""
    return df.limit(n)
