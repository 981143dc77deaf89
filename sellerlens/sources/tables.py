"""Reading raw tables under their declared schemas.

Columns are matched by name, never by position: a file may carry extra
columns in any order. A declared column that is missing fails the load with an
error naming the table. Parquet files are read with their own footer schema
and cast to the declared types (a no-op when they already match), so filters
and column pruning still reach the scan. CSV files are read as text and cast,
which keeps zip prefixes such as ``01037`` intact.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlens.schemas import RAW_TABLES
from sellerlens.sources.sinks import read_csv_text

TABLE_FORMATS = ("parquet", "csv")


class TableLoadError(ValueError):
    """A raw table does not fit its declared schema."""


def table_name(path: str) -> str:
    """Name of the table a file holds: the file name cut at its first dot.

    A part file inside a directory named like ``orders.parquet`` belongs to
    that directory's table. A ``_dataset`` suffix is dropped, so
    ``orders_dataset.csv`` is the table ``orders``.
    """
    parts = [p for p in path.rstrip("/").split("/") if p]
    leaf = parts[-1]
    if leaf.startswith("part-") and len(parts) > 1:
        leaf = parts[-2]
    name = leaf.split(".")[0]
    if name.endswith("_dataset"):
        name = name[: -len("_dataset")]
    return name


def _format_of(path: str) -> str | None:
    lowered = path.lower()
    for fmt in TABLE_FORMATS:
        if f".{fmt}" in lowered:
            return fmt
    return None


def find_tables(spark: SparkSession, folder: str) -> dict[str, tuple[list[str], str]]:
    """Find table files recursively under ``folder``.

    Returns ``{table: (paths, format)}``: a table may lie in several files or
    folders, and a folder may be partitioned. The listing is done by Spark's file
    index (the same listing a scan does), so it works on any Hadoop file
    system; no file content is read.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .inputFiles()
    )
    found: dict[str, tuple[list[str], str]] = {}
    for path in sorted(listing):
        fmt = _format_of(path)
        if fmt is None:
            continue
        parts = path.rstrip("/").split("/")
        # A part file stands for the folder that holds the table, above any partition folders.
        if parts[-1].startswith("part-") or "=" in parts[-2]:
            parts.pop()
            while "=" in parts[-1]:
                parts.pop()
        location = "/".join(parts)
        paths, first = found.setdefault(table_name(location), ([], fmt))
        if first != fmt:
            raise TableLoadError(f"table {table_name(location)}: found both as {first} and as {fmt}")
        if location not in paths:
            paths.append(location)
    return found


def conform(df: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types."""
    found = {f.name.lower(): f for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in found]
    if missing:
        raise TableLoadError(f"table {name}: missing declared column(s) {', '.join(missing)}")
    cols: list[Column] = []
    for field in schema.fields:
        source = found[field.name.lower()]
        c = F.col(f"`{source.name}`")
        if source.dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_raw(
    spark: SparkSession,
    path: str,
    name: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read one raw table file (or folder of part files) under its declared schema."""
    schema = schema or RAW_TABLES[name]
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        df = read_csv_text(spark, path)
    else:
        raise ValueError(f"unsupported table format {fmt!r}")
    return conform(df, schema, name)


def unparsable_counts(raw_text: DataFrame, schema: T.StructType) -> list[Column]:
    """Per declared column, the number of non-null texts that do not parse."""
    exprs = []
    for field in schema.fields:
        if isinstance(field.dataType, T.StringType):
            continue
        src = F.col(f"`{field.name}`")
        bad = src.isNotNull() & src.try_cast(field.dataType).isNull()
        exprs.append(F.count_if(bad).alias(field.name))
    return exprs


class RawTables:
    """The raw tables of one folder, read lazily under declared schemas.

    ``folder`` holds one file (or one directory of part files) per table,
    named after the table. ``fmt`` is the file format of every table.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.fmt}"

    def read(self, name: str) -> DataFrame:
        """Table ``name`` under its declared schema.

        Columns are matched by name; a missing one fails the read with an
        error that names it. ``raw_table_load`` also checks the values.
        """
        return read_raw(self.spark, self.path(name), name, self.fmt)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.read(name)
        raise AttributeError(name)

    def register(self, names: Iterable[str] | None = None) -> None:
        """Expose the tables to ``spark.sql`` as temporary views."""
        for name in names or RAW_TABLES:
            self.read(name).createOrReplaceTempView(name)



def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A CSV table with a header row.

    With a schema, columns are matched by header name and cast (zip prefixes
    stay text). Without one, types are inferred, which costs an extra pass
    over the file and turns ``01037`` into the number 1037.
    """
    if schema is not None:
        return read_raw(spark, path, table_name(path), "csv", schema)
    df = spark.read.option("header", "true").option("inferSchema", "true").option("multiLine", "true").csv(path)
    return df.toDF(*[c.lstrip("\ufeff") for c in df.columns])


def load_tables(spark: SparkSession, folder: str, register: bool = False) -> dict[str, DataFrame]:
    """Every table file found under ``folder``, by table name.

    Raw marketplace tables get their declared schema; any other table is read
    as found (Parquet schema, or inferred CSV types). With ``register`` each
    table also becomes a temporary view of its name.
    """
    tables: dict[str, DataFrame] = {}
    for name, (paths, fmt) in find_tables(spark, folder).items():
        schema = RAW_TABLES.get(name)
        if fmt == "csv":
            df = reduce(DataFrame.unionByName, [read_csv_table(spark, path, schema) for path in paths])
        elif schema is not None:
            df = reduce(DataFrame.unionByName, [read_raw(spark, path, name, fmt, schema) for path in paths])
        else:
            df = spark.read.parquet(*paths)
        if register:
            df.createOrReplaceTempView(name)
        tables[name] = df
    return tables
