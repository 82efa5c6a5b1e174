"""Lazy access to the source tables of one extract folder."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.sources.schemas import SOURCE_SCHEMAS


def source_path(folder: str, table: str) -> str:
    """Location of a source table inside an extract folder (one Parquet dataset per table)."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one source table with its declared schema.

    The scan is lazy: Catalyst prunes columns and pushes filters of the consuming
    job down into the Parquet reader.
    """
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(source_path(folder, table))


# When the orders, events and searches of the growing tables took place.
EVENT_DATES = {"ventas": "fecha_venta", "eventos_web": "fecha_hora_evento", "busquedas_web": "fecha_hora_busqueda"}


class Sources:
    """The twelve source tables of one extract folder, each read on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def replace(self, **tables: DataFrame) -> "Sources":
        """The same sources with other rows in some tables."""
        other = Sources(self.spark, self.folder)
        other._cache = self._cache | tables
        return other

    def dated(self, start: dt.date | None, end: dt.date | None) -> "Sources":
        """The sources with the orders, events and searches from ``start`` up to before ``end`` (UTC days).

        Reports filter by the day of a fact, which is computed; these bounds reach the files themselves.
        """
        def bounded(name: str, column: str) -> DataFrame:
            rows = self.table(name)
            for day, within in ((start, F.col(column).__ge__), (end, F.col(column).__lt__)):
                if day is not None:
                    rows = rows.where(within(F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))))
            return rows

        return self.replace(**{name: bounded(name, column) for name, column in EVENT_DATES.items()})

    @cached_property
    def growing_bytes(self) -> int:
        """Size of the files of the tables that grow with the business; missing ones count as empty."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        paths = [hadoop.Path(source_path(self.folder, name)) for name in (*EVENT_DATES, "detalles_venta")]
        systems = [path.getFileSystem(self.spark._jsc.hadoopConfiguration()) for path in paths]
        return sum(fs.getContentSummary(path).getLength() for fs, path in zip(systems, paths) if fs.exists(path))

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.folder, name)
        return self._cache[name]

    def exists(self, name: str) -> bool:
        """True when the table can be read (the path resolves on the file system in use)."""
        try:
            self.table(name)
            return True
        except Exception:
            self._cache.pop(name, None)
            return False

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast a table's declared columns (names compared case-insensitively)."""
    schema = SOURCE_SCHEMAS[table]
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"{table}: missing columns {missing}")
    return df.select(*[df[by_lower[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_source_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                     partition_column: str | None = None, lower_bound: int | None = None,
                     upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a source table from a transactional database over JDBC, in parallel ranges of
    ``partition_column`` when given (usually the table's numeric id), conformed to the
    declared schema."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return conform(reader.load(), table)
