"""Catalog tables of the lakehouse.

A :class:`Lakehouse` is one catalog namespace stored under one folder.
Tables are Parquet by default and can use any format Spark knows (for
example Iceberg, given its catalog settings and jars; that path is not
exercised by the tests here).  Parquet has no partition transforms, so
"partitioned by day of a timestamp" is stored as a derived date column;
readers of the table never see that helper column.  Iceberg tables use
hidden ``days``/``months`` partitioning instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.schemas import LAKEHOUSE_TABLES, MONTH_NAMES, MONTHS_LOOKUP, TableSpec


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def helper_value(spec: TableSpec) -> F.Column | None:
    """The stored value of a table's derived partition column."""
    if not isinstance(spec.partition_by, tuple):
        return None
    transform, column = spec.partition_by
    if transform == "day":
        return F.to_date(F.col(column))
    if transform == "month":
        return F.trunc(F.col(column), "month")
    raise ValueError(f"unknown partition transform {transform!r}")


class Lakehouse:
    """Tables of one namespace, created under ``location``."""

    def __init__(self, spark: SparkSession, location: str, namespace: str = "lakehouse",
                 fmt: str = "parquet"):
        self.spark = spark
        self.location = location.rstrip("/")
        self.namespace = namespace
        self.fmt = fmt
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{self.location}'")

    def name(self, table: str) -> str:
        return f"`{self.namespace}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{table}")

    def path(self, table: str) -> str:
        return f"{self.location}/{table}"

    # -- creation ---------------------------------------------------------

    @property
    def hidden_partitions(self) -> bool:
        """Whether the format partitions by transforms of a column (Iceberg does)."""
        return self.fmt.lower() == "iceberg"

    def create_partitioned_table(self, spec: TableSpec) -> None:
        """Create the table if absent, partitioned as its spec says.

        Formats with partition transforms get ``days(col)`` or ``months(col)``;
        Parquet gets a derived date column instead.  If the table's files are
        older than the catalog, as in a new session without a metastore, the
        table is found again with all its partitions; dropping it then leaves
        its files.
        """
        if self.exists(spec.name):
            return
        cols = _ddl(StructType(spec.schema.fields + spec.origin.fields))
        parts = ""
        if isinstance(spec.partition_by, tuple) and self.hidden_partitions:
            transform, column = spec.partition_by
            parts = f" PARTITIONED BY ({transform}s(`{column}`))"
        else:
            if spec.helper_column:
                cols += f", `{spec.helper_column}` date"
            if spec.partition_column:
                parts = f" PARTITIONED BY (`{spec.partition_column}`)"
        create = f"CREATE TABLE IF NOT EXISTS {self.name(spec.name)} ({cols}) USING {self.fmt}{parts}"
        try:
            self.spark.sql(create)
        except PySparkException as err:
            if err.getCondition() != "LOCATION_ALREADY_EXISTS":
                raise
            self.spark.sql(f"{create} LOCATION '{self.path(spec.name)}'")
            if parts:
                self.spark.sql(f"ALTER TABLE {self.name(spec.name)} RECOVER PARTITIONS")

    def drop_partition(self, table: str, column: str, value) -> None:
        """Remove every row whose partition column equals ``value``."""
        if self.hidden_partitions:
            self.spark.sql(f"DELETE FROM {self.name(table)} WHERE `{column}` = "
                           f"DATE'{value.isoformat()}'")
        else:
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS "
                           f"PARTITION (`{column}` = DATE'{value.isoformat()}')")

    def create_table_as_select(self, table: str, df: DataFrame) -> bool:
        """Create ``table`` from ``df`` unless it exists; returns whether it was created."""
        if self.exists(table):
            return False
        df.write.format(self.fmt).mode("ignore").saveAsTable(f"{self.namespace}.{table}")
        return True

    def recreate_table(self, spec: TableSpec) -> None:
        """Drop the table if present and create it again, empty."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(spec.name)}")
        self.create_partitioned_table(spec)

    def seed_lookup(self, spec: TableSpec = MONTHS_LOOKUP,
                    rows: list[tuple] | None = None) -> None:
        """Replace the lookup's rows with ``rows`` (default: months 1 JAN to 12 DEC).

        The table is overwritten, never appended to, so any number of runs
        leaves the same rows.
        """
        rows = rows if rows is not None else list(enumerate(MONTH_NAMES, start=1))
        self.create_partitioned_table(spec)
        df = self.spark.createDataFrame(rows, spec.schema)
        df.write.insertInto(f"{self.namespace}.{spec.name}", overwrite=True)

    def bootstrap(self, specs: list[TableSpec] = LAKEHOUSE_TABLES) -> None:
        """Create all lakehouse tables in layer order and seed the month lookup."""
        for spec in specs:
            self.create_partitioned_table(spec)
        if any(s.name == MONTHS_LOOKUP.name for s in specs):
            self.seed_lookup()

    # -- writes -----------------------------------------------------------

    def _conform(self, df: DataFrame, table: str, spec: TableSpec | None) -> DataFrame:
        """Order and cast ``df``'s columns by name to the table's layout."""
        target = self.spark.table(self.name(table)).schema
        helper = spec.helper_column if spec else None
        cols = []
        for f in target.fields:
            if helper and f.name == helper:
                cols.append(helper_value(spec).alias(f.name))
            elif f.name in df.columns:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        return df.select(*cols)

    def _partition_columns(self, table: str) -> list[str]:
        if self.hidden_partitions:
            return []
        return [c.name for c in self.spark.catalog.listColumns(f"{self.namespace}.{table}")
                if c.isPartition]

    def _for_write(self, df: DataFrame, table: str, spec: TableSpec | None,
                   rebalance: bool) -> DataFrame:
        """Rows in table layout, rebalanced on the partition columns if asked.

        The rebalance lets adaptive execution gather each partition's rows
        into few files and split a hot partition over several tasks; rows
        that already come grouped by partition can skip it.
        """
        out = self._conform(df, table, spec)
        parts = self._partition_columns(table) if rebalance else []
        return out.hint("rebalance", *parts) if parts else out

    def refresh(self, table: str) -> None:
        """Drop cached file listings of ``table`` in this lakehouse's session.

        Rows may be written through other sessions (a streaming micro-batch
        runs in a copy of the session), so reads and writes refresh first.
        """
        self.spark.catalog.refreshTable(f"{self.namespace}.{table}")

    def append_by_name(self, df: DataFrame, table: str, spec: TableSpec | None = None,
                       rebalance: bool = True) -> None:
        """Append ``df``, matching columns by name and casting to the table's types."""
        self._for_write(df, table, spec, rebalance).write.insertInto(f"{self.namespace}.{table}")
        self.refresh(table)

    def overwrite_partitions(self, df: DataFrame, table: str,
                             spec: TableSpec | None = None, rebalance: bool = True) -> None:
        """Replace exactly the partitions that ``df`` holds rows for."""
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        self._for_write(df, table, spec, rebalance).write.insertInto(
            f"{self.namespace}.{table}", overwrite=True)
        self.refresh(table)

    def insert_select(self, table: str, query: str) -> None:
        """Append the result of a SQL query, matching its columns by name, about one file per partition."""
        parts = [f"`{c.name}`" for c in self.spark.catalog.listColumns(f"{self.namespace}.{table}") if c.isPartition]
        hint = f"/*+ REBALANCE({', '.join(parts)}) */" if parts else ""
        self.spark.sql(f"INSERT INTO {self.name(table)} BY NAME SELECT {hint} * FROM ({query})")

    # -- reads ------------------------------------------------------------

    def table(self, table: str, spec: TableSpec | None = None) -> DataFrame:
        """Read a table by name; derived partition columns and a row's origin are not returned."""
        self.refresh(table)
        df = self.spark.table(self.name(table))
        if spec:
            df = df.select(*[c for c in df.columns if c != spec.helper_column and c not in spec.origin.names])
        return df

    def time_range(self, spec: TableSpec, start: dt.datetime, stop: dt.datetime) -> DataFrame:
        """Rows whose time is at or after ``start`` and before ``stop``, reading only the partitions in between.

        Both are UTC unless they name a zone.  The bound on the time implies one
        on the derived partition column, which the table does not know itself.
        """
        transform, column = spec.partition_by
        utc = [t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t.astimezone(dt.timezone.utc)
               for t in (start, stop)]
        low, high = [F.lit(t.isoformat()).cast("timestamp") for t in utc]
        self.refresh(spec.name)
        df = self.spark.table(self.name(spec.name)).where((F.col(column) >= low) & (F.col(column) < high))
        if not self.hidden_partitions:
            first, last = utc[0].date(), (utc[1] - dt.timedelta(microseconds=1)).date()
            if transform == "month":
                first = first.replace(day=1)
            df = df.where(F.col(spec.helper_column).between(F.lit(first), F.lit(last)))
        return df.select(*spec.schema.names)

    def declared_columns(self, spec: TableSpec) -> int:
        cols = self.spark.table(self.name(spec.name)).columns
        return len([c for c in cols if c != spec.helper_column and c not in spec.origin.names])
