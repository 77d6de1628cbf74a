"""Writing warehouse tables, staging exports and database copies.

Table replacement is versioned: each run writes every table of a star to a new folder
``<root>/<table>/v-<run>`` that no reader sees yet, validates what it wrote, and only
then points the catalog tables at the new folders.  A failed check or an interrupted run
leaves the stored tables as they were, and a rerun converges to the same content.  A run
removes only the folders it created itself; earlier versions are left for retention.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.session import run_token, warehouse_dir
from larder.sources.csv import CSV_TABLE_OPTIONS, write_csv

WAREHOUSE_DB = "dw"
STAGING_CONF = "larder.staging.dir"


def table_root(spark: SparkSession, database: str = WAREHOUSE_DB) -> str:
    return f"{warehouse_dir(spark)}/{database}.db"


def staging_root(spark: SparkSession) -> str:
    return spark.conf.get(STAGING_CONF, None) or f"{warehouse_dir(spark)}/staging"


def _fs_delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


@dataclass
class PendingTable:
    name: str
    path: str
    metrics: dict = field(default_factory=dict)
    partition_by: tuple = ()
    schema: object = None


@dataclass
class VersionedWrite:
    """New table versions written aside, waiting to be validated and published."""

    spark: SparkSession
    database: str = WAREHOUSE_DB
    root: str | None = None
    token: str = field(default_factory=run_token)
    prefix: str = "v-"
    pending: dict[str, PendingTable] = field(default_factory=dict)

    def __post_init__(self):
        self.root = self.root or table_root(self.spark, self.database)

    def write(
        self,
        name: str,
        df: DataFrame,
        observe: dict[str, F.Column] | None = None,
        project: list | None = None,
        sort_by: list[str] | None = None,
        partition_by: list[str] | None = None,
        options: dict[str, str] | None = None,
    ) -> PendingTable:
        """Write ``df`` to a fresh version folder.

        ``observe`` metrics are computed on ``df`` during the same pass, before
        ``project`` (typically the narrowing to stored types) is applied.
        """
        path = f"{self.root}/{name}/{self.prefix}{self.token}"
        out = df
        obs = None
        if observe:
            obs = Observation(f"{name}_{self.token}")
            out = out.observe(obs, *[expr.alias(k) for k, expr in observe.items()])
        if project is not None:
            out = out.select(*project)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        writer = out.write.mode("errorifexists").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        table = PendingTable(
            name, path, dict(obs.get) if obs else {}, tuple(partition_by or ()), out.schema
        )
        self.pending[name] = table
        return table

    def read(self, name: str) -> DataFrame:
        """The rows written for ``name`` (an empty write has no files to infer from)."""
        table = self.pending[name]
        return self.spark.read.schema(table.schema).parquet(table.path)

    def discard(self) -> None:
        """Remove the folders this run wrote (used when validation fails)."""
        for table in self.pending.values():
            _fs_delete(self.spark, table.path)
        self.pending.clear()

    def publish(self, order: list[str] | None = None) -> None:
        """Point each catalog table at its new version (create it if missing).

        A table whose partitioning stays the same is switched with one location change;
        one whose layout changes is redefined over the new folder.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        for name in order or list(self.pending):
            table = self.pending[name]
            qualified = f"{self.database}.{name}"
            wanted = list(table.partition_by)
            drop_view(self.spark, qualified)
            if self.spark.catalog.tableExists(qualified) and self._partitions(qualified) == wanted:
                self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{table.path}'")
                self.spark.catalog.refreshTable(qualified)
                continue
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields)
            partitioned = f" PARTITIONED BY ({', '.join(wanted)})" if wanted else ""
            self.spark.sql(
                f"CREATE TABLE {qualified} ({columns}) USING parquet{partitioned} "
                f"LOCATION '{table.path}'"
            )
            if wanted:
                # The catalog tracks partitions of partitioned tables; register them.
                self.spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")

    def _partitions(self, qualified: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(qualified) if c.isPartition]


def drop_view(spark: SparkSession, qualified: str) -> None:
    """Make room for a table where a view has its name."""
    if spark.catalog.tableExists(qualified) and spark.catalog.getTable(qualified).tableType == "VIEW":
        spark.sql(f"DROP VIEW {qualified}")


def stored_counts(spark: SparkSession, tables: list[str], database: str = WAREHOUSE_DB) -> DataFrame:
    """Rows now stored in each table, read back from the catalog."""
    parts = [
        spark.table(f"{database}.{t}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "rows"
        )
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


STAGING_DB = "dw_staging"


def export_staging(spark: SparkSession, name: str, df: DataFrame, root: str | None = None) -> str:
    """Write ``df`` as a new staging CSV export and make it the current one.

    Each export goes to a fresh folder ``<root>/<name>/v-<run>``; the catalog table
    ``dw_staging.<name>`` is then pointed at it, which replaces the earlier export for
    every reader without deleting it.  Returns the new folder.
    """
    path = f"{root or staging_root(spark)}/{name}/v-{run_token()}"
    write_csv(df, path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {STAGING_DB}")
    qualified = f"{STAGING_DB}.{name}"
    if spark.catalog.tableExists(qualified):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
        spark.catalog.refreshTable(qualified)
    else:
        columns = ", ".join(f"`{c}` string" for c in df.columns)
        options = ", ".join(f"'{k}' '{v}'" for k, v in CSV_TABLE_OPTIONS.items())
        spark.sql(
            f"CREATE TABLE {qualified} ({columns}) USING csv OPTIONS ({options}) LOCATION '{path}'"
        )
    return path


def jdbc_replace(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int,
    properties: dict[str, str] | None = None,
    cascade: bool = False,
) -> None:
    """Empty a database table and insert ``df`` in multi-row batches of ``batch_size``.

    The table keeps its definition (``truncate``); ``cascade`` also empties tables whose
    foreign keys point at it, where the database supports it.  Tasks insert in parallel,
    one connection per partition.
    """
    writer = (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .option("cascadeTruncate", "true" if cascade else "false")
        .option("batchsize", str(batch_size))
    )
    writer.jdbc(url, table, properties=properties or {})


def jdbc_count(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Rows in a database table, counted by the database."""
    return spark.read.jdbc(
        url, f"(SELECT COUNT(*) AS n FROM {table}) counted", properties=properties or {}
    )


QUARANTINE_DB = "dw_quarantine"


def quarantine(spark: SparkSession, name: str, rejected: DataFrame, database: str = QUARANTINE_DB) -> DataFrame:
    """Store rejected source rows as table ``<database>.<name>`` and return the stored rows.

    The rows are written to a new version and the table is switched to it, so readers
    see either the previous quarantine or the complete new one.
    """
    versions = VersionedWrite(spark, database)
    versions.write(name, rejected)
    versions.publish([name])
    return spark.table(f"{database}.{name}")
