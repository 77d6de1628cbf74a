"""Tables of a star that grow by loads, each visible in all tables at once or in none.

A load writes its rows of every table to folders of their own and registers them as partitions of
the tables below ``<database>_loads``.  Nobody reads those yet: the tables of the warehouse are views
that show only loads listed in the star's ledger.  One new row there, written as a single file, makes
the load count in all tables of the star together.  So a load that stops before it leaves no trace in
them, and can be repeated as it is.

A load can add to the earlier ones or replace them all, again with one row of the ledger.

Loads lie in folders named after them, so a session whose catalog starts empty finds them again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.operators.sinks import WAREHOUSE_DB, VersionedWrite, table_root
from larder.session import run_token

# ``number`` counts the star's loads; those from ``first_number`` of the latest one on are visible.
LEDGER_COLUMNS = "number bigint, first_number bigint, load string, last_line bigint"


@dataclass(frozen=True)
class LoadLedger:
    """The loads of one star.

    Tables named in ``whole`` are written completely by each load and show the latest one; the others
    show the rows of all loads.  Loads of a star run one after the other.  A table named in ``split`` has
    one more stored column, a small whole number that parts each load, so that ``read`` can fetch some
    parts without touching the others.  ``area`` keeps stars apart that have tables of the same name.
    """

    spark: SparkSession
    star: str
    tables: dict[str, StructType]
    whole: frozenset[str] = frozenset()
    database: str = WAREHOUSE_DB
    split: dict[str, str] = field(default_factory=dict)
    area: str = "loads"

    @property
    def store(self) -> str:
        return f"{self.database}_{self.area}"

    @property
    def _entries(self) -> str:
        return f"{self.store}.{self.star}_ledger"

    def prepare(self) -> None:
        """Create the ledger and the tables that hold the loads, where they are missing."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.store}")
        root = table_root(self.spark, self.store)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self._entries} ({LEDGER_COLUMNS}) USING parquet LOCATION '{root}/{self.star}_ledger'")
        for name, schema in self.tables.items():
            table = f"{self.store}.{name}"
            if self.spark.catalog.tableExists(table):
                continue
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            part = self.split.get(name)
            self.spark.sql(
                f"CREATE TABLE {table} ({columns}, load string{f', {part} int' if part else ''}) USING parquet "
                f"PARTITIONED BY (load{f', {part}' if part else ''}) LOCATION '{root}/{name}'")
            if self._latest()[0]:
                self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")

    def _latest(self) -> tuple[int, int, int | None]:
        """Number, first visible number and last line of the latest load."""
        row = self.spark.table(self._entries).agg(F.max_by(F.struct("number", "first_number", "last_line"), "number")).first()[0]
        return tuple(row) if row else (0, 1, None)

    def last_line(self) -> int | None:
        """The last source line that the visible loads cover."""
        return self._latest()[2]

    def holds(self, load: str) -> bool:
        """Whether a load whose name begins with ``load`` is in the ledger."""
        return not self.spark.table(self._entries).where(F.col("load").startswith(load)).isEmpty()

    def _visible(self, name: str) -> str:
        """SQL for the rows of a table that count."""
        columns = ", ".join(f"`{c}`" for c in self.tables[name].fieldNames())
        loads = (f"SELECT max_by(load, number) FROM {self._entries}" if name in self.whole else
                 f"SELECT load FROM {self._entries} WHERE number >= (SELECT max(first_number) FROM {self._entries})")
        return f"SELECT {columns} FROM {self.store}.{name} WHERE load IN ({loads})"

    def read(self, name: str, parts: list[int] | None = None) -> DataFrame:
        """Rows of a table that count; with ``parts`` only those parts of a split table."""
        some = "" if parts is None else f" AND {self.split[name]} IN ({', '.join(map(str, parts)) or 'NULL'})"
        return self.spark.sql(self._visible(name) + some)

    def writer(self, load: str = "") -> VersionedWrite:
        """Writes the folders of a new load, whose name begins with ``load``."""
        return VersionedWrite(self.spark, self.store, token=load + run_token(), prefix="load=")

    def _add_partitions(self, written: VersionedWrite, name: str) -> None:
        path, part = written.pending[name].path, self.split.get(name)
        places = [(f"load='{written.token}'", path)]
        if part:
            found = [r[0] for r in written.read(name).select(part).distinct().collect()]
            places = [(f"load='{written.token}', {part}={n}", f"{path}/{part}={n}") for n in found]
        if places:
            added = " ".join(f"PARTITION ({spec}) LOCATION '{place}'" for spec, place in places)
            self.spark.sql(f"ALTER TABLE {self.store}.{name} ADD IF NOT EXISTS {added}")

    def commit(self, written: VersionedWrite, last_line: int, replace: bool = False) -> None:
        """Make a load visible; with ``replace`` in place of all earlier ones."""
        for name in written.pending:
            self._add_partitions(written, name)
        number, first, _ = self._latest()
        entry = (number + 1, number + 1 if replace else first, written.token, last_line)
        self.spark.createDataFrame([entry], LEDGER_COLUMNS).coalesce(1).write.insertInto(self._entries)

    def publish(self) -> None:
        """Show the star in the warehouse: a view for each table, kept while it shows this star."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        for name in self.tables:
            qualified = f"{self.database}.{name}"
            if self.spark.catalog.tableExists(qualified):
                if self.spark.catalog.getTable(qualified).tableType != "VIEW":
                    # Tables of the warehouse keep their files when they leave the catalog.
                    self.spark.sql(f"DROP TABLE {qualified}")
                elif self._entries in self.spark.sql(f"SHOW CREATE TABLE {qualified}").first()[0]:
                    continue
            self.spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {self._visible(name)}")
