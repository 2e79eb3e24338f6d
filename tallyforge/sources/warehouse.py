"""Named tables in one database of Spark's catalog.

Spark keeps the tables' names, columns, keys, comments and partitions; SQL users find
them there. With a metastore that outlasts the session, so do the tables. Rows are
Parquet files in folders under the store's root.

A table is replaced by writing a new folder and then pointing its name there, so
readers see all old rows or all new ones, and a write that stops part way changes
nothing. Dropping a table takes its name away. Folders of earlier runs are never
deleted; ``vacuum`` removes those that this object wrote and that no name shows.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def check_identifier(name: str) -> str:
    """Accept only plain identifiers as table names (no paths, no SQL)."""
    if not isinstance(name, str) or not _IDENTIFIER.match(name):
        raise ValueError(f"not a plain table identifier: {name!r}")
    return name


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema]


class Warehouse:
    """The tables of one database, with their files under ``root``.

    Without ``database``, the store has a database of its own, named after its root,
    and never changes what a name means elsewhere. Name a shared one, such as
    ``default``, to let SQL users find the tables there.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = check_identifier(database or f"store_{hashlib.md5(self.root.encode()).hexdigest()[:16]}")
        self._made: dict[str, set[str]] = defaultdict(set)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_text(self.root)}")

    def full_name(self, name: str) -> str:
        return f"`{self.database}`.`{check_identifier(name)}`"

    def _new_folder(self, name: str, label: str) -> str:
        folder = f"{self.root}/{name}/{label}-{uuid.uuid4().hex[:12]}"
        self._made[name].add(folder)
        return folder

    # ------------------------------------------------------------ looking up
    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(name))

    def read(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise LookupError(f"table {name} does not exist in {self.database}")
        return self.spark.table(self.full_name(name))

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        return self.read(name) if self.exists(name) else self.spark.createDataFrame([], schema)

    def described(self, name: str) -> dict[str, str]:
        """What the catalog says about a table, such as its ``Location`` and ``Comment``."""
        rows = self.spark.sql(f"DESCRIBE EXTENDED {self.full_name(name)}").collect()
        return {r["col_name"]: r["data_type"] for r in rows[len(self.read(name).columns) :]}

    def primary_keys(self, name: str) -> list[str]:
        found = self.spark.sql(f"SHOW TBLPROPERTIES {self.full_name(name)}").where("key = 'primary_keys'").first()
        return found["value"].split(",") if found else []

    # ------------------------------------------------------------ changing
    def create(self, name: str, schema: StructType, keys: Sequence[str] = (), description: str = "",
               partitions: Sequence[str] = (), buckets: int | None = None) -> None:
        """Declare an empty table, unless there is one of that name.

        A table with ``keys`` is stored in buckets by them, so that joins on the keys
        need not move its rows."""
        quoted = lambda names: ", ".join(f"`{n}`" for n in names)
        buckets = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.spark.sql(" ".join([
            f"CREATE TABLE IF NOT EXISTS {self.full_name(name)} ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in schema)})",
            "USING parquet OPTIONS (partitionOverwriteMode 'dynamic')",
            f"PARTITIONED BY ({quoted(partitions)})" if partitions else "",
            f"CLUSTERED BY ({quoted(keys)}) SORTED BY ({quoted(keys)}) INTO {buckets} BUCKETS" if keys else "",
            f"LOCATION {_text(self._new_folder(name, 'rows'))} COMMENT {_text(description)}",
            f"TBLPROPERTIES ('primary_keys' = {_text(','.join(keys))})" if keys else "",
        ]))

    def overwrite(self, name: str, df: DataFrame, check: Callable[[DataFrame], None] | None = None, label: str = "rows") -> None:
        """Replace all rows, and the columns too if they differ.

        ``check`` gets the new rows as written and may refuse them by an error before
        anyone sees them. ``label`` begins the name of the new folder."""
        table, staged = self.full_name(name), self.full_name(f"{name}__{uuid.uuid4().hex[:12]}")
        known = self.exists(name)
        if known and self.spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} belongs to somebody else: its rows are kept by the catalog itself")
        keys, folder = self.primary_keys(name) if known else [], self._new_folder(name, label)
        if keys:
            buckets = int(self.described(name)["Num Buckets"])
            writer = df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
        else:
            writer = df.write
        writer.option("path", folder).saveAsTable(staged)
        try:
            if check:
                check(self.spark.table(staged))
            if known and _columns(self.spark.table(table).schema) == _columns(df.schema):
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION {_text(folder)}")
                self.spark.catalog.refreshTable(table)
            else:
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")
                self.spark.sql(f"ALTER TABLE {staged} RENAME TO {table}")
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {staged}")  # only the name: the rows stay in their folder

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows, found by column name; they are visible at once."""
        if not self.exists(name):
            self.create(name, df.schema)
        df.select(self.read(name).columns).write.insertInto(self.full_name(name))

    def replace_partitions(self, name: str, df: DataFrame, partitions: Sequence[str]) -> None:
        """Write the partitions that ``df`` has rows for, replacing what they held.

        Doing it again changes nothing, and jobs that write other partitions at the
        same time don't disturb each other."""
        order = [c for c in df.columns if c not in partitions] + list(partitions)
        self.create(name, df.select(order).schema, partitions=partitions)
        df.select(order).write.insertInto(self.full_name(name), overwrite=True)

    def drop(self, name: str) -> None:
        """Take the table's name away; no error if there is none."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(name)}")

    def _unseen(self, name: str) -> list:
        """Paths of the table's folders that its name doesn't show."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{check_identifier(name)}")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        current = self.described(name)["Location"].rsplit("/", 1)[-1] if self.exists(name) else ""
        found = [s.getPath() for s in fs.listStatus(path)] if fs.exists(path) else []
        return [p for p in found if p.getName() != current]

    def vacuum(self, name: str) -> list[str]:
        """Delete the folders this object wrote for a table that its name no longer
        shows. Frames read from them before can't be used any more. Returns the
        superseded folders of earlier runs, which stay for their owner to delete."""
        mine = {folder.rsplit("/", 1)[-1] for folder in self._made[name]}
        left = []
        for path in self._unseen(name):
            if path.getName() in mine:
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            else:
                left.append(path.toString())
        return left
