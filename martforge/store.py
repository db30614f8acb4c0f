"""Stored tables that are replaced as a whole, or grow by whole batches of rows.

A write puts new rows of some tables into folders of their own, beside the old
ones, and then switches to all of them at once by adding a small list file.
Readers follow the newest list, so they see a table's old or new rows, never a
mixture, and a failed write changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from martforge.runtime import ensure_checkpoint_dir, run_parallel

#: Folders of each version that this process wrote, by store and table, oldest first.
_made: dict[tuple[str, str], list[list[str]]] = defaultdict(list)


class Store:
    """Tables under the folder `root`, which any Hadoop file system can hold."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _lists(self) -> list[int]:
        folder = self._path(f"{self.root}/_lists")
        if not self._files.exists(folder):
            return []
        names = [status.getPath().getName() for status in self._files.listStatus(folder)]
        return sorted(int(name) for name in names if name.isdigit())

    def folders(self) -> dict[str, list[str]]:
        """The current folders of each table."""
        lists = self._lists()
        if not lists:
            return {}
        stream = self._files.open(self._path(f"{self.root}/_lists/{lists[-1]}"))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self, table: str) -> DataFrame:
        """The current rows of a table. A reader keeps them while one more version is written."""
        return self.spark.read.parquet(*[f"{self.root}/{folder}" for folder in self.folders()[table]])

    def replace(self, tables: dict[str, DataFrame], stages: list[list[str]] | None = None) -> dict[str, DataFrame]:
        """Write new versions of `tables`, switch to them together, and return them as stored.

        Other tables of the store stay as they are. `stages` orders the writes;
        tables of one stage are written at the same time. New rows may be derived
        from the current ones.
        """
        return self._write(tables, stages, keep=False)

    def append(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Add rows to `tables`, visible together, and return the added rows as stored. Rows already there aren't written again."""
        return self._write(tables, None, keep=True)

    def _write(self, tables: dict[str, DataFrame], stages: list[list[str]] | None, keep: bool) -> dict[str, DataFrame]:
        written = {table: f"{table}/{uuid.uuid4().hex}" for table in tables}

        def write(table: str) -> DataFrame:
            path = f"{self.root}/{written[table]}"
            tables[table].write.parquet(path)
            return self.spark.read.schema(tables[table].schema).parquet(path)

        rows = {}
        for stage in stages or [list(tables)]:
            rows |= run_parallel({table: (lambda table=table: write(table)) for table in stage})
        current = self._switch(written, keep)
        for table, folder in written.items():
            made = _made[self.root, table]
            own = {f for version in made for f in version} | {folder}
            made.append([f for f in current[table] if f in own])
            # The version before stays for its readers; what only older ones of this process hold goes.
            while len(made) > 2:
                for old in set(made.pop(0)).difference(*made):
                    self._files.delete(self._path(f"{self.root}/{old}"), True)
        return rows

    def _switch(self, written: dict[str, str], keep: bool) -> dict[str, list[str]]:
        """Add a list in which `written` replaces what the newest one says, or is added to it, and return the list."""
        draft = self._path(f"{self.root}/_drafts/{uuid.uuid4().hex}")
        while True:
            number = max(self._lists(), default=0) + 1
            old = self.folders()
            new = old | {table: [*(old.get(table, []) if keep else []), folder] for table, folder in written.items()}
            stream = self._files.create(draft, True)
            stream.write(bytearray(json.dumps(new).encode()))
            stream.close()
            final = self._path(f"{self.root}/_lists/{number}")
            self._files.mkdirs(final.getParent())
            # Another writer may have added this list meanwhile; then its tables count too.
            if not self._files.exists(final) and self._files.rename(draft, final):
                return new


def table_store(spark: SparkSession, name: str) -> Store:
    """The store of this name in the folder that the cluster shares."""
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir") or ensure_checkpoint_dir(spark)
    return Store(spark, f"{base.rstrip('/')}/martforge-tables/{name}")
