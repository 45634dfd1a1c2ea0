"""Tables in one folder that change together, every version kept.

A run writes its rows into new folders and then adds one small file that lists, for every
table, the folders that make it up. That file appears whole or not at all, so readers see all
of a run's changes or none, and a failed run leaves the newest version as it was. Appending
adds a folder to the list and copies nothing. Of two runs that start from the same version, the
second to finish fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_work_dir


class VersionConflictError(RuntimeError):
    """Another run finished first; start again from the newest version."""


class TableFolder:
    """Versioned tables under ``path``; versions count from 0."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._path("").getFileSystem(self._conf)

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def versions(self) -> list[int]:
        """All finished versions, oldest first."""
        folder = self._path("versions")
        if not self._files.exists(folder):
            return []
        names = [f.getPath().getName() for f in self._files.listStatus(folder)]
        return sorted(int(n[:-len(".json")]) for n in names if n.endswith(".json") and n[0].isdigit())

    def _tables(self, version: int | None) -> dict:
        """Schema and folders of each table; none before the first version."""
        if version is None:
            version = max(self.versions(), default=None)
            if version is None:
                return {}
        return json.loads(self.spark.read.text(f"{self.path}/versions/{version}.json", wholetext=True).first()[0])

    def has(self, name: str) -> bool:
        return name in self._tables(None)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A table as it stands in ``version``, the newest by default."""
        tables = self._tables(version)
        if name not in tables:
            raise KeyError(f"no table {name} in version {'(newest)' if version is None else version} of {self.path}")
        schema = T.StructType.fromJson(tables[name]["schema"])
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{f}" for f in tables[name]["folders"]])

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Collects a run's tables; the next version appears when the block ends without an error."""
        version = max(self.versions(), default=-1)
        change = Change(self, self._tables(version) if version >= 0 else {}, version + 1)
        try:
            yield change
            self._finish(change.tables, change.version)
        except BaseException:
            self._files.delete(self._path(change.folder), True)
            raise

    def _finish(self, tables: dict, version: int) -> None:
        draft = self._path(f"versions/.draft-{uuid.uuid4().hex}")
        stream = self._files.create(draft, False)
        stream.write(bytearray(json.dumps(tables).encode()))
        stream.close()
        fs = self._jvm.org.apache.hadoop.fs
        no_overwrite = self.spark.sparkContext._gateway.new_array(fs.Options.Rename, 0)
        try:
            fs.FileContext.getFileContext(draft.toUri(), self._conf).rename(draft, self._path(f"versions/{version}.json"), no_overwrite)
        except Exception as error:
            self._files.delete(draft, False)
            if version in self.versions():
                raise VersionConflictError(f"version {version} of {self.path} was written by another run") from error
            raise


class Change:
    """The tables of a version in the making. Rows written can be read back at once."""

    def __init__(self, target: TableFolder, tables: dict, version: int):
        self.target, self.tables, self.version = target, {**tables}, version
        self.folder = f"data/{uuid.uuid4().hex}"

    def _write(self, name: str, rows: DataFrame) -> tuple[dict, DataFrame]:
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(f"{self.target.path}/{path}")
        # Parquet columns may always be null, so that later rows can be.
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
        return ({"schema": schema.jsonValue(), "folders": [path]},
                self.target.spark.read.schema(schema).parquet(f"{self.target.path}/{path}"))

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """The table holds these rows only; returns them as stored."""
        self.tables[name], stored = self._write(name, rows)
        return stored

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Adds rows, null in columns of the table that they lack; returns the new rows as stored."""
        before = self.tables.get(name)
        if before:
            fields = T.StructType.fromJson(before["schema"]).fields
            rows = rows.select(*[f.name if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
        entry, stored = self._write(name, rows)
        if before and before["schema"] != entry["schema"]:
            raise ValueError(f"rows for {name} have other column types than the table")
        self.tables[name] = entry | {"folders": [*(before["folders"] if before else []), *entry["folders"]]}
        return stored


def working_tables(spark: SparkSession, out_dir: str | None, job: str, stored: dict[str, DataFrame]) -> tuple[TableFolder, dict[str, DataFrame]]:
    """The folder a job writes to, and the tables it starts from.

    With ``out_dir``, tables live there from the first run on, which copies the ``stored`` ones in; later runs go on from
    the newest version. Without, the job starts from ``stored`` and writes to a new folder in the session's shared one.
    """
    if out_dir is None:
        return TableFolder(spark, new_work_dir(spark, job)), stored
    folder = TableFolder(spark, out_dir)
    missing = {name: rows for name, rows in stored.items() if not folder.has(name)}
    if missing:
        with folder.change() as change:
            for name, rows in missing.items():
                change.replace(name, rows)
    return folder, {name: folder.read(name) for name in stored}
