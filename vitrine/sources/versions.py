"""Stored tables that change together: readers see all of a change or none of it.

A version is published by one small file, written last, that names the folders
holding each table:

    <root>/v=<version>/<table>/...            a table written whole, or rows added to it
    <root>/v=<version>/<table>/part=<k>/...   the changed parts of a table kept in parts
    <root>/v=<version>/_COMMITTED             JSON: folders by table and part, schemas and figures

Folders of earlier versions stay in use, so adding rows or changing a few keys
writes only what is new. A run that stops half-way publishes nothing: readers
keep the version before it, and the run is simply started again. Folders are
never rewritten. Retiring those that no version names is left to their owner.

One writer works at a time. A version that another run has overtaken is refused.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "_COMMITTED"
#: parts of a table kept by key; a power of two
PARTS = 64


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is at ``path``."""
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath)


@dataclass
class Version:
    """Folders under the root by table and part, the tables' schemas, and figures recorded with them."""
    number: int = 0
    folders: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    figures: dict[str, dict] = field(default_factory=dict)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under ``root``, oldest first."""
    hroot, fs = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hroot) if s.isDirectory()]
    return sorted(int(name[2:]) for name in names
                  if name.startswith("v=") and exists(spark, f"{root}/{name}/{MARKER}"))


def latest_version(spark: SparkSession, root: str) -> Version:
    """The newest committed version; number 0 without tables if there is none."""
    done = committed_versions(spark, root)
    if not done:
        return Version()
    marker, fs = _fs(spark, f"{root}/v={done[-1]}/{MARKER}")
    stream = fs.open(marker)
    try:
        return Version(done[-1], **json.loads(bytes(stream.readAllBytes())))
    finally:
        stream.close()


def part_of(key: str | Column) -> Column:
    """The part that holds a key's rows."""
    return F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")


class NextVersion:
    """The version after the committed one, visible to readers from ``commit`` on.

    Tables that are not written stay as they are.
    """

    def __init__(self, spark: SparkSession, root: str, number: int | None = None):
        self.spark, self.root, self.before = spark, root, latest_version(spark, root)
        # the time in microseconds: a run started again never meets its predecessor's files
        self.number = number if number is not None else time.time_ns() // 1000
        if self.number <= self.before.number:
            raise ValueError(f"version {self.number} is not after the committed version {self.before.number}")
        self.folders = {name: {part: list(paths) for part, paths in parts.items()}
                        for name, parts in self.before.folders.items()}
        self.schemas = dict(self.before.schemas)
        self.figures = {name: dict(figures) for name, figures in self.before.figures.items()}
        self._writes = 0

    def _write(self, df: DataFrame, name: str, figures: dict[str, Column], parts: bool) -> tuple[str, dict]:
        self._writes += 1
        folder = f"v={self.number}/{name}-{self._writes}"
        self.schemas[name] = (df.drop("part") if parts else df).schema.jsonValue()
        seen = Observation()
        counted = df.observe(seen, F.count(F.lit(1)).alias("rows"), *(c.alias(n) for n, c in figures.items()))
        writer = counted.write.partitionBy("part") if parts else counted.write
        writer.parquet(f"{self.root}/{folder}")
        return folder, seen.get

    def write(self, name: str, df: DataFrame, sort_key: str | None = None,
              figures: dict[str, Column] | None = None) -> dict:
        """Store ``df`` as the whole table ``name``. Returns its row count and ``figures``, which
        are aggregates taken while it is written and kept with the version.

        Sorting within partitions by a lookup key (no shuffle) gives each row
        group a narrow key range, so readers that filter on the key skip most.
        """
        df = df.sortWithinPartitions(sort_key) if sort_key else df
        folder, seen = self._write(df, name, figures or {}, parts=False)
        self.folders[name], self.figures[name] = {"": [folder]}, seen
        return seen

    def append(self, name: str, df: DataFrame, sort_key: str | None = None,
               figures: dict[str, Column] | None = None) -> dict:
        """Store ``df`` as further rows of ``name``. Returns the figures of the new rows; the
        caller merges them into ``self.figures`` (row counts are added here)."""
        if name not in self.folders:
            return self.write(name, df, sort_key, figures)
        df = df.sortWithinPartitions(sort_key) if sort_key else df
        folder, seen = self._write(df, name, figures or {}, parts=False)
        if seen["rows"]:
            self.folders[name].setdefault("", []).append(folder)
            self.figures[name]["rows"] += seen["rows"]
        return seen

    def write_parts(self, name: str, df: DataFrame, key: str) -> None:
        """Store ``df`` as the whole table ``name``, kept in parts by ``key``."""
        self.folders[name] = {}
        self.append_parts(name, df, key)

    def append_parts(self, name: str, df: DataFrame, key: str) -> None:
        """Store ``df`` as further rows of a table kept in parts."""
        for part, path in self._write_dealt(name, df, key).items():
            self.folders[name].setdefault(part, []).append(path)

    def replace_parts(self, name: str, df: DataFrame, key: str, parts: list[int]) -> None:
        """Store ``df`` as the new content of some ``parts`` of a table. No other part is written,
        so ``df`` must hold keys of these parts only."""
        if parts:
            changed = self._write_dealt(name, df, key)
            kept = {part: paths for part, paths in self.folders[name].items() if int(part) not in parts}
            self.folders[name] = kept | {part: [path] for part, path in changed.items()}

    def adopt(self, name: str, path: str, schema: T.StructType) -> None:
        """Make the files at ``path`` the first rows of ``name``, without copying them."""
        self.folders[name], self.schemas[name] = {"": [path]}, schema.jsonValue()
        self.figures[name] = {"rows": 0}

    def _write_dealt(self, name: str, df: DataFrame, key: str) -> dict[str, str]:
        # parts of any size are written by tasks of similar size
        dealt = df.withColumn("part", part_of(key)).hint("rebalance", "part")
        folder, seen = self._write(dealt, name, {"parts": F.collect_set("part")}, parts=True)
        return {str(part): f"{folder}/part={part}" for part in seen["parts"] or []}

    def table(self, name: str, parts: list[int] | None = None) -> DataFrame | None:
        """``name`` as this version will publish it, or only some of its parts."""
        return _read(self.spark, self.root, self, name, lambda part, _: parts is None or int(part) in parts)

    def added(self, name: str) -> DataFrame:
        """The rows of ``name`` that this run wrote."""
        return _read(self.spark, self.root, self, name, lambda _, path: path.startswith(f"v={self.number}/"))

    def commit(self) -> int:
        """Publish the version and return its number."""
        newest = committed_versions(self.spark, self.root)
        if newest and newest[-1] != self.before.number:
            raise RuntimeError(f"version {newest[-1]} was committed while this run worked on {self.before.number}")
        text = json.dumps({"folders": self.folders, "schemas": self.schemas, "figures": self.figures})
        draft, fs = _fs(self.spark, f"{self.root}/v={self.number}/{MARKER}.draft")
        stream = fs.create(draft, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        marker, _ = _fs(self.spark, f"{self.root}/v={self.number}/{MARKER}")
        if not fs.rename(draft, marker):
            raise RuntimeError(f"version {self.number} could not be committed under {self.root}")
        return self.number


def _read(spark: SparkSession, root: str, version: Version | NextVersion, name: str,
          wanted: Callable[[str, str], bool] = lambda part, path: True) -> DataFrame | None:
    if name not in version.folders:
        return None
    schema = T.StructType.fromJson(version.schemas[name])
    paths = [f"{root}/{path}" if path.startswith("v=") else path for part, held in version.folders[name].items() for path in held if wanted(part, path)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def commit_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                  version: int | None = None) -> int:
    """Write every table of ``tables`` whole and publish them together; returns the version.

    Its number defaults to the current time in microseconds, so it grows across
    runs; it must be greater than every committed version. Other tables under
    ``root`` stay as they are.
    """
    following = NextVersion(spark, root, version)
    for name, df in tables.items():
        following.write(name, df)
    return following.commit()


def find_committed(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The table ``name`` as of the newest committed version, if there is one."""
    return _read(spark, root, latest_version(spark, root), name)


def read_committed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` as of the newest committed version."""
    found = find_committed(spark, root, name)
    if found is None:
        raise FileNotFoundError(f"no committed table {name} under {root}")
    return found
