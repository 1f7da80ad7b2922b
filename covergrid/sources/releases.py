"""Sets of tables and layers that readers see change all at once.

A store keeps two slots. A release is written whole into the slot that no reader is sent to, and then a
small manifest, which names the slot and what it holds, is replaced by renaming a finished file over it. Readers
start at the manifest, so they see the old release or the new one and never a mixture, and a run that
stops on the way leaves the old release as it was. The next run writes over what a stopped run left, so
releases don't pile up. A reader that is still busy with a release when the second one after it is
written has to start again. One run may write to a store at a time.
"""

from __future__ import annotations

import json
import uuid
from types import TracebackType

from pyspark.sql import DataFrame, SparkSession

SLOTS = ("a", "b")
MANIFEST = "current.json"


class ReleaseStore:
    """Releases under one folder, which may be on any file system that Spark writes to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _files(self):
        """Hadoop's view of the store's file system, whose renaming over a file is a single step."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        path = hadoop.Path(self.root)
        system = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return hadoop, system, hadoop.FileContext.getFileContext(system.getUri(), self.spark._jsc.hadoopConfiguration())

    def current(self) -> dict | None:
        """Number, slot, tables and layers of the release that readers see; None before the first."""
        hadoop, system, _ = self._files()
        if not system.exists(hadoop.Path(f"{self.root}/{MANIFEST}")):
            return None
        return json.loads(self.spark.read.text(f"{self.root}/{MANIFEST}", wholetext=True).first()[0])

    def path(self, name: str) -> str:
        """Folder of a table or layer of the current release."""
        now = self.current()
        if now is None or name not in now["tables"] + now["layers"]:
            raise KeyError(f"{name!r} is not in the current release")
        return f"{self.root}/{now['slot']}/{name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def next_release(self) -> Release:
        """A release to be written in a ``with`` block; it is published when the block ends without an error."""
        return Release(self)

    def _switch(self, manifest: dict) -> None:
        hadoop, system, context = self._files()
        written = hadoop.Path(f"{self.root}/{uuid.uuid4().hex}.json")
        stream = system.create(written)
        stream.write(json.dumps(manifest).encode())
        stream.close()
        over = self.spark._sc._gateway.new_array(hadoop.Options.Rename, 1)
        over[0] = hadoop.Options.Rename.OVERWRITE
        context.rename(system.makeQualified(written), system.makeQualified(hadoop.Path(f"{self.root}/{MANIFEST}")), over)


class Release:
    """A release being written; nobody is sent to it before the end."""

    def __init__(self, store: ReleaseStore):
        before = store.current() or {"number": 0, "slot": SLOTS[1]}
        self.store, self.number = store, before["number"] + 1
        self.slot = SLOTS[before["slot"] == SLOTS[0]]
        self.tables: list[str] = []
        self.layers: list[str] = []

    def __enter__(self) -> Release:
        return self

    def write_table(self, df: DataFrame, name: str) -> DataFrame:
        """Write one table and return it as written, for the tables that build on it."""
        path = f"{self.store.root}/{self.slot}/{name}"
        df.write.mode("overwrite").parquet(path)
        self.tables.append(name)
        return self.store.spark.read.parquet(path)

    def write_layer(self, layer: DataFrame, name: str, shards: int | None = None) -> None:
        """Write a tile layer as ``shards`` GeoJSON collections, or as many as its size needs."""
        write_layer(layer, f"{self.store.root}/{self.slot}/{name}", shards)
        self.layers.append(name)

    def __exit__(self, kind: type | None, error: BaseException | None, trace: TracebackType | None) -> None:
        if kind is None:
            self.store._switch({"number": self.number, "slot": self.slot, "tables": self.tables, "layers": self.layers})
