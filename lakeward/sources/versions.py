"""Tables that grow run by run, with a commit after each run.

A run writes its own rows as a new layer and then commits them, together with facts such as a
bookmark, in one small record. Readers see committed layers only, so a run that stops halfway
changes nothing, and repeating a committed run changes nothing either. A table's rows of all
layers are merged when it is read; when layers become many, the merged rows are written as one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Merge = Callable[[DataFrame], DataFrame]
Derived = Callable[[dict[str, DataFrame]], DataFrame]


class Versions:
    """Tables in ``folder``, by name, each with the function that merges rows of several layers into
    rows of the same columns, or None where all rows stay as they are."""

    def __init__(self, spark: SparkSession, folder: str, tables: dict[str, Merge | None], most_layers: int = 8) -> None:
        self.spark, self.folder, self.tables, self.most_layers = spark, folder.rstrip("/"), tables, most_layers
        try:
            rows = spark.read.schema("version long, layers string, facts string").json(f"{self.folder}/commits").collect()
        except AnalysisException:
            rows = []
        self._commits = {r["version"]: (json.loads(r["layers"]), json.loads(r["facts"])) for r in rows}

    @property
    def version(self) -> int:
        """The last committed version; -1 before the first."""
        return max(self._commits, default=-1)

    @property
    def facts(self) -> dict:
        return self._commits[self.version][1] if self._commits else {}

    def _layers(self, name: str) -> list[str]:
        if self.tables[name] is None:
            return [path for _, (layers, _) in sorted(self._commits.items()) for path in layers[name]]
        return self._commits[self.version][0][name] if self._commits else []

    def read(self, name: str, schema: str) -> DataFrame:
        """The table as of the last commit; empty, with ``schema``, before the first."""
        layers = [f"{self.folder}/{path}" for path in self._layers(name)]
        if not layers:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(*layers)
        merge = self.tables[name]
        return merge(rows) if merge and len(layers) > 1 else rows

    def history(self) -> list[dict]:
        """The facts of all commits, in order."""
        return [facts for _, (_, facts) in sorted(self._commits.items())]

    def commit(self, version: int, rows: dict[str, DataFrame | Derived], facts: Callable[[dict[str, DataFrame]], dict] | None = None) -> None:
        """Add a layer to each table in ``rows`` as ``version``; nothing happens if that is committed
        already. Rows may be derived from the layers written before them, which are read back by name,
        and ``facts`` from all of them."""
        if version <= self.version:
            return
        layers, written = {}, {}
        for name, merge in self.tables.items():
            known = self._layers(name) if merge else []
            if name in rows:
                path = f"{name}/{version}-{uuid.uuid4().hex[:12]}"
                layer = rows[name](written) if callable(rows[name]) else rows[name]
                layer.write.parquet(f"{self.folder}/{path}")
                written[name] = self.spark.read.schema(layer.schema).parquet(f"{self.folder}/{path}")
                known = [*known, path]
                if merge and len(known) > self.most_layers:
                    whole = f"{path}-merged"
                    merge(self.spark.read.schema(layer.schema).parquet(*[f"{self.folder}/{p}" for p in known])).write.parquet(
                        f"{self.folder}/{whole}")
                    known = [whole]
            layers[name] = known
        found = facts(written) if facts else {}
        record = self.spark.range(1).select(F.lit(version).alias("version"), F.lit(json.dumps(layers)).alias("layers"),
                                            F.lit(json.dumps(found)).alias("facts"))
        record.coalesce(1).write.mode("append").json(f"{self.folder}/commits")
        self._commits[version] = (layers, found)
