"""Parquet tables that are renewed part by part, with a manifest of the folders that count.

Each commit writes its parts to new folders and then one manifest that lists
every live folder. Readers open what the newest manifest lists, so neither
replaced parts nor the number of past commits slow them down, and a commit that
stops half-way changes nothing. Nothing is ever removed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PART = "_part"


class LiveTable:
    """The table in the folder ``path``. Every part has a key and may carry facts about itself, such as counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(name)

    def _manifest(self, version: int):
        return self._path(f"{self.path}/manifests/{version:09d}.json")

    def version(self) -> int:
        """Number of commits so far. Manifests are numbered without gaps, so a search by halves finds the newest."""
        known, missing = 0, 1
        while self._fs.exists(self._manifest(missing)):
            known, missing = missing, missing * 2
        while missing - known > 1:
            middle = (known + missing) // 2
            known, missing = (middle, missing) if self._fs.exists(self._manifest(middle)) else (known, middle)
        return known

    def _load(self, version: int) -> dict:
        if not version:
            return {"schema": None, "parts": {}}
        stream = self._fs.open(self._manifest(version))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def parts(self) -> dict[str, dict]:
        """The facts of every live part by key."""
        return {key: part["facts"] for key, part in self._load(self.version())["parts"].items()}

    def read(self, keys: Iterable[str] | None = None) -> DataFrame | None:
        """All rows, or those of the parts named by ``keys``; None before the first commit."""
        state = self._load(self.version())
        if not state["schema"]:
            return None
        wanted = state["parts"].keys() if keys is None else [k for k in keys if k in state["parts"]]
        folders = sorted({state["parts"][k]["folder"] for k in wanted} - {None})
        schema = StructType.fromJson(json.loads(state["schema"]))
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{folder}" for folder in folders])

    def commit(self, rows: DataFrame, key: str, facts: Mapping[str, dict], drop: Iterable[str] = ()) -> None:
        """Replace the parts that ``facts`` names by the rows with these values in the column ``key``; ``drop`` others.

        A part without rows is live but empty. Rows of other parts must not occur.
        ``key`` stays a column of the table. Fails if someone else commits meanwhile.
        """
        version = self.version()
        state = self._load(version)
        folder = f"data/{uuid.uuid4().hex}"
        numbers = {name: i for i, name in enumerate(sorted(facts))}
        if len(numbers) == 1:
            rows.withColumn(_PART, F.lit(0)).write.partitionBy(_PART).parquet(f"{self.path}/{folder}")
        elif numbers:
            numbered = self.spark.createDataFrame(list(numbers.items()), f"_name string, {_PART} int")
            placed = rows.join(F.broadcast(numbered), F.col(key).cast("string") == F.col("_name")).drop("_name")
            # Small parts get one file each, large ones several.
            placed.hint("rebalance", _PART).write.partitionBy(_PART).parquet(f"{self.path}/{folder}")
        gone = set(drop)
        parts = {name: part for name, part in state["parts"].items() if name not in gone}
        for name, number in numbers.items():
            stored = f"{folder}/{_PART}={number}"
            exists = self._fs.exists(self._path(f"{self.path}/{stored}"))
            parts[name] = {"folder": stored if exists else None, "facts": dict(facts[name])}
        self._publish(version + 1, {"schema": rows.schema.json(), "parts": parts})

    def _publish(self, version: int, state: dict) -> None:
        """Write the manifest aside and move it to its place, which must be free."""
        draft = self._path(f"{self.path}/drafts/{uuid.uuid4().hex}.json")
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(json.dumps(state).encode()))
        finally:
            out.close()
        final = self._manifest(version)
        self._fs.mkdirs(final.getParent())
        if self._fs.exists(final) or not self._fs.rename(draft, final):
            raise RuntimeError(f"another run has changed {self.path}; start again")

    def compact(self, key: str, name: str, merge: Callable[[DataFrame], DataFrame], most: int) -> None:
        """Once there are more than ``most`` parts, replace them by one, ``name``, that holds ``merge`` of their rows.

        ``merge`` gives the rows the new ``name`` in the column ``key``.
        """
        old = self.parts()
        if len(old) > most:
            self.commit(merge(self.read()), key, {name: {}}, drop=old.keys() - {name})
