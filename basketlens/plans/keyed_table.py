"""A stored table split into parts by a hash of its key.

An update reads and writes only the parts that its keys fall into, however
large the table is.  Every update writes new folders and then adds one entry to
the table's log, which names the folder of every part; readers follow the last
entry.  Nothing is overwritten or removed, an update that fails half-way is
never seen, and an update whose name the log already holds changes nothing.  One
job at a time may write to a table.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import list_names, materialize, read_text_file, write_text_file

#: Parts of a new table.  A table of a billion rows has about two million in each of 512.
PARTS = 64


class KeyedTable:
    """The table at ``root`` with the columns ``schema`` (DDL), split by the column ``key``.

    ``parts`` counts only when the table is first written.  Several rows may have
    the same key; they are in the same part.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, schema: str, parts: int = PARTS):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self.schema = spark.createDataFrame([], schema).schema  # not in a stream's batch, as it would change the active session
        log = self._log()
        self.parts = json.loads(read_text_file(spark, f"{self.root}/_log/{log[0]}"))["parts"] if log else parts

    def _log(self) -> list[str]:
        return list_names(self.spark, f"{self.root}/_log")

    def _folders(self) -> dict[str, str]:
        log = self._log()
        return json.loads(read_text_file(self.spark, f"{self.root}/_log/{log[-1]}"))["folders"] if log else {}

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    @staticmethod
    def _mark(change: str) -> str:
        return hashlib.sha256(change.encode()).hexdigest()[:32]

    @property
    def written(self) -> bool:
        """Whether the table has had an update."""
        return bool(self._log())

    def has(self, change: str) -> bool:
        """Whether an update of that name was applied."""
        return any(name.endswith(f"-{self._mark(change)}.json") for name in self._log())

    def read(self, parts: list[int] | None = None, session: SparkSession | None = None) -> DataFrame:
        """The rows of some parts, or of all, in the given session (that of the batch inside a stream)."""
        session = session or self.spark
        folders = self._folders()
        paths = [f"{self.root}/{folder}/_part={p}" for p, folder in folders.items() if parts is None or int(p) in parts]
        if not paths:
            return session.range(0).select(*(F.lit(None).cast(c.dataType).alias(c.name) for c in self.schema))
        return session.read.schema(self.schema).parquet(*paths)

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """The rows whose key is among ``keys``; no other part is read."""
        keys = keys.select(self.key).distinct()
        return self.read(self._touched(keys), keys.sparkSession).join(keys, self.key, "left_semi")

    def _touched(self, rows: DataFrame) -> list[int]:
        return [r[0] for r in rows.select(self._part()).distinct().collect()]

    def update(self, rows: DataFrame, change: str, merge: Callable[[DataFrame], DataFrame]) -> bool:
        """Add ``rows`` under the name ``change``; returns False if that was done before.

        ``merge`` gets the old rows of the touched parts together with the new ones
        and returns what is to be stored.
        """
        if self.has(change):
            return False
        columns = self.schema.names
        rows = materialize(rows.select(*columns))
        touched = self._touched(rows)
        merged = merge(self.read(touched, rows.sparkSession).unionByName(rows)).select(*columns, self._part().alias("_part"))
        number, folders = len(self._log()), self._folders()
        target = f"data/{number:09d}-{uuid.uuid4().hex[:8]}"
        merged.repartition("_part").write.partitionBy("_part").parquet(f"{self.root}/{target}")
        written = {n.removeprefix("_part=") for n in list_names(self.spark, f"{self.root}/{target}") if n.startswith("_part=")}
        folders = {p: f for p, f in folders.items() if int(p) not in touched} | {p: target for p in written}
        entry = json.dumps({"change": change, "parts": self.parts, "folders": folders})
        write_text_file(self.spark, f"{self.root}/_log/{number:09d}-{self._mark(change)}.json", entry)
        return True
