"""A table kept current by merging batches of changes.

Every batch appends its changes; after some batches they are merged with the table into a new base
version. So a reader merges the base with a bounded number of batches, however long the stream
has run, and no batch rewrites the whole table on its own. The merge must give the same result in any order and
when a change is met twice; then a batch replayed after a stop neither loses nor doubles anything.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..sources.publish import latest_release, publish, read_published


@dataclass
class UpsertTable:
    """The table under ``root``; ``merge`` reduces the union of rows and changes to the current rows."""

    spark: SparkSession
    root: str
    merge: Callable[[DataFrame], DataFrame]
    partition_by: Sequence[str] = ()
    compact_every: int = 10

    def _changes(self, base: int) -> str:
        # Changes lie with the base that they follow: the next base leaves them all behind.
        return f"{self.root}/changes/base={base}"

    def write(self, changes: DataFrame, batch: int) -> None:
        """Add the changes of batch number ``batch``, and make a new base once enough have gathered."""
        release = latest_release(self.spark, self.root)
        base = release.number if release else 0
        changes.write.mode("overwrite").parquet(f"{self._changes(base)}/batch={batch}")
        if batch + 1 - base >= self.compact_every:
            publish({"table": self.read()}, self.root, self.partition_by, number=batch + 1)

    def read(self) -> DataFrame:
        """The current rows."""
        release = latest_release(self.spark, self.root)
        try:
            rows = self.spark.read.option("recursiveFileLookup", True).parquet(self._changes(release.number if release else 0))
        except AnalysisException as error:
            if release is None or error.getCondition() != "PATH_NOT_FOUND":
                raise
            return read_published(self.spark, self.root, "table", release)
        if release:
            rows = rows.unionByName(read_published(self.spark, self.root, "table", release))
        return self.merge(rows)
