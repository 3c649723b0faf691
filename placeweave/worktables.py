"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from placeweave.session import checkpoint_dir


class WorkTables:
    """Parquet tables of one run, in a fresh folder under the checkpoint folder.

    A table that is written once can be read by many later steps, and a lost
    executor costs no recomputation.  :meth:`release` deletes tables that this
    object wrote itself, once nothing reads them any more.
    """

    def __init__(self, spark):
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark).rstrip('/')}/work-{uuid.uuid4().hex}"
        self.paths: dict[str, str] = {}

    def store(self, name: str, table: DataFrame) -> DataFrame:
        path = self.paths[name] = f"{self.folder}/{name}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def release(self, *names: str) -> None:
        jvm = self.spark._jvm
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
