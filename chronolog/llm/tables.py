"""Tables that a job writes between its steps, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolog.session import run_dir

BROADCAST_ROWS = 1_000_000  # of a few numbers each: some tens of MB


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Steps:
    """Parquet tables of one run of a job, in a new folder under the shared
    checkpoint folder. They cut lineage and outlive lost executors. ``drop``
    removes a table that this run wrote and no longer needs."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.written = spark, run_dir(spark, job), set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm = self.spark._jvm
        for name in self.written & set(names):
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
            self.written.discard(name)


def small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it is a written table of at most
    ``BROADCAST_ROWS`` rows; a larger one is left to a shuffled join."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
