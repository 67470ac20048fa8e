"""State tables of a micro-batch job, in two slots that take turns.

A job run with ``foreachBatch`` counts its steps: one per micro-batch, and one more when
it settles what it still holds at the end of a run. Its state lies in small Parquet
tables under its checkpoint folder. Step ``n`` reads what step ``n - 1`` wrote and
overwrites what step ``n - 2`` left, so the state never holds more than two versions, and a
step that failed half-way can be repeated. Outputs have one folder per step, which a
repeated step replaces; ``write_progress`` closes the step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_type(**columns: str | T.DataType) -> T.StructType:
    """The type of a row with these columns, in order."""
    row = T.StructType()
    for name, kind in columns.items():
        row.add(name, kind)
    return row


class BatchState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str, step: int) -> str:
        return f"{self.root}/{name}/slot={step % 2}"

    def read(self, name: str, step: int, schema: T.StructType) -> DataFrame:
        """The version written by the step before ``step`` (empty for the first)."""
        if step == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name, step - 1))

    def write(self, df: DataFrame, name: str, step: int) -> None:
        df.write.mode("overwrite").parquet(self.path(name, step))

    def latest(self, name: str, last_step: int, schema: T.StructType) -> DataFrame:
        """The version written by ``last_step``, to be read before the job goes on."""
        return self.read(name, last_step + 1, schema)


def output_path(root: str, name: str, batch_id: int) -> str:
    """Folder of one batch's rows of an output log."""
    return f"{root.rstrip('/')}/{name}/batch_id={batch_id}"


def write_output(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(output_path(root, name, batch_id))


def read_output(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Every batch's rows of an output log, with their ``batch_id``."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).option("basePath", f"{root}/{name}").parquet(f"{root}/{name}/batch_id=*")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], full)
        raise


PROGRESS_ROW = T.StructType([T.StructField("step", T.LongType()), T.StructField("batch", T.LongType())])


def write_progress(spark: SparkSession, root: str, step: int, batch_id: int) -> None:
    """Record that ``step`` finished all of its writes, with the last micro-batch taken in."""
    BatchState(spark, root).write(spark.createDataFrame([(step, batch_id)], PROGRESS_ROW), "progress", step)


def read_progress(spark: SparkSession, root: str) -> tuple[int, int]:
    """The last finished step and the last micro-batch taken in; -1 each before the first."""
    try:
        done = spark.read.schema(PROGRESS_ROW).parquet(f"{root.rstrip('/')}/progress/slot=*")
        last = done.agg(F.max(F.struct("step", "batch")).alias("last")).first()["last"]
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        last = None
    return (-1, -1) if last is None else (last["step"], last["batch"])
