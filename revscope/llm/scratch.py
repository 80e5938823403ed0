"""Intermediate tables of one run, kept where every executor can read them."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from revscope.session import checkpoint_root


class Scratch:
    """A fresh folder under `spark.checkpoint.dir`.

    A saved table cuts the lineage: later steps reread it after losing an
    executor instead of repeating the work behind it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{job}-{uuid4().hex}"
        self._made: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(self.path(name))
        self._made.add(name)
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        """Delete tables that this object saved and no later step reads."""
        for name in self._made.intersection(names):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._made.discard(name)
