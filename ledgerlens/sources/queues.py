"""A message queue backed by a folder of text files, one message per line."""

from pyspark.sql import DataFrame, SparkSession


class QueueFolder:
    def __init__(self, spark: SparkSession, root: str, name: str):
        self._spark = spark
        self.path = f"{root}/{name}"

    def push(self, messages: DataFrame) -> None:
        """Enqueue the ``message`` column. Files appear atomically, so consumers never see a partial file."""
        messages.select("message").write.mode("append").text(self.path)

    def read(self) -> DataFrame:
        return self._spark.read.text(self.path).toDF("message")

    def stream(self) -> DataFrame:
        return self._spark.readStream.text(self.path).toDF("message")
