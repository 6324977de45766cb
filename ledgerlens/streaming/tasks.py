"""A worker that decodes a stream of task messages and writes them partitioned by route."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from ledgerlens.operators.tasks import PAYLOAD_FIELDS, decode_tasks


class TaskWorker:
    """Writes decoded tasks to ``<output>/tasks/route=<route>``. Unprocessable records retain their raw ``message``.

    Spark's file sink logs each completed batch, so messages are written exactly once across restarts.
    """

    def __init__(self, messages_df: DataFrame, output: str):
        raw_message = when(~col("route").isin(list(PAYLOAD_FIELDS)), col("message"))
        self._routed = decode_tasks(messages_df).withColumn("message", raw_message)
        self._output = output

    def writer(self) -> DataStreamWriter:
        paths = {
            "path": f"{self._output}/tasks",
            "checkpointLocation": f"{self._output}/_checkpoint",
        }
        return (
            self._routed.writeStream.format("parquet")
            .partitionBy("route")
            .options(**paths)
        )

    def read(self) -> DataFrame:
        return self._routed.sparkSession.read.schema(self._routed.schema).parquet(
            f"{self._output}/tasks"
        )
