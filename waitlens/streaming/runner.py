"""Run streaming queries with exactly-once writes across restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from waitlens.scratch import scratch_scope
from waitlens.sources.contents import format_batch_name
from waitlens.sources.loads import AppendOnlyTable


@dataclass(frozen=True)
class Run:
    """Streaming query settings. `checkpoint` is the checkpoint directory on shared storage.

    By default the query processes all available data, and the call blocks until it terminates. With a trigger
    interval such as `every="1 minute"` it runs indefinitely, and the call returns the active query.
    """

    checkpoint: str
    every: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query from a writer whose sink is already configured."""
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.every:
            return writer.trigger(processingTime=self.every).start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    def into(
        self,
        table: AppendOnlyTable,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, str], object],
        mode: str = "append",
        side_tables: Sequence[AppendOnlyTable] = (),
    ) -> StreamingQuery:
        """Call `write_batch(batch_df, load_name)` for each micro-batch not yet committed to `table`.

        Spark replays the last batch on restart. The table tracks the stream's last committed batch ID, so writes
        are idempotent. `write_batch` must write any `side_tables` first, under the same load name. After every batch,
        all these tables compact their small loads as needed, so long-running streams need no separate maintenance.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            load_name = format_batch_name(
                f"stream-{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}",
                batch_id,
            )
            if table.has(load_name):
                # Stateful operators save their state only when the batch is computed.
                batch_df.write.format("noop").mode("append").save()
            else:
                with scratch_scope(spark):
                    write_batch(batch_df, load_name)
            for output_table in (*side_tables, table):
                output_table.merge_small_loads()

        return self.start(
            stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
        )
