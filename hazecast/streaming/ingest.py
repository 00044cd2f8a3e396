"""Streaming live ingest: landed polls in, quarantine and upserted store out.

Each micro-batch runs the same job as the hourly batch ingest
(``run_live_ingest``): rejects are merged into the quarantine table by poll,
usable polls are paired and upserted into the store by city-hour with the
largest landing sequence winning. Both merges are idempotent, so a batch that
is replayed after a failure or a restart changes nothing, and there is no
lateness limit: a late or stale poll is judged only by its landing sequence.
Progress is kept in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazecast.schemas import LIVE_POLLS_SCHEMA


def read_polls(spark: SparkSession, landing_dir: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Landed poll files in ``landing_dir`` as a stream, under the declared schema."""
    reader = spark.readStream.schema(LIVE_POLLS_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(landing_dir)


def start_poll_ingest(
    spark: SparkSession,
    polls: DataFrame,
    store_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream; each batch quarantines rejects and upserts the rest."""
    from hazecast.plans.ingest import run_live_ingest

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        run_live_ingest(batch.sparkSession, batch, store_path, quarantine_path)

    writer = polls.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
