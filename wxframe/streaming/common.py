"""Shared pieces of the streaming jobs: sources, per-batch update sinks and
reading the latest state back."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch_id"

# Every so many batches, a batch writes the state of all keys instead of those it
# updated.  Reading the current state never goes back further than that.
FULL_STATE_EVERY = 100


def read_stream(spark: SparkSession, folder: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stored_table(data_dir: str, table: str) -> str:
    """A stored table as a stream's source, be it one file or a folder of parts.

    A stream's source must be a folder or a pattern, so the name is a pattern
    that matches only itself.
    """
    return f"{data_dir}/{{{table}.parquet}}"


def batch_update_writer(out_path: str, keys: Sequence[str],
                        announce: Callable[[list], None] | None = None
                        ) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each batch's updated rows to its own
    ``batch_id=<n>`` folder.

    A batch replayed after a failure recomputes the same rows from the same
    offsets and state version and overwrites its own folder, so the sink is
    idempotent and every update lands exactly once.  One batch in
    ``FULL_STATE_EVERY`` writes the rows of all keys.

    ``announce`` gets the rows of each batch that differ from the state before it,
    after they are written; it is meant for states of a few keys.
    """
    root = out_path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        full = (batch_id + 1) % FULL_STATE_EVERY == 0
        rows = batch
        if full or announce:
            spark = batch.sparkSession
            values = [c for c in batch.columns if c not in keys]
            before = latest_updates(spark, root, keys, values, batch.schema, until=batch_id)
        if full:
            rows = batch.unionByName(before.join(batch.select(*keys), list(keys), "left_anti"))
        folder = f"{root}/{BATCH_COLUMN}={batch_id}"
        rows.write.mode("overwrite").parquet(folder)
        if announce:
            written = spark.read.schema(batch.schema).parquet(folder)
            changed = written.exceptAll(before).orderBy(*keys).collect()
            if changed:
                announce(changed)

    return write


def start_update_stream(updates: DataFrame, out_path: str, checkpoint: str,
                        keys: Sequence[str], available_now: bool = True,
                        processing_time: str | None = None,
                        announce: Callable[[list], None] | None = None) -> StreamingQuery:
    """Run a streaming aggregate in update mode into per-batch folders."""
    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(batch_update_writer(out_path, keys, announce))
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_updates(spark: SparkSession, out_path: str, keys: Sequence[str],
                   values: Sequence[str], schema: str | StructType,
                   until: int | None = None) -> DataFrame:
    """Current value of every key: its row from the latest batch that updated it.

    ``schema`` (of keys and values) types the empty result returned before any
    batch has run.  With ``until``, only batches before that one count.  Folders
    before the last one with the rows of all keys aren't read.
    """
    try:
        history = spark.read.parquet(out_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    batches = {int(re.search(rf"/{BATCH_COLUMN}=(\d+)/", path)[1]) for path in history.inputFiles()}
    last = max((b for b in batches if until is None or b < until), default=-1)
    first = (last + 1) // FULL_STATE_EVERY * FULL_STATE_EVERY - 1
    history = history.where(F.col(BATCH_COLUMN).between(first, last))
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_latest")
    return (history.groupBy(*keys).agg(latest)
            .select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values]))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input; re-raise failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
