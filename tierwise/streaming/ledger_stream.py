"""Load raw extract files into a ledger as they arrive, with Structured Streaming.

The file source reads new parquet files of a landing folder with the declared
schema; every micro-batch is merged into the ledger with the same idempotent
merge as the batch load (``tierwise.plans.ingest.merge_batch``). The stream's
checkpoint records which files each batch covered, so after a stop the query
resumes with the first unfinished batch; replaying a batch that was partly
written gives the same ledger because the merge is idempotent.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tierwise.plans.ingest import LedgerSpec, merge_batch
from tierwise.sources.schemas import SCHEMAS


def start_ledger_stream(spark: SparkSession, landing: str, spec: LedgerSpec, ledger_path: str, quarantine_path: str,
                        checkpoint_location: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the load of the files under `landing` into `ledger_path`.

    With ``available_now`` the query processes what is there and stops (a
    scheduled job); otherwise it keeps polling the folder."""
    reader = spark.readStream.schema(SCHEMAS[spec.source])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)

    merging = replace(spec, replace_partitions=False)  # files of one month may arrive in several batches

    def each(batch, _batch_id):
        merge_batch(batch, merging, ledger_path, quarantine_path)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
