"""Clickstream jobs that run continuously as rows arrive.

Both jobs read the clickstream as a file stream with a declared all-text schema and keep
their progress in a checkpoint, so a stop and restart neither loses nor repeats a row.

* ``start_event_counts`` keeps daily event-name counts.  The aggregation has no
  watermark: a row dated before days already seen still counts, however late.  Its state
  holds one entry per (event name, day), a table bounded by the calendar; changed
  counts are appended to a changelog read back as the latest count per key.
* ``start_clickstream_load`` appends each micro-batch's events to the event fact and
  adds newly seen users to the user dimension.  Batches arrive in ``line_no`` order, so
  a new user's number - the users stored so far plus its first-appearance rank within
  the batch - matches numbering by first appearance over the whole stream.  Users are
  stored in buckets by a hash of their id, and a batch reads only the buckets of its own
  users.  One entry in a ledger makes a batch count in both warehouse tables at once; a
  batch that has its entry is skipped when replayed, so nothing is added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder import schemas
from larder.functions import text, times
from larder.operators.keys import number_rows
from larder.operators.ledger import LoadLedger
from larder.operators.lookup import lookup, materialise
from larder.operators.sinks import WAREHOUSE_DB
from larder.plans import clickstream

# Parts that stored users are dealt to; each batch with new users writes one file per part at most.
USER_BUCKETS = 64


def read_clickstream_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.CLICKSTREAM_RAW)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def event_count_updates(stream: DataFrame) -> DataFrame:
    """Running (event_name, event_date, events) counts of a clickstream stream."""
    cleaned = stream.select(
        text.clean_label(F.col("event_type")).alias("event_name"),
        times.event_date(text.present(F.col("event_time"))).alias("event_date"),
    )
    return cleaned.groupBy("event_name", "event_date").agg(F.count(F.lit(1)).alias("events"))


def start_event_counts(
    spark: SparkSession,
    source: str,
    result_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the daily event-count job, appending each batch's changed counts.

    The aggregation runs in update mode: a batch emits the new running count of every
    (name, day) it touched, tagged with its batch id, and appends them to
    ``result_path``.  Nothing is ever removed; ``current_event_counts`` reads the
    latest count per key.  A batch replayed after a failure appends the same values
    again, which the reader resolves to the same counts.
    """
    counts = event_count_updates(read_clickstream_stream(spark, source, files_per_batch))

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode(
            "append"
        ).parquet(result_path)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(append_changes)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_event_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """The result table: the latest count of each (event_name, event_date)."""
    changes = spark.read.parquet(result_path)
    return changes.groupBy("event_name", "event_date").agg(
        F.max_by("events", "batch_id").alias("events")
    )


def clickstream_ledger(spark: SparkSession, stream: str, database: str = WAREHOUSE_DB) -> LoadLedger:
    """The users and events that the stream named ``stream`` has stored.

    A name belongs to one checkpoint, as batches are told apart by their numbers.
    """
    tables = {t: schemas.WAREHOUSE[t] for t in ("dim_user", "fact_app_events")}
    ledger = LoadLedger(spark, "clickstream", tables, database=database, split={"dim_user": "bucket"}, area=f"stream_{stream}")
    ledger.prepare()
    return ledger


def _batch_users(ledger: LoadLedger, batch: DataFrame) -> DataFrame:
    """Each user of a batch with its first and last line, its rows, and its key if it is stored."""
    line = F.col(schemas.LINE_NO)
    users = materialise(
        batch.groupBy(text.present(F.col("user_id")).alias("user_id"))
        .agg(F.min(line).alias("_first"), F.max(line).alias("_last"), F.count(F.lit(1)).alias("_rows"))
        .withColumn("bucket", F.pmod(F.hash("user_id"), F.lit(USER_BUCKETS)))
    )
    buckets = [r[0] for r in users.select("bucket").distinct().collect()]
    stored = ledger.read("dim_user", buckets).select(F.col("user_id").alias("_seen"), "user_sk")
    return materialise(users.join(stored, F.col("user_id").eqNullSafe(F.col("_seen")), "left").drop("_seen"))


def load_batch(ledger: LoadLedger, batch: DataFrame, batch_id: int) -> None:
    """Add one micro-batch: its new users and its events, visible in the warehouse together.

    A batch that the ledger lists is skipped.  What an unfinished attempt wrote is never
    read, and the batch is written again beside it.
    """
    name = f"batch-{batch_id}-"
    if ledger.holds(name):
        return
    users = _batch_users(ledger, batch)
    stored = ledger.read("dim_user").count()
    new = number_rows(users.where("user_sk is null").drop("user_sk"), "_first", "_n", start=stored + 1).frame
    new = new.withColumn("user_sk", F.concat(F.lit("CLK_U"), F.col("_n").cast("string")))
    written = ledger.writer(name)
    written.write("dim_user", new.select("user_sk", "user_id", "bucket").repartition("bucket"), partition_by=["bucket"])

    # Keys weighted by their rows in the batch, so the event lookup can broadcast them or
    # split off users with a large share of the batch.
    columns = [F.col("user_id").alias("_uid"), "user_sk", "_rows"]
    keys = materialise(users.where("user_sk is not null").select(*columns).unionByName(new.select(*columns)))
    fact = lookup(
        clickstream.typed_events(batch), keys, [("user_id", "_uid")], ["user_sk"], how="left",
        weight_col="_rows", rows=keys.count(), null_safe=True,
    )
    written.write("fact_app_events", fact.select(*schemas.FACT_APP_EVENTS.fieldNames()))
    ledger.commit(written, users.agg(F.max("_last")).first()[0])
    ledger.publish()


def start_clickstream_load(
    spark: SparkSession,
    source: str,
    ledger: LoadLedger,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the load of users and events; ``dw`` shows them from the first batch on."""
    stream = read_clickstream_stream(spark, source, files_per_batch)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: load_batch(ledger, batch, batch_id)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")
