"""Monthly figures kept current from a feed that sends decisions in numbered lots.

Lots arrive in ascending order; a micro-batch may hold one or many, or a part of one.
For each micro-batch, the sink fetches the records that stood for the batch's decisions
so far, finds the records that take over from them, and logs two things:

* ``moves``: what each lot adds to and takes from each month and area. A decision that
  leaves a month is taken back there, however old the month is.
* ``leading``: the records that now stand for their decision, for later batches.

Figures are running sums of the moves, so no report reads decisions again. A batch that
runs again after a stop finds the same records and logs the same moves; each batch's
moves are one file, and one file per batch counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.functions import trim_spaces
from acervo.plans import history
from acervo.sources.extract import EXTRACT_COLUMNS
from acervo.streaming import logs

RECORDS = ", ".join(f"`{name}` string" for name in EXTRACT_COLUMNS)
FEED_SCHEMA = f"{RECORDS}, lote bigint"
MOVES = "lote bigint, mes string, area string, decisoes bigint, monocraticas bigint"


@dataclass
class FeedSink:
    """Logs what one micro-batch of feed records changes."""

    root: str
    chambers: DataFrame

    def earlier(self, records: DataFrame, batch_id: int) -> DataFrame:
        """What stood for the decisions of ``records`` before this batch, without a lot."""
        log = logs.read_log(records.sparkSession, f"{self.root}/leading", RECORDS)
        key = trim_spaces(F.col("_id"))
        met = records.select(key.alias("__id")).distinct()
        known = log.where(F.col("batch") < batch_id).withColumn("__id", key).join(met, "__id", "left_semi")
        last = known.groupBy("__id").agg(F.max_by(F.struct(*EXTRACT_COLUMNS), "batch").alias("__last"))
        return last.select("__last.*", F.lit(None).cast("bigint").alias("lote"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        folder = logs.attempt_folder(batch_id)
        records = batch.select(*EXTRACT_COLUMNS, "lote")
        leading = history.leading_records(records.union(self.earlier(records, batch_id))).persist()
        try:
            now = leading.where(F.col(history.SINCE).isNotNull() & F.col(history.UNTIL).isNull())
            now.select(*EXTRACT_COLUMNS).write.parquet(f"{self.root}/leading/{folder}")
            moves = history.figure_moves(history.treated_states(leading, self.chambers))
            logs.write_whole(moves, f"{self.root}/moves/{folder}")
        finally:
            leading.unpersist()


def run_feed(spark: SparkSession, folder: str, chambers: DataFrame, output: str, file_pattern: str | None = None) -> None:
    """Process what has arrived in ``folder`` since the last run with this ``output``, and stop."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    query = (
        reader.parquet(folder).writeStream.foreachBatch(FeedSink(output, chambers))
        .option("checkpointLocation", f"{output}/_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()


def month_updates(spark: SparkSession, output: str) -> DataFrame:
    """Each month and area after every lot that moved its figures, late records included."""
    return history.figures_after_moves(logs.once_per_batch(logs.read_log(spark, f"{output}/moves", MOVES)))
