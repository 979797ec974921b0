"""Incremental ingestion of landed weather documents with Structured Streaming.

Landed documents (JSON lines) are read as a file stream with the fixed nested schema. The ids of
processed documents are kept in a stored table, in ranges of ids, so every document counts once, however
often it is re-landed and across stops and restarts. A micro-batch reads only the ranges that its own
ids fall into; the stream itself keeps no state that would grow with the feed. Each micro-batch then

* sends documents whose ``cod`` is not 200 to the quarantine folder,
* flattens, explodes, converts and conforms the rest to the typed flat rows (the same steps as
  the batch jobs), sending rows that do not fit the types to the rejects folder,
* writes the flat rows as Parquet, and
* appends them to the SQL table, created typed if absent.

``foreachBatch`` may replay a micro-batch after a failure, so every write of batch N goes to
places owned by batch N only (folder ``batch=N`` and table partition ``ingest_batch = N``) and
overwrites them: a replay rewrites the same rows instead of adding copies. Each id is stored with the
batch that brought it, so a replay takes its own documents for new again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import nested
from ..plans.weather import OBSERVATION_SCHEMA, ROUNDED, TARGET, flat_readings
from ..sources.files import JSON_TIME
from ..sources.keyed import KeyedTable

FLAT_COLUMNS = [("doc_id", "bigint"), ("weather_pos", "int"), *TARGET]


def land_documents(obs: DataFrame, landing: str) -> None:
    """Add documents to the landing folder as JSON lines (new files; earlier files stay)."""
    obs.write.mode("append").option("timestampFormat", JSON_TIME).json(landing)


def flat_rows(docs: DataFrame) -> nested.Conformed:
    """Documents with cod 200 as typed flat rows: one per weather element (one with null
    element fields when the array is empty or null), key ``(doc_id, weather_pos)``."""
    return nested.conform(flat_readings(docs), FLAT_COLUMNS, ROUNDED)


class ObservationIngest:
    """One ingestion pipeline: a landing folder, its output folders, checkpoint and SQL table.

    ``run()`` processes everything landed since the last run and stops (``availableNow``);
    call it on a schedule. ``rows()`` reads the flat output back.
    """

    def __init__(self, spark: SparkSession, landing: str, output: str, checkpoint: str,
                 table: str = "weather_data", max_files_per_trigger: int | None = None):
        self.spark = spark
        self.landing = landing
        self.output = output
        self.checkpoint = checkpoint
        self.table = table
        self.max_files_per_trigger = max_files_per_trigger

    @property
    def rows_path(self) -> str:
        return f"{self.output}/rows"

    @property
    def quarantine_path(self) -> str:
        return f"{self.output}/quarantine"

    @property
    def rejects_path(self) -> str:
        return f"{self.output}/rejects"

    def create_table(self) -> None:
        cols = ", ".join(f"`{n}` {t.upper()}" for n, t in TARGET)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({cols}, ingest_batch BIGINT) "
                       f"USING parquet PARTITIONED BY (ingest_batch)")

    def run(self, timeout_seconds: float | None = None) -> None:
        """Process every document landed since the last run, then stop."""
        self.create_table()
        reader = self.spark.readStream.schema(OBSERVATION_SCHEMA).option("timestampFormat", JSON_TIME)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        query = (reader.json(self.landing).writeStream.foreachBatch(self._write_batch)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        if timeout_seconds is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_seconds):
            query.stop()
            raise TimeoutError("observation ingest did not finish in time")
        if query.exception() is not None:
            raise query.exception()

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = KeyedTable(spark, f"{self.output}/seen", "doc_id")
        docs = self._unseen(batch, seen.rows_near(batch), batch_id).persist()
        try:
            bad = docs.where(F.col("cod").isNull() | (F.col("cod") != 200))
            bad.write.mode("overwrite").parquet(f"{self.quarantine_path}/batch={batch_id}")
            conformed = flat_rows(docs.where(F.col("cod") == 200))
            conformed.rejects.write.mode("overwrite").parquet(f"{self.rejects_path}/batch={batch_id}")
            out = f"{self.rows_path}/batch={batch_id}"
            conformed.rows.write.mode("overwrite").parquet(out)
            view = f"_ingest_batch_{batch_id}"
            spark.read.parquet(out).createOrReplaceTempView(view)
            cols = ", ".join(f"`{n}`" for n, _ in TARGET)
            spark.sql(f"INSERT OVERWRITE TABLE {self.table} PARTITION (ingest_batch = {int(batch_id)}) "
                      f"SELECT {cols} FROM {view}")
            spark.catalog.dropTempView(view)
            ids = docs.select("doc_id", F.lit(batch_id).cast("long").alias("batch"))
            seen.merge(ids, lambda stored, new: new if stored is None else
                       stored.unionByName(new).groupBy("doc_id").agg(F.min("batch").alias("batch")))
        finally:
            docs.unpersist()

    @staticmethod
    def _unseen(batch: DataFrame, seen: DataFrame | None, batch_id: int) -> DataFrame:
        """One row per document of the batch that no earlier batch brought; documents without an id count as one."""
        docs = batch.dropDuplicates(["doc_id"])
        if seen is None:
            return docs
        earlier = seen.where(F.col("batch") < batch_id).select(F.col("doc_id").alias("_seen"))
        return docs.join(earlier, F.col("doc_id").eqNullSafe(F.col("_seen")), "left_anti")

    def rows(self) -> DataFrame:
        """The flat rows written so far, ``doc_id, weather_pos`` and the 29 typed columns."""
        names = [n for n, _ in FLAT_COLUMNS]
        try:
            return self.spark.read.parquet(self.rows_path).select(*names)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            schema = ", ".join(f"`{n}` {t}" for n, t in FLAT_COLUMNS)
            return self.spark.createDataFrame([], schema)

    def table_rows(self) -> DataFrame:
        """The SQL table read back, without its batch partition column."""
        return self.spark.table(self.table).drop("ingest_batch")
