"""A persistent match-events table maintained from document deliveries.

The table is a list of Parquet folders.  A merge writes the events of new
deliveries to a folder of its own and then adds a numbered version that names
all folders in force; readers follow the greatest number, so a merge that stops
half way changes nothing.  What a merge costs depends on the deliveries, not on the
table.  Readers take each file's latest delivery; ``compact`` drops the others.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.schema import EVENT, EVENT_FIELDS
from touchline.operators import documents
from touchline.sources.tables import read_if_present

COLUMNS = ["file_name", "match_id", "seq", "modified_at"] + EVENT_FIELDS
SCHEMA = "file_name string, match_id string, seq bigint, modified_at timestamp, " + ", ".join(
    f"`{f.name}` {f.dataType.simpleString()}" for f in EVENT.fields)


class DocumentEventsTable:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _version(self, spark: SparkSession) -> tuple[int, list[str]]:
        """Number and folders of the latest version; (0, []) before the first merge."""
        versions = read_if_present(lambda: spark.read.schema("value string, version long").text(f"{self.path}/pointers"))
        if versions is None:
            return 0, []
        latest = versions.groupBy("version").agg(F.collect_list("value").alias("folders")).orderBy(F.desc("version")).first()
        return latest.version, latest.folders

    def _rows(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        """Rows of all deliveries in force or replaced."""
        if not folders:
            return spark.createDataFrame([], SCHEMA)
        return spark.read.schema(SCHEMA).parquet(*(f"{self.path}/{name}" for name in folders))

    def _commit(self, rows: DataFrame, version: int, kept: list[str]) -> None:
        """Write ``rows`` and put them in force beside the ``kept`` folders."""
        spark, name = rows.sparkSession, f"events-{uuid.uuid4().hex[:12]}"
        rows.select(*COLUMNS).write.mode("errorifexists").parquet(f"{self.path}/{name}")
        if kept and self._rows(spark, [name]).isEmpty():
            return
        spark.createDataFrame([(n,) for n in [*kept, name]], "value string").coalesce(1).write.text(
            f"{self.path}/pointers/version={version + 1}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current events: those of each file's latest delivery."""
        return documents.latest_events(self._rows(spark, self._version(spark)[1]))

    def merge(self, delivered: DataFrame) -> None:
        """Merge the rows of accepted deliveries, as ``documents.delivered_rows`` gives them; known deliveries are passed over."""
        version, folders = self._version(delivered.sparkSession)
        known = self._rows(delivered.sparkSession, folders).select(*documents.DELIVERY).distinct()
        new = delivered.dropDuplicates([*documents.DELIVERY, "seq"]).join(known, documents.DELIVERY, "left_anti")
        self._commit(new, version, folders)

    def compact(self, spark: SparkSession) -> None:
        """Rewrite the table as one folder without replaced deliveries."""
        version, folders = self._version(spark)
        rows = self._rows(spark, folders)
        latest = rows.groupBy("file_name").agg(F.max("modified_at").alias("modified_at"))
        self._commit(rows.join(latest, documents.DELIVERY), version, [])
