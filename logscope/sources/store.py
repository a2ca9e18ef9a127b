"""The tables of a single deployment, stored under a common root folder."""

from pyspark.sql import SparkSession

from logscope import schemas
from logscope.sources.log_table import LogTable
from logscope.sources.tables import AppendTable, JsonLinesTable, KeyedTable


class Store:
    """The output tables of all jobs. A table that has not been written to yet reads as empty.

    Each table is stored at ``<root>/<name>`` unless its location is overridden, as in
    ``Store(spark, root, archive="hdfs:///cold/logs")``.
    """

    def __init__(self, spark: SparkSession, root: str, **locations: str):
        self.spark = spark
        self.root = root.rstrip("/")

        def locate(name: str) -> str:
            return locations.pop(name, f"{self.root}/{name}")

        self.logs = LogTable(spark, locate("logs"))
        self.archive = LogTable(spark, locate("archive"))
        self.dead_letters = AppendTable(
            spark, locate("dead_letters"), schemas.DEAD_LETTER
        )
        self.repair_attempts = AppendTable(
            spark, locate("repair_attempts"), schemas.REPAIR_ATTEMPT
        )
        self.replayed_letters = AppendTable(
            spark, locate("replayed_letters"), schemas.REPLAYED_DEAD_LETTER
        )

        self.incidents = KeyedTable(
            spark, locate("incidents"), schemas.INCIDENT, ["id"]
        )
        self.events = JsonLinesTable(spark, locate("events"), schemas.INCIDENT_EVENT)
        self.answers = AppendTable(spark, locate("answers"), schemas.STORED_ANSWER)
        self.unknown_incidents = AppendTable(
            spark, locate("unknown_incidents"), schemas.UNKNOWN_INCIDENT
        )

        self.minute_rollup = KeyedTable(
            spark, locate("minute_rollup"), schemas.MINUTE_ROLLUP, ["service", "minute"]
        )
        self.incident_evidence = KeyedTable(
            spark, locate("incident_evidence"), schemas.EVIDENCE_TOTALS, ["id"]
        )
        self.error_bursts = KeyedTable(
            spark, locate("error_bursts"), schemas.ERROR_BURST, ["service", "start_ts"]
        )
        self.latency_alerts = AppendTable(
            spark, locate("latency_alerts"), schemas.LATENCY_ALERT
        )
        self.novelty_alerts = AppendTable(
            spark, locate("novelty_alerts"), schemas.NOVELTY_ALERT
        )
        self.overview_history = AppendTable(
            spark, locate("overview_history"), schemas.OVERVIEW_READING
        )

        if locations:
            raise ValueError(f"A store has no tables named {', '.join(locations)}")

    def obsolete_folders(self) -> list[str]:
        """List the folders that are no longer read, across all tables."""
        tables = (
            value for value in vars(self).values() if isinstance(value, AppendTable)
        )
        return [folder for table in tables for folder in table.obsolete_folders()]
