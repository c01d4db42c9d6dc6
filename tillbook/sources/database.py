"""Read and write relational database tables over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillbook.runtime import JobError

JDBC_CONFIG_PREFIX = "spark.tillbook.jdbc."
DEFAULT_CONNECTIONS = 8


@dataclass(frozen=True)
class Database:
    """A database configured by Spark JDBC options. ``numPartitions`` caps the connection count."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Create an instance from the ``spark.tillbook.jdbc.*`` config (``url``, ``user`` etc.)."""
        options = {
            key.removeprefix(JDBC_CONFIG_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(JDBC_CONFIG_PREFIX)
        }
        if not options.get("url"):
            raise JobError(
                f"No database is configured: set {JDBC_CONFIG_PREFIX}url to a JDBC URL."
            )
        return cls(spark, options)

    @property
    def _options(self) -> dict[str, str | int]:
        defaults = {
            "numPartitions": DEFAULT_CONNECTIONS,
            "fetchsize": 10_000,
            "batchsize": 10_000,
        }
        return {**defaults, **self.options}

    def _load(self, query: str, **options: str | int) -> DataFrame:
        # Disable predicate pushdown because the database may ignore case or trailing spaces.
        options.update(dbtable=f"({query}) selected", pushDownPredicate="false")
        return (
            self.spark.read.format("jdbc")
            .options(**{**self._options, **options})
            .load()
        )

    def read(
        self, table: str, partition_column: str, predicate: str = "1 = 1"
    ) -> DataFrame:
        """Read rows matching a SQL predicate in parallel, range-partitioned by an integer key."""
        from_clause = f"FROM {table} WHERE {predicate}"
        low, high = self._load(
            f'SELECT MIN("{partition_column}") AS low, MAX("{partition_column}") AS high {from_clause}'
        ).first()
        return self._load(
            f"SELECT * {from_clause}",
            partitionColumn=partition_column,
            lowerBound=low or 0,
            upperBound=high or 0,
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows, creating the table if needed.

        Each task runs in its own transaction. A task that fails just after committing is retried,
        so writes are at-least-once.
        """
        writer = (
            df.write.format("jdbc").options(**self._options).option("dbtable", table)
        )
        writer.mode("append").save()
