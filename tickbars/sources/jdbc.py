"""Serving table in a relational database, through Spark's JDBC data source.

Executors write a micro-batch to a staging table in parallel; one ``MERGE``
then moves it into the serving table, so readers see all of a batch or
nothing. The database's JDBC driver must be on the classpath; credentials come from the caller.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickbars.sources.schemas import SERVING_COLUMNS, SERVING_KEY


def merge_statement(table: str, staging: str) -> str:
    """SQL that moves staged bars into the serving table: one row per bar, of the highest ``batch_id``."""
    columns = [*SERVING_COLUMNS, "batch_id"]
    same = " AND ".join(f"t.{c} IS NOT DISTINCT FROM s.{c}" for c in SERVING_KEY)
    changed = ", ".join(f"{c} = s.{c}" for c in columns if c not in SERVING_KEY)
    return (f"MERGE INTO {table} AS t USING {staging} AS s ON {same} "
            f"WHEN MATCHED AND s.batch_id >= t.batch_id THEN UPDATE SET {changed} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES ({', '.join(f's.{c}' for c in columns)})")


def merge_writer(table: str, stage: Callable[[DataFrame, str], None], execute: Callable[[str], None]) -> Callable[[DataFrame, int], None]:
    """Function that writes a batch of serving rows with their ``batch_id`` in one transaction.

    ``stage(rows, name)`` replaces a staging table, ``execute(sql)`` runs a statement and commits; see :func:`jdbc`.
    A batch that is retried finds its own rows and changes nothing.
    """
    staging = f"{table}_staging"

    def write(rows: DataFrame, batch_id: int) -> None:
        stage(rows.select(*SERVING_COLUMNS, "batch_id"), staging)
        execute(merge_statement(table, staging))

    return write


def jdbc(spark: SparkSession, url: str, properties: dict[str, str]) -> tuple[Callable[[DataFrame, str], None], Callable[[str], None]]:
    """``stage`` and ``execute`` for a database that JDBC reaches."""
    def execute(sql: str) -> None:
        values = spark._jvm.java.util.Properties()
        for name, value in properties.items():
            values.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(url, values)
        try:
            connection.setAutoCommit(False)
            connection.createStatement().executeUpdate(sql)
            connection.commit()
        finally:
            connection.close()

    return lambda rows, name: rows.write.jdbc(url, name, mode="overwrite", properties=properties), execute


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               lower_batch: int | None = None, upper_batch: int | None = None, partitions: int = 8) -> DataFrame:
    """Read the serving table, split into ``partitions`` parallel range reads on batch_id when bounds are given."""
    if lower_batch is not None and upper_batch is not None:
        df = spark.read.jdbc(url, table, column="batch_id", lowerBound=lower_batch, upperBound=upper_batch,
                             numPartitions=partitions, properties=properties)
    else:
        df = spark.read.jdbc(url, table, properties=properties)
    return df.select(*SERVING_COLUMNS, "batch_id")
