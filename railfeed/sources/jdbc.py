"""Loading station rows into a relational table that holds the primary key.

The database enforces the key; rows whose key exists are skipped and the
stored row stays as it is, while any other error (a null in a required
column, an over-long text) fails the load.  Rows are written in bulk to a
staging table by Spark's JDBC writer (in parallel, one connection per
partition), then moved with one set-based statement, so a replay of the same
rows inserts nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from railfeed import schemas as S
from railfeed.operators.stations import enforce_station_constraints

_COLS = ", ".join(S.STATION_COLUMNS)
_KEY = ", ".join(S.STATION_KEY)

# Statements that move staged rows into the target, skipping existing keys.
INSERT_IGNORING_CONFLICTS = {
    "postgresql": (
        f"INSERT INTO {{target}} ({_COLS}) SELECT {_COLS} FROM {{staging}} "
        f"ON CONFLICT ({_KEY}) DO NOTHING"
    ),
    "ansi": (
        f"MERGE INTO {{target}} t USING {{staging}} s ON "
        + " AND ".join(f"t.{c} = s.{c}" for c in S.STATION_KEY)
        + f" WHEN NOT MATCHED THEN INSERT ({_COLS}) VALUES ("
        + ", ".join(f"s.{c}" for c in S.STATION_COLUMNS)
        + ")"
    ),
}


def _execute(spark, url: str, properties: dict, sql: str) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(sql)
        stmt.close()
    finally:
        conn.close()


def insert_station_rows(
    rows: DataFrame,
    url: str,
    target: str,
    properties: dict,
    dialect: str = "postgresql",
    staging: str | None = None,
) -> None:
    """Insert station rows into ``target``, skipping keys already stored.

    Each row is first checked (null required column or text over 100
    characters fails the job).  Within the batch only the first row per key
    may be inserted, so callers pass rows already deduplicated per key.
    """
    staging = staging or f"{target}_staging"
    checked = enforce_station_constraints(rows).select(*S.STATION_COLUMNS)
    checked.write.jdbc(url, staging, mode="overwrite", properties=properties)
    _execute(
        rows.sparkSession,
        url,
        properties,
        INSERT_IGNORING_CONFLICTS[dialect].format(target=target, staging=staging),
    )
