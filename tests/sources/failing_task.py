"""Run an atomic JDBC append in which one task fails after some of its rows have been committed.

This needs a Spark session with task retries enabled, so it runs in a separate process.
"""

from __future__ import annotations

import json

from pyspark import TaskContext
from pyspark.sql.types import StructType

from quotehouse import schemas
from quotehouse.session import build_session
from quotehouse.sources import jdbc


def main() -> None:
    spark = build_session("local[2,2]")
    original_send = jdbc._send
    counts = {}

    def fail_once_after_last_batch(batches):
        yield from batches
        if (TaskContext.get().partitionId(), TaskContext.get().attemptNumber()) == (
            1,
            0,
        ):
            raise OSError("lost")

    def send_and_count(df, *target) -> None:
        original_send(df.mapInArrow(fail_once_after_last_batch, df.schema), *target)
        counts["staged"] = jdbc.read_jdbc(spark, *target).count()

    jdbc._send = send_and_count
    with jdbc.trial_table(spark, "numbers") as (database, table):
        # Without transactions, every batch is committed as soon as it is sent.
        autocommit_database = jdbc.Database(
            database.url, {"isolationLevel": "NONE", "batchsize": "10"}
        )
        jdbc.create_table(
            spark, database, table, StructType(schemas.required(n=schemas.LONG))
        )
        counts["published"] = jdbc.append_jdbc(
            spark.range(0, 400, 1, 4).toDF("n"), autocommit_database, table, atomic=True
        )
        counts["distinct"] = jdbc.read_jdbc(spark, database, table).distinct().count()
    print(json.dumps(counts))


if __name__ == "__main__":
    main()
