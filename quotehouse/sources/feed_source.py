"""A Spark data source that executes a queue of requests as one batch or as a stream of micro-batches (waves).

Requests are written once, with one partition (slot) per task and wave, and each task reads only its own.
The stream offset is the wave count, so a query restarted from its checkpoint resumes with the next wave.
Tasks read the queue through ``pyarrow.fs``, which supports local and mounted directories, HDFS, S3 and GCS.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotehouse.sources.files import HadoopFileSystem

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESPONSES_PER_BATCH = 64


@dataclass(frozen=True)
class RequestQueue:
    """Requests stored at ``uri``, hash-partitioned into ``waves`` micro-batches of ``tasks`` slots each."""

    uri: str
    waves: int
    tasks: int

    @classmethod
    def write(
        cls, requests_df: DataFrame, folder: str, num_waves: int, num_tasks: int
    ) -> RequestQueue:
        """Write the requests to a new directory, hash-partitioned by ``request_id``."""
        bucketed_df = requests_df.withColumn(
            "_slot", F.pmod(F.xxhash64("request_id"), F.lit(num_waves * num_tasks))
        )
        bucketed_df.repartition("_slot").write.partitionBy("_slot").parquet(folder)
        return cls(
            HadoopFileSystem(requests_df.sparkSession, folder).uri(),
            num_waves,
            num_tasks,
        )

    def slots(self, start_wave: int, end_wave: int) -> list[InputPartition]:
        return [
            InputPartition(slot)
            for slot in range(start_wave * self.tasks, end_wave * self.tasks)
        ]

    def requests_in(self, slot: int) -> Iterator[list[dict[str, Any]]]:
        filesystem, root = fs.FileSystem.from_uri(self.uri)
        for file_info in filesystem.get_file_info(
            fs.FileSelector(f"{root}/_slot={slot}", allow_not_found=True)
        ):
            if file_info.base_name.startswith("part-"):
                with pq.ParquetFile(
                    file_info.path, filesystem=filesystem
                ) as parquet_file:
                    yield from (
                        batch.to_pylist()
                        for batch in parquet_file.iter_batches(_RESPONSES_PER_BATCH)
                    )


@dataclass(frozen=True)
class RequestExecutor:
    """Maps each request row to a row of ``schema`` with ``call``, using ``threads`` threads per task."""

    call: Callable[[Mapping[str, Any]], Mapping[str, Any]]
    schema: StructType
    threads: int


def read_responses(
    spark: SparkSession, queue: RequestQueue, request_executor: RequestExecutor
) -> DataFrame:
    """Return the responses for the whole queue. Every action on the result re-executes the requests."""
    return spark.read.format(
        _register_data_source(spark, queue, request_executor)
    ).load()


def stream_responses(
    spark: SparkSession, queue: RequestQueue, request_executor: RequestExecutor
) -> DataFrame:
    """Stream the responses, one wave per micro-batch. A queue can be used with only one checkpoint."""
    return spark.readStream.format(
        _register_data_source(spark, queue, request_executor)
    ).load()


class _BaseResponseReader:
    def __init__(self, queue: RequestQueue, request_executor: RequestExecutor):
        self._queue = queue
        self._caller = request_executor

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._caller.schema)
        with ThreadPoolExecutor(self._caller.threads) as pool:
            for requests in self._queue.requests_in(partition.value):
                yield pa.RecordBatch.from_pylist(
                    list(pool.map(self._caller.call, requests)), schema
                )


class _BatchResponseReader(_BaseResponseReader, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return self._queue.slots(0, self._queue.waves)


class _StreamResponseReader(_BaseResponseReader, DataSourceStreamReader):
    """Writes a marker file for each offset it reports, because Spark doesn't give a restarted reader its offset."""

    _offered: int | None = None

    def initialOffset(self) -> dict:
        return {"waves": 0}

    def latestOffset(self) -> dict:
        filesystem, root = fs.FileSystem.from_uri(self._queue.uri)
        if self._offered is None:
            filesystem.create_dir(f"{root}/_offered")
            self._offered = len(
                filesystem.get_file_info(fs.FileSelector(f"{root}/_offered"))
            )
        if self._offered < self._queue.waves:
            self._offered += 1
            filesystem.open_output_stream(f"{root}/_offered/{self._offered}").close()
        return {"waves": self._offered}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self._queue.slots(start["waves"], end["waves"])


def _register_data_source(
    spark: SparkSession, queue: RequestQueue, request_executor: RequestExecutor
) -> str:
    """Register a new data source and return its name.

    ``request_executor`` is captured in a closure rather than passed as an option, to keep its secrets out of query plans.
    """
    source_name = f"feed_{uuid.uuid4().hex}"

    class FeedSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> StructType:
            return request_executor.schema

        def reader(self, schema: StructType) -> DataSourceReader:
            return _BatchResponseReader(queue, request_executor)

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return _StreamResponseReader(queue, request_executor)

    spark.dataSource.register(FeedSource)
    return source_name
