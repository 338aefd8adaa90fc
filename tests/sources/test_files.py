from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from quotehouse.sources import datasets, scratch, text_files
from tests.support import make_df, rows_of


def test_scratch_dir_uses_shared_dir_and_deletes_only_its_own_files(spark):
    materialized_df = scratch.materialize(spark.range(2))
    with scratch.ScratchDir(spark) as scratch_dir:
        files = [
            Path(file.removeprefix("file://"))
            for file in scratch_dir.keep(spark.range(3)).inputFiles()
        ]
        assert all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
            for file in files
        )
    assert files and not any(file.exists() for file in files)
    assert materialized_df.count() == 2


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(cluster_session)


def test_stream_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        datasets.stream(spark, str(tmp_path), "api_responses")


def test_sort_order_is_preserved_across_files_and_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    numbers_df = make_df(session, [(n * 37 % 600,) for n in range(600)], "n int")
    export_dir = tmp_path / "export"

    text_files.write_sorted(numbers_df, str(export_dir), "n desc")
    files = sorted(export_dir.glob("part-*"))
    assert len(files) > 1
    lines = [line for file in files for line in file.read_text().splitlines()]
    assert [json.loads(line)["n"] for line in lines] == list(range(599, -1, -1))
    result_df = text_files.read_in_file_order(
        session, str(export_dir), numbers_df.schema
    )
    assert rows_of(result_df) == [(n, 600 - n) for n in range(600)]
