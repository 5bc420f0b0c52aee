"""Test preparation when an executor's shuffle files are lost while examples are being written.

Spark then treats a local session's only executor as lost, so the session runs in a separate process.
"""

import os
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from unittest.mock import patch

from pyspark import TaskContext

from tests import made_up
from tests.comparing import read_json_objects
from tests.local_session import start_session
from threshline import PrepareConfig
from threshline.operators import preparation
from threshline.operators.splits import assign_splits
from threshline.plans import prepare

SPLIT_METHODS = ("random", "exact")


def inject_shuffle_loss(local_dir: Path, marker_file: Path):
    """Wrap ``assign_splits`` so its first task deletes the shuffle files and fails, once only."""

    def delete_shuffle_files_and_fail(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.partitionId() or task_context.attemptNumber():
            return
        if marker_file.exists():
            marker_file.write_text("the stage ran again")
            return
        marker_file.touch()
        for path in list(local_dir.rglob("shuffle_*")):
            path.unlink(missing_ok=True)
        raise OSError("the executor went away")

    return lambda df, *args: assign_splits(
        df.mapInArrow(delete_shuffle_files_and_fail, df.schema), *args
    )


def prepare_with_and_without_loss(folder: Path) -> None:
    os.environ["SPARK_LOCAL_DIRS"] = str(folder / "disk")
    with start_session() as spark:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        rows = [(n, str(n % 150), made_up.words(n % 40)) for n in range(400)]
        records_df = made_up.create_df(
            spark, rows, "seq bigint, id string, text string"
        )
        for method in SPLIT_METHODS:
            config, runs_dir = PrepareConfig(split_method=method), folder / method
            prepare.write_prepared(records_df, str(runs_dir / "calm"), config)
            flaky_assign_splits = inject_shuffle_loss(
                folder / "disk", runs_dir / "evidence"
            )
            with patch.object(preparation, "assign_splits", flaky_assign_splits):
                prepare.write_prepared(records_df, str(runs_dir / "stormy"), config)


def test_shuffle_file_loss_does_not_change_examples_or_counters(tmp_path):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(prepare_with_and_without_loss, tmp_path).result()
    for method in SPLIT_METHODS:
        runs_dir = tmp_path / method
        assert (runs_dir / "evidence").read_text() == "the stage ran again"
        for name in ("train", "val", "test", "stats"):
            baseline, recovered = (
                read_json_objects(runs_dir / run / name) for run in ("calm", "stormy")
            )
            assert baseline and sorted(recovered, key=str) == sorted(baseline, key=str)
