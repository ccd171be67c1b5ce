"""Test helpers for creating a local Spark session, inspecting plans and injecting failures."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from loanlake.session import start_session
from loanlake.sources.folders import Folder


def create_local_session(folder: Path) -> SparkSession:
    """Create a local Spark session with its warehouse directory under ``folder``."""
    spark = start_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            # Record each task's metrics as soon as it finishes.
            "spark.ui.liveUpdate.period": "0",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this reflects adaptive query execution."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the number of shuffle bytes it wrote."""

    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


@contextmanager
def stopping_at(
    part_of_path: str, after: int = 0, step: str = "writer"
) -> Iterator[None]:
    """Fail writes to paths containing ``part_of_path`` and assert that the enclosed job raises.

    The first ``after`` matching calls succeed. ``step`` names the ``Folder`` method to patch.
    """
    original_method = getattr(Folder, step)
    call_counter = count()

    def inject_failure(folder: Folder, arg):
        if part_of_path in folder.path and next(call_counter) >= after:
            raise OSError("stopped on purpose")
        return original_method(folder, arg)

    with patch.object(Folder, step, inject_failure):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


@contextmanager
def watching_plans(look: Callable[[str], None]) -> Iterator[None]:
    """Call ``look`` with the physical plan of each DataFrame the block writes or checkpoints."""
    original_writer = Folder.writer
    original_checkpoint = ClassicDataFrame.checkpoint

    def inspect_and_write(folder: Folder, df: DataFrame):
        look(get_physical_plan(df))
        return original_writer(folder, df)

    def inspect_and_checkpoint(df: DataFrame) -> DataFrame:
        look(get_physical_plan(df))
        return original_checkpoint(df)

    with patch.object(Folder, "writer", inspect_and_write):
        with patch.object(ClassicDataFrame, "checkpoint", inspect_and_checkpoint):
            yield
