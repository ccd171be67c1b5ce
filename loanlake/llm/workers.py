"""Helpers for running Python code in Spark tasks with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.sources.scratch import create_scratch_folder

# Target text size per slice, since vectorized code needs tens of bytes of memory per byte of text.
SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_LIBRARY_ZIP_NAME = "loanlake-for-workers.zip"
_ADD_PY_FILE_LOCK = Lock()


def _zip_library() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors so it is importable without being installed there.

    Also sets an Arrow batch size limit suited to text rows, unless the session already has one.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, 4 * SLICE_BYTES)
    with _ADD_PY_FILE_LOCK:
        if not any(
            path.endswith(_LIBRARY_ZIP_NAME) for path in spark.sparkContext.listFiles
        ):
            zip_path = create_scratch_folder(spark, "code") / _LIBRARY_ZIP_NAME
            zip_path.write_bytes(_zip_library())
            spark.sparkContext.addPyFile(zip_path.absolute_path)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Prepare the workers and wrap a function over Arrow arrays as a Spark UDF."""
    prepare_workers(spark)
    return F.arrow_udf(func, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Transform each partition as a stream of Arrow batches."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices that each hold about ``SLICE_BYTES`` of text, or one longer text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff(np.cumsum(lengths) // SLICE_BYTES, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))
