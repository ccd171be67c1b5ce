"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Every executor can reach that folder, so what is kept there outlives the loss of any of them.
"""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from loanlake.sources.folders import Folder


def _shared_path(spark: SparkSession) -> str:
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="loanlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create an empty temporary folder for the lifetime of the application."""
    return Folder(spark, _shared_path(spark)).temporary_child(purpose)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    _shared_path(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint_dataframe`, but use Parquet so joins get accurate size statistics."""
    folder = create_scratch_folder(df.sparkSession, "rows") / "data"
    folder.writer(df).parquet(folder.path)
    return folder.reader().schema(df.schema).parquet(folder.path)
