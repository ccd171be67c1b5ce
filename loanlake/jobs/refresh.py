"""Incremental report refresh that applies corrections without rescanning the full history.

A pre-aggregated table, the *digest*, is stored alongside the reports. It holds the history's totals
grouped by period and all report dimensions. A correction recomputes only the affected periods of
the digest, and the reports are built from the digest alone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.analytics import reports
from loanlake.jobs.history import upsert_corrections
from loanlake.jobs.reporting import write_reports
from loanlake.operators.cleaning import clean
from loanlake.operators.statements import in_periods, collect_periods
from loanlake.schema import UNKNOWN_DATE
from loanlake.sources.folders import Folder
from loanlake.sources.scratch import materialize_to_parquet
from loanlake.sources.stored_tables import StoredTable

_DIGEST = "digest"
_OVERVIEW_KEY = ["report", "label", "sub_label"]


def refresh_reports(
    history: StoredTable, output: Folder, snapshot_df: DataFrame, country: str = "India"
) -> DataFrame:
    """Upsert a snapshot's corrections into a raw history and refresh the eight summary reports.

    The first run scans the full history to build the digest and any missing reports. After that,
    every change to the history must go through this function, with the same ``country``. A
    restarted run recomputes the same periods, keeping the history and reports consistent.

    Returns every report row with its ``old_figure`` and ``new_figure``.
    """
    history.finish_change()
    full_digest_df = reports.digest(clean(history.read()), country)
    digest_table = StoredTable.create(output / _DIGEST, full_digest_df.schema)
    digest_table.append(full_digest_df, "start")

    def write_summaries(supersede: bool) -> DataFrame:
        summaries = reports.build_summary_reports(
            digest_table.read(), country, weight="statements"
        )
        return reports.build_overview(write_reports(summaries, output, supersede))

    baseline_df = materialize_to_parquet(write_summaries(supersede=False))
    periods = collect_periods(
        upsert_corrections(history, snapshot_df, output / "keyless")
    )
    # Cleaning maps null periods to UNKNOWN_DATE.
    is_affected = in_periods([*periods, None] if UNKNOWN_DATE in periods else periods)
    recomputed_df = reports.digest(clean(history.read().filter(is_affected)), country)
    digest_table.replace(digest_table.read().filter(~is_affected).union(recomputed_df))

    old_df = baseline_df.withColumnRenamed("figure", "old_figure")
    new_df = write_summaries(supersede=True).withColumnRenamed("figure", "new_figure")
    agg_exprs = (F.max(name).alias(name) for name in ("old_figure", "new_figure"))
    return (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .groupBy(_OVERVIEW_KEY)
        .agg(*agg_exprs)
    )
