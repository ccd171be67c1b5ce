"""CSV exports of cleaned statements, published to a fixed path for downstream consumers.

An export is written to a hidden staging folder next to the destination, then renamed to replace the
previous one. CSV readers therefore never see a partial export or a mix of two.
"""

import json
import logging
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanlake.schema import CLEANED_SCHEMA
from loanlake.sources.csv_files import read_written_csv, write_csv
from loanlake.sources.folders import Folder

log = logging.getLogger(__name__)

_VERSION_FILE = "_edition.json"


class ExportVersion(NamedTuple):
    """An export's label and its publish timestamp, as a string that sorts chronologically."""

    label: str | None
    published_at: str


def read_export_version(destination: Folder) -> ExportVersion | None:
    """Return the version of the export at the destination, or None if none has been published."""
    version_file = destination / _VERSION_FILE
    return (
        ExportVersion(*json.loads(version_file.read_text()))
        if version_file.exists()
        else None
    )


def publish_export(
    cleaned: DataFrame,
    destination: Folder,
    label: str | None = None,
    compression: str = "none",
) -> None:
    """Publish cleaned statements as CSV with a header, replacing any previous export.

    Skips the write if the current export already has the given label. If the destination contains
    something other than an export, raises ``FileExistsError`` without modifying it.
    """
    current_version = read_export_version(destination)
    if current_version is None and destination.children():
        raise FileExistsError(f"{destination.path} holds files that are not an export")
    if (
        current_version is not None
        and label is not None
        and current_version.label == label
    ):
        log.info("%s is up to date", destination.path)
        return

    def write(staging_dir: Folder) -> None:
        write_csv(
            cleaned.selectExpr(*CLEANED_SCHEMA.names),
            staging_dir,
            compression=compression,
        )
        version = ExportVersion(
            label, f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}"
        )
        (staging_dir / _VERSION_FILE).write_text(json.dumps(version))

    destination.fill(write, supersede=True)


def read_export(destination: Folder) -> DataFrame:
    """Read the export at the destination using ``CLEANED_SCHEMA``."""
    if read_export_version(destination) is None:
        raise FileNotFoundError(f"no export has been published to {destination.path}")
    return read_written_csv(destination, CLEANED_SCHEMA)
