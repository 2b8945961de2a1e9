"""Read staff rosters from manually maintained workbooks."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrx.sources.files import find_latest_file, filter_files_by_name
from fieldrx.sources.workbooks import read_workbooks
from fieldrx.storage import checkpoint_measured
from fieldrx.tasks import spread

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RosterLayout:
    """A roster's file name pattern and the location of its area ID and email columns."""

    file_pattern: str
    tab: int | str
    header_row: int
    id_heading: str
    email_heading: str


# Roster layouts for the primary-care and main sales forces, respectively.
FIELD_ROSTER = RosterLayout(
    r"Field.Roster.(.*)\.xlsx", 0, 12, "Geo ID", "Business Email Address"
)
SALES_ROSTER = RosterLayout(
    r"Sales.Roster.Alignment.(\d+)_(\d+)_(\d{4})\.xlsx",
    "Roster",
    1,
    "Area ID",
    "Business Email",
)


def read_rosters(files: DataFrame, layout: RosterLayout) -> DataFrame:
    """Read ``geo_id`` and ``email`` from all rosters, with one ``problem`` row per invalid file."""
    return _read_roster_workbooks(
        spread(filter_files_by_name(files, layout.file_pattern)), layout
    )


def read_latest_roster(
    files: DataFrame, layout: RosterLayout
) -> tuple[str | None, DataFrame]:
    """Return the path and rows of the latest roster.

    If it is missing or invalid, log a warning and return no rows. Never fall back to an older
    roster, because that would send reports to former employees.
    """
    path = find_latest_file(files, layout.file_pattern)
    latest_df = _read_roster_workbooks(
        files.where(F.col("file_path") == F.lit(path)), layout
    )
    roster_df, metrics = checkpoint_measured(latest_df, problem=F.max("problem"))
    if path is None:
        logger.warning("No roster file matches %s", layout.file_pattern)
    elif metrics["problem"]:
        logger.warning("The current roster %s is %s", path, metrics["problem"])
    return path, roster_df.where(F.col("problem").isNull())


def _read_roster_workbooks(files: DataFrame, layout: RosterLayout) -> DataFrame:
    headers = {"geo_id": layout.id_heading, "email": layout.email_heading}
    return read_workbooks(files, layout.tab, layout.header_row, headers)
