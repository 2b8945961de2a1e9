"""Standalone recipient and outbox jobs for verifying message routing before a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.operators.geography import (
    AREA_NAME,
    build_area_hierarchy,
    get_primary_care_areas,
)
from fieldrx.operators.layout import get_workbook_areas
from fieldrx.operators.messages import build_delivery_outbox, build_test_outbox
from fieldrx.operators.recipients import (
    apply_fixed_recipients,
    join_workbook_recipients,
    resolve_recipients,
    join_database_recipients,
)
from fieldrx.settings import DEFAULTS, Settings
from fieldrx.sinks.tables import overwrite_week
from fieldrx.sources.rosters import FIELD_ROSTER, SALES_ROSTER, read_latest_roster
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import checkpoint, resolve_output_folder


def writer_outbox(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the week's message to the outbox for every area that has a recipient.

    Region messages go to head office; district and territory messages go to the area owner in the
    database roster. The body is the level's template rendered with the area and week, and the
    attachment is the area's workbook. Nothing is sent.
    """
    tables = Tables.of(spark, data)
    areas = get_workbook_areas(tables.zip_alignment, settings)
    messages = build_writer_messages(tables, areas, settings)
    path = f"{resolve_output_folder(spark, output_dir)}/writer_outbox"
    return overwrite_week(messages, path, settings.data_week)


def redirected_outbox(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a test outbox with a sample of the messages, addressed to test recipients only.

    The sample covers every region, the first district and its first territory. A banner above each
    body lists the test recipients. No roster is read, so real addresses cannot leak in.
    """
    tables = Tables.of(spark, data)
    areas = checkpoint(get_workbook_areas(tables.zip_alignment, settings))
    messages = build_test_outbox(
        areas, tables.report_templates, settings, settings.mail.test_to
    )
    path = f"{resolve_output_folder(spark, output_dir)}/redirected_outbox"
    return overwrite_week(messages, path, settings.data_week)


def current_roster_recipients(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the owner of each primary care area, with the source roster file and row.

    Uses the first row matching the area code in the latest field roster. If that row has no valid
    email address, the area has no recipient. A missing or unreadable roster is logged.
    """
    tables = Tables.of(spark, data)
    path, roster = read_latest_roster(tables.roster_files, FIELD_ROSTER)
    area_owners = join_workbook_recipients(
        get_primary_care_areas(tables.zip_alignment_pcp), roster
    )
    file_path = F.lit(path).cast("string").alias("file_path")
    return area_owners.select(*AREA_NAME, "area_code", file_path, "source_row", "email")


def recipient_precedence(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve main sales force recipients, preferring the roster workbook to the database roster.

    ``source`` identifies where each area's recipient came from: the latest sales roster ``file``
    (territories only), the ``database``, the ``default`` (regions only) or ``none``.
    """
    tables = Tables.of(spark, data)
    _, roster = read_latest_roster(tables.roster_files, SALES_ROSTER)
    areas = build_area_hierarchy(tables.zip_alignment)
    return resolve_recipients(areas, roster, tables.area_roster, settings.mail)


def build_writer_messages(
    tables: Tables, areas: DataFrame, settings: Settings, use_roster_file: bool = False
) -> DataFrame:
    """Build messages to district and territory owners, and to head office for regions.

    If ``use_roster_file`` is set, all recipients are resolved as in ``recipient_precedence``.
    """
    mail = settings.mail
    if use_roster_file:
        _, roster = read_latest_roster(tables.roster_files, SALES_ROSTER)
        area_owners = resolve_recipients(areas, roster, tables.area_roster, mail)
        region_to = ()
    else:
        area_owners = join_database_recipients(areas, tables.area_roster)
        region_to = mail.region_to
    area_recipients = apply_fixed_recipients(
        area_owners, "region", region_to, mail.region_cc
    )
    return build_delivery_outbox(area_recipients, tables.report_templates, settings)
