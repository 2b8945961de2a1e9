"""Build outbox rows: complete messages for a downstream mailer. This module sends no email."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fieldrx.functions import naming
from fieldrx.operators.geography import AREA_KEY, filter_levels, number_areas
from fieldrx.operators.recipients import redirect_recipients
from fieldrx.settings import Settings

_MESSAGE_FIELDS = (
    "sender",
    "to_address",
    "cc",
    "subject",
    "body",
    "content_type",
    "attachment",
)
MESSAGE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in (*AREA_KEY, *_MESSAGE_FIELDS)]
)


def build_delivery_outbox(
    recipients: DataFrame, templates: DataFrame, settings: Settings
) -> DataFrame:
    """Build the writer-report message for each area that has a ``to_address``."""
    bodies = templates.selectExpr("template_name AS area_level", "body AS template")
    return _build_messages(
        recipients.join(bodies, "area_level", "left"),
        settings,
        subject=naming.message_subject(settings),
        body=naming.message_body(F.col("template"), settings),
        content_type=F.lit("text/html"),
    )


def build_call_plan_outbox(recipients: DataFrame, settings: Settings) -> DataFrame:
    """Build the call-plan message for each area that has a ``to_address``."""
    return _build_messages(
        recipients,
        settings,
        subject=F.lit(settings.mail.call_plan_subject),
        body=F.lit(settings.mail.call_plan_body),
        content_type=F.lit("text/plain"),
    )


def build_test_outbox(
    areas: DataFrame,
    templates: DataFrame,
    settings: Settings,
    test_addresses: Sequence[str],
) -> DataFrame:
    """Build sample writer-report messages, redirected to ``test_addresses`` with a warning banner."""
    redirected = redirect_recipients(sample_areas(areas), test_addresses)
    messages = build_delivery_outbox(redirected, templates, settings)
    return messages.withColumn(
        "body", F.concat(naming.redirect_banner(test_addresses), "body")
    )


def sample_areas(areas: DataFrame) -> DataFrame:
    """Return all regions, the first region's first district and that district's first territory."""
    first_per_parent = number_areas(areas).where("area_no = 1").drop("area_no")

    def get_first_child(parents: DataFrame, level: str) -> DataFrame:
        parent_names = parents.selectExpr("area_name AS parent_name")
        return filter_levels(first_per_parent, [level]).join(
            parent_names, "parent_name", "left_semi"
        )

    district = get_first_child(filter_levels(first_per_parent, ["region"]), "district")
    territory = get_first_child(district, "territory")
    return filter_levels(areas, ["region"]).unionByName(district).unionByName(territory)


def _build_messages(
    recipients: DataFrame, settings: Settings, **fields: Column
) -> DataFrame:
    defaults = {"sender": F.lit(settings.mail.sender), "attachment": F.col("file_name")}
    return (
        recipients.withColumns(defaults | fields)
        .dropna(subset="to_address")
        .select(*MESSAGE_SCHEMA.names)
    )
