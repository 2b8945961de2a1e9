"""Build activity sheet rows from the primary-care call plan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrx.operators.geography import AREA_NAME, explode_areas
from fieldrx.operators.layout import build_sheet_rows
from fieldrx.operators.privacy import PRIVACY_FLAG, is_restricted, mask_restricted
from fieldrx.storage import checkpoint_counted

NATIONAL = "national"

# Sheet column -> call-plan column. The sheet's "long_decile" has always shown the plan's overall
# decile, even though the plan has its own "long_decile" column.
PLAN_COLUMNS = {
    "district": "district",
    "territory": "terr",
    "specialty": "spec_code",
    "first_name": "first_name",
    "middle_name": "middle_name",
    "last_name": "last_name",
    "address": "address",
    "city": "city",
    "state": "state",
    "zip_code": "zip",
    "tier": "tier",
    "long_decile": "decile",
}
ACTIVITY_COLUMNS = ("trx", "last_rx_week")
CALL_PLAN_COLUMNS = (*PLAN_COLUMNS, *ACTIVITY_COLUMNS, "pdrp")

# Sheet sort order. The first two columns are sorted descending.
CALL_PLAN_ORDER = ("trx", "long_decile", "territory", "last_name", "rel_id")


def project_call_plan(call_plan: DataFrame) -> DataFrame:
    select_exprs = (f"{source} AS {name}" for name, source in PLAN_COLUMNS.items())
    return call_plan.selectExpr("rel_id", *select_exprs, f"{PRIVACY_FLAG} AS pdrp")


def join_recent_rx(targets: DataFrame, recent_rx: DataFrame) -> DataFrame:
    """Add the last quarter's activity, which is null for targets with no focus facts."""
    activity = recent_rx.selectExpr("rel_id", "trx", "last_week AS last_rx_week")
    return targets.join(activity, "rel_id", "left")


def mask_targets(targets: DataFrame, prescribers: DataFrame) -> DataFrame:
    """Mask activity for targets that are ``restricted`` in the call plan or prescriber master."""
    flagged = targets.join(prescribers.select("rel_id", PRIVACY_FLAG), "rel_id", "left")
    flagged = flagged.withColumn(
        "restricted", is_restricted("pdrp") | is_restricted()
    ).drop(PRIVACY_FLAG)
    return mask_restricted(flagged, ACTIVITY_COLUMNS, F.col("restricted"))


def explode_targets(targets: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Explode each target into one row per level, which may include the national level.

    Areas come from the call plan, regardless of the territory mapping.
    """
    return explode_areas(targets.withColumn(NATIONAL, F.lit(NATIONAL)), levels).drop(
        NATIONAL
    )


def build_call_plan_rows(
    targets: DataFrame,
    levels: Sequence[str],
    columns: Sequence[str] = CALL_PLAN_COLUMNS,
    is_stored: bool = False,
) -> DataFrame:
    """Build the final numbered sheet rows for the targets at ``levels``."""
    targets, count = (
        (targets, targets.count()) if is_stored else checkpoint_counted(targets)
    )
    numbered = build_sheet_rows(
        targets,
        count,
        lambda df: explode_targets(df, levels),
        CALL_PLAN_ORDER,
        descending=2,
    )
    return numbered.select(*AREA_NAME, "rel_id", "row_no", *columns)
