"""Transform prescriber volumes into writer sheet rows.

The order of the steps matters: rank, filter, mask, sort. Filtering first would change the ranks,
masking first would make restricted rows fail the filter, and sorting before masking would let
a row's position leak its masked rank.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldrx.functions.amounts import (
    cast_decimals_to_double,
    market_share,
    classify_trend,
)
from fieldrx.operators.geography import (
    AREA_NAME,
    align_prescribers,
    filter_levels,
    explode_areas,
    filter_geography,
)
from fieldrx.operators.layout import build_sheet_rows, number_sheet_rows
from fieldrx.operators.privacy import (
    PRIVACY_FLAG,
    drop_ineligible_restricted,
    is_visible,
    mask_restricted,
    with_privacy_section,
)
from fieldrx.operators.ranking import rank_descending
from fieldrx.settings import LEVELS, Settings

# Each rank is partitioned by its own hierarchy level and all parent levels.
HIERARCHY_RANKS = {
    f"{level}_rank": LEVELS[: depth + 1] for depth, level in enumerate(LEVELS)
}

IDENTITY_COLUMNS = (
    "last_name",
    "first_name",
    "middle_initial",
    "title",
    "address1",
    "address2",
    "city",
    "state",
    "zip",
    "specialty",
    "tier",
)
RECORD_COLUMNS = (*IDENTITY_COLUMNS, "npi")
INDICATORS = ("share", "trend", "market_trend")


def volume_columns(settings: Settings) -> list[str]:
    return ["focus_trx_this_week", "focus_trx", "market_trx", *settings.month_columns]


def writer_columns(settings: Settings) -> list[str]:
    """Return the writer sheet columns in display order."""
    metric_columns = [*INDICATORS, *volume_columns(settings)]
    return [
        *LEVELS,
        *HIERARCHY_RANKS,
        "calls",
        PRIVACY_FLAG,
        *IDENTITY_COLUMNS,
        *metric_columns,
        "npi",
        "data_week",
    ]


def masked_columns(settings: Settings) -> list[str]:
    """Return the columns to mask for restricted prescribers."""
    indicators = INDICATORS if settings.strict_privacy else ()
    return [*HIERARCHY_RANKS, *volume_columns(settings), *indicators]


def align_volumes(
    volumes: DataFrame, prescribers: DataFrame, alignment: DataFrame, settings: Settings
) -> DataFrame:
    """Inner join volumes to each prescriber's privacy flag, master record and areas."""
    aligned = align_prescribers(prescribers, alignment, region=settings.unplaced_region)
    return aligned.select("rel_id", *LEVELS, PRIVACY_FLAG, *RECORD_COLUMNS).join(
        volumes, "rel_id"
    )


def territory_rank(df: DataFrame) -> DataFrame:
    return rank_descending(df, "focus_trx", {"territory_rank": LEVELS})


def with_hierarchy_ranks(df: DataFrame, row_count: int | None = None) -> DataFrame:
    return rank_descending(df, "focus_trx", HIERARCHY_RANKS, row_count)


def with_writer_metrics(volumes: DataFrame, settings: Settings) -> DataFrame:
    """Select the sheet columns from aligned volumes and add share and trends."""
    metrics = volumes.select(
        "rel_id",
        *LEVELS,
        PRIVACY_FLAG,
        *RECORD_COLUMNS,
        market_share().alias("share"),
        classify_trend("focus_quarter", "focus_trx", settings).alias("trend"),
        classify_trend("market_quarter", "market_trx", settings).alias("market_trend"),
        *volume_columns(settings),
    )
    return cast_decimals_to_double(metrics)


def rank_detail(volumes: DataFrame, settings: Settings) -> DataFrame:
    """Add share, trends and ranks to aligned volumes, without filtering or masking."""
    ranked = with_hierarchy_ranks(
        with_writer_metrics(volumes, settings).drop(*RECORD_COLUMNS)
    )
    metric_columns = [*INDICATORS, *volume_columns(settings)]
    return ranked.select(
        "rel_id", *LEVELS, PRIVACY_FLAG, *HIERARCHY_RANKS, *metric_columns
    )


def is_active_writer() -> Column:
    """Return the filter for region and district sheets: prescribers with positive focus volume."""
    return F.col("focus_trx") > 0


def is_ranked_writer(settings: Settings) -> Column:
    """Return the rank filter for territory sheets, which also include competitor-only writers."""
    return F.col("territory_rank") < settings.territory_rank_limit


def get_disclosable_writers(
    detail: DataFrame,
    settings: Settings,
    row_count: int | None = None,
    ranks: Mapping[str, Sequence[str]] = HIERARCHY_RANKS,
) -> DataFrame:
    """Return the prescribers a sheet may disclose, with their ``section`` and displayed ``ranks``."""
    disclosable = drop_ineligible_restricted(with_privacy_section(detail), settings)
    return (
        rerank_visible_writers(disclosable, ranks, row_count)
        if settings.gapless_ranks
        else disclosable
    )


def rerank_visible_writers(
    writers: DataFrame, ranks: Mapping[str, Sequence[str]], row_count: int | None = None
) -> DataFrame:
    """Rank visible writers separately so that their ranks do not depend on masked volumes.

    Restricted writers keep their original ranks, which are used to filter them before masking.
    """
    partition_keys = {
        f"_{name}": (PRIVACY_FLAG, *levels) for name, levels in ranks.items()
    }
    display_ranks = {
        name: F.when(is_visible(), F.col(f"_{name}")).otherwise(F.col(name))
        for name in ranks
    }
    return (
        rank_descending(writers, "focus_trx", partition_keys, row_count)
        .withColumns(display_ranks)
        .drop(*partition_keys)
    )


def with_current_records(detail: DataFrame, prescribers: DataFrame) -> DataFrame:
    """Join stored detail to the current master, refreshing the privacy flag to pick up new opt-outs."""
    return detail.drop(PRIVACY_FLAG).join(
        prescribers.select("rel_id", PRIVACY_FLAG, *RECORD_COLUMNS), "rel_id"
    )


def explode_writers_to_sheets(
    writers: DataFrame,
    areas: DataFrame,
    settings: Settings,
    levels: Sequence[str] = LEVELS,
) -> DataFrame:
    """Explode writers into one row per sheet they qualify for, limited to ``areas`` at ``levels``."""
    level_filters = {
        "region": is_active_writer(),
        "district": is_active_writer(),
        "territory": is_ranked_writer(settings),
    }
    return filter_geography(
        explode_areas(writers, levels, level_filters), filter_levels(areas, levels)
    )


def sheet_order(rank_column: str = "region_rank") -> list[str]:
    """Return the sort keys to use after masking: visible rows by rank, then restricted rows by name."""
    return ["section", rank_column, "last_name", "rel_id"]


def number_writer_rows(df: DataFrame) -> DataFrame:
    return number_sheet_rows(df, sheet_order())


def project_writers(df: DataFrame, settings: Settings) -> DataFrame:
    with_data_week = df.withColumn("data_week", F.lit(settings.data_week))
    return with_data_week.select(
        *AREA_NAME, "rel_id", "row_no", *writer_columns(settings)
    )


def writer_rows(
    writers: DataFrame,
    row_count: int,
    areas: DataFrame,
    settings: Settings,
    levels: Sequence[str] = LEVELS,
) -> DataFrame:
    """Build final sheet rows for ``areas`` at ``levels`` from ``row_count`` stored, ranked writers."""
    columns_to_mask = masked_columns(settings)

    def explode_and_mask(df: DataFrame) -> DataFrame:
        return mask_restricted(
            explode_writers_to_sheets(df, areas, settings, levels), ["region_rank"]
        )

    numbered = build_sheet_rows(
        get_disclosable_writers(writers, settings, row_count),
        row_count,
        explode_and_mask,
        sheet_order(),
    )
    return project_writers(mask_restricted(numbered, columns_to_mask), settings)
