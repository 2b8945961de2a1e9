"""Disclosure risk audits for restricted prescribers' masked volumes on the writer sheets.

These results are for head office only. They narrow down masked values, so they are stored
separately from workbooks and messages.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.operators.disclosure import (
    infer_masked_volume_bounds,
    get_listed_prescribers,
    narrow_bounds_by_share,
)
from fieldrx.operators.geography import build_area_hierarchy
from fieldrx.operators.privacy import is_restricted, mask_restricted
from fieldrx.operators.writers import (
    masked_columns,
    get_disclosable_writers,
    explode_writers_to_sheets,
)
from fieldrx.plans.publishing.run import RunRecord
from fieldrx.plans.publishing.writer_run import Publication
from fieldrx.plans.writers.detail import build_detail, build_ranks
from fieldrx.session import run_concurrently
from fieldrx.settings import DEFAULTS, LEVELS, Settings
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import checkpoint


def masked_volume_bounds(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    published_dir: str | None = None,
) -> DataFrame:
    """Compute the volume bounds that a reader of the sheets can infer for each masked prescriber.

    Only published rows are used: gaps in the visible ranks of the prescriber's region, district
    and territory, and the criteria for being listed. The year's focus volume is greater than
    ``lower_trx`` and at most ``upper_trx``; null means unbounded. Given the ``published_dir`` and
    settings of a weekly run, that run's stored rows are audited without reading the input
    tables.
    """
    return infer_masked_volume_bounds(
        _build_listed_prescribers(Tables.of(spark, data), settings, published_dir),
        settings,
    )


def masking_exposure(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    published_dir: str | None = None,
) -> DataFrame:
    """Count inferable masked volumes per region, for the current sheets and with fewer ranks shown.

    ``widest_rank`` is ``region`` for the current sheets. The other rows model sheets without the
    region rank and with only the territory rank. ``bracketed`` counts ``masked`` volumes with both
    ``masked_volume_bounds``; the other counts are for bounds within one prescription or 10%.
    """
    listed = _build_listed_prescribers(Tables.of(spark, data), settings, published_dir)

    def compute_bounds(level: str) -> DataFrame:
        return infer_masked_volume_bounds(listed, settings, level).withColumn(
            "widest_rank", F.lit(level)
        )

    scenarios = reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(compute_bounds, level) for level in LEVELS)),
    )
    lower, upper = (
        F.round(F.col(column) * 1000) for column in ("lower_trx", "upper_trx")
    )
    return scenarios.groupBy("widest_rank", "region").agg(
        F.count("*").alias("masked"),
        F.count(upper - lower).alias("bracketed"),
        F.count_if(upper - lower <= 1000).alias("within_one_script"),
        F.count_if(10 * (upper - lower) <= upper).alias("within_a_tenth"),
    )


def share_disclosure(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    published_dir: str | None = None,
) -> DataFrame:
    """Narrow each masked prescriber's possible volumes using their published market share.

    A masked row keeps its share, which reveals the focus-to-market ratio as a reduced fraction.
    Only multiples of ``step_trx`` within the ``masked_volume_bounds`` remain ``candidates``. A single
    candidate means the exact volume is disclosed. ``strict_privacy`` prevents this leak by masking
    the share. Only published rows are used, read from ``published_dir`` if it is given.
    """
    listed = _build_listed_prescribers(
        Tables.of(spark, data), settings, published_dir, "share"
    )
    shares = listed.where(is_restricted()).select("rel_id", "share")
    return narrow_bounds_by_share(
        infer_masked_volume_bounds(listed, settings).join(shares, "rel_id")
    )


def _build_listed_prescribers(
    tables: Tables, settings: Settings, published_dir: str | None, *indicators: str
) -> DataFrame:
    if published_dir:
        run_record = RunRecord(
            tables.spark, f"{published_dir}/writers", settings.data_week
        )
        return checkpoint(
            get_listed_prescribers(Publication.stored_by(run_record).rows, *indicators)
        )
    ranked = (
        build_detail(tables, settings) if indicators else build_ranks(tables, settings)
    )
    disclosable = get_disclosable_writers(ranked, settings)
    sheet_rows = explode_writers_to_sheets(
        disclosable, build_area_hierarchy(tables.zip_alignment), settings
    )
    columns_to_mask = (
        name for name in masked_columns(settings) if name in sheet_rows.columns
    )
    return checkpoint(
        get_listed_prescribers(
            mask_restricted(sheet_rows, columns_to_mask), *indicators
        )
    )
