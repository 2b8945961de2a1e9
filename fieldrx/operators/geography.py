"""Build the area hierarchy and assign rows to areas.

Alignment tables have one row per ZIP. They carry no broadcast hint: Spark broadcasts them if they
are small enough, and otherwise shuffles and splits the partitions of any skewed ZIP.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldrx.settings import (
    LEVEL_CODES,
    LEVELS,
    NATION,
    NATION_CODE,
    UNASSIGNED,
    UNASSIGNED_CODE,
)

# An area's full key, and the subset used to select its rows: same-named areas share a sheet.
AREA_KEY = ("area_level", "parent_name", "area_name", "area_code")
AREA_NAME = ("area_level", "area_name")


def align_prescribers(
    prescribers: DataFrame,
    alignment: DataFrame,
    columns: Sequence[str] = LEVELS,
    region: str = UNASSIGNED,
) -> DataFrame:
    """Join alignment ``columns`` on exact ZIP. Nulls become unassigned (``region`` for regions)."""
    aligned = prescribers.join(alignment.select("zip", *columns), "zip", "left")
    return aligned.fillna(_unassigned_defaults(columns, region))


def assign_areas(
    totals: DataFrame,
    prescribers: DataFrame,
    alignment: DataFrame,
    columns: Sequence[str] = LEVELS,
    keep_unknown: bool = False,
) -> DataFrame:
    """Add area columns by ``rel_id``. Unknown ids are dropped, or optionally kept as unassigned."""
    aligned = align_prescribers(prescribers, alignment, columns).select(
        "rel_id", *columns
    )
    if keep_unknown:
        return totals.join(aligned, "rel_id", "left").fillna(
            _unassigned_defaults(columns)
        )
    return totals.join(aligned, "rel_id")


def distinct_areas(
    alignment: DataFrame, level: str, parent: Column, measures: Sequence[Column] = ()
) -> DataFrame:
    """Return the distinct areas at one level, with ``measures`` aggregated over their ZIPs."""
    key = (
        F.lit(level).alias("area_level"),
        parent.alias("parent_name"),
        F.col(level).alias("area_name"),
        F.col(LEVEL_CODES[level]).alias("area_code"),
    )
    return (
        alignment.groupBy(*key).agg(*measures)
        if measures
        else alignment.select(*key).distinct()
    )


def exclude_unassigned(alignment: DataFrame, level: str) -> DataFrame:
    return alignment.where(F.col(level) != UNASSIGNED)


def exclude_blank_areas(areas: DataFrame) -> DataFrame:
    return areas.where(F.col("area_name") != "")


def build_area_hierarchy(
    alignment: DataFrame, measures: Sequence[Column] = ()
) -> DataFrame:
    """Return the areas that get a writer workbook.

    Unassigned regions and districts are excluded, along with their descendants. An unassigned
    territory in an assigned district is kept, to show the manager which prescribers lack coverage.
    """
    in_region = exclude_unassigned(alignment, "region")
    in_district = exclude_unassigned(in_region, "district")
    in_territory = alignment.dropna(subset="territory").join(
        in_district, "district", "left_semi"
    )
    return (
        distinct_areas(in_region, "region", F.lit(NATION), measures)
        .unionByName(distinct_areas(in_district, "district", F.col("region"), measures))
        .unionByName(
            distinct_areas(in_territory, "territory", F.col("district"), measures)
        )
    )


def has_regions(alignment: DataFrame) -> bool:
    return not exclude_unassigned(alignment, "region").isEmpty()


def as_one_region(alignment: DataFrame) -> DataFrame:
    """Assign every ZIP to a single national region, for a sales force without regions."""
    return alignment.withColumns(
        {"region": F.lit(NATION), "reg_number": F.lit(NATION_CODE)}
    )


def get_primary_care_areas(alignment: DataFrame) -> DataFrame:
    """Return the named primary-care districts and territories, whose reports are not nested."""
    districts = distinct_areas(alignment, "district", F.lit(NATION))
    territories = distinct_areas(alignment, "territory", F.lit(NATION))
    return exclude_blank_areas(districts.unionByName(territories))


def create_national_area(
    spark: SparkSession, level: str, name: str, code: str
) -> DataFrame:
    """Create a single area row representing the whole country."""
    values = zip(AREA_KEY, (level, NATION, name, code))
    return spark.range(1, numPartitions=1).select(
        *(F.lit(v).alias(key) for key, v in values)
    )


def number_areas(areas: DataFrame) -> DataFrame:
    """Add ``area_no``, an area's row number among its siblings, ordered by name."""
    sibling_window = Window.partitionBy("area_level", "parent_name").orderBy(
        "area_name", "area_code"
    )
    return areas.withColumn("area_no", F.row_number().over(sibling_window).cast("long"))


def parent_level() -> Column:
    """Return an area's parent level, or null for a region."""
    level = F.col("area_level")
    return F.when(level == "district", "region").when(level == "territory", "district")


def filter_to_run_scope(areas: DataFrame, region: str, district: str) -> DataFrame:
    """Filter the areas to one region, one district and that district's territories."""
    level = F.col("area_level")
    name = F.col("area_name")
    return areas.where(
        F.when(level == "region", name == region)
        .when(level == "district", name == district)
        .otherwise(F.col("parent_name") == district)
    )


def filter_levels(areas: DataFrame, levels: Sequence[str]) -> DataFrame:
    return areas.where(F.col("area_level").isin(list(levels)))


def filter_geography(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Keep the rows whose level and area name are in ``areas``."""
    return df.join(areas.select(*AREA_NAME), list(AREA_NAME), "left_semi")


def explode_areas(
    df: DataFrame,
    levels: Sequence[str],
    level_filters: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Explode each row into one row per level, so that a single pass serves all reports.

    The area name is read from the column named after the level. ``level_filters`` maps each level
    to the condition a row must meet to be included at that level.
    """
    conditions = {
        level: level_filters[level] if level_filters else F.lit(True)
        for level in levels
    }
    area_structs = (
        F.when(
            condition,
            F.struct(F.lit(level).alias("area_level"), F.col(level).alias("area_name")),
        )
        for level, condition in conditions.items()
    )
    filtered = df.where(reduce(Column.__or__, conditions.values()))
    return filtered.select(F.inline(F.array(*area_structs)), "*").where(
        F.col("area_level").isNotNull()
    )


def explode_workbook_areas(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Explode each aligned row into its three areas, keeping those that get a workbook."""
    return filter_geography(explode_areas(df, LEVELS), areas)


def _unassigned_defaults(
    columns: Sequence[str], region: str = UNASSIGNED
) -> dict[str, str]:
    defaults = dict.fromkeys(LEVELS, UNASSIGNED) | {"region": region}
    return {name: defaults.get(name, UNASSIGNED_CODE) for name in columns}
