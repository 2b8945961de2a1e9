"""Schema definitions for the input tables.

IDs, codes and ZIP codes are strings to preserve leading zeros. Timestamps have no time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT = DecimalType(18, 3)
DATE = DateType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()

# The optional partition column of ``rx_facts``: the month of ``rx_date`` as ``yyyyMM``.
FACT_MONTH = "rx_month"


def _build_schema(columns: str, **types: DataType) -> StructType:
    """Build a schema from whitespace-separated names. Columns not in ``types`` are strings."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in columns.split()]
    )


_MASTER_COLUMN_NAMES = """
    npi dea_number last_name first_name middle_initial title address1 address2 city state zip
    specialty tier pdrp_indicator
"""
MASTER_COLUMNS = tuple(_MASTER_COLUMN_NAMES.split())

SCHEMAS = {
    "rx_facts": _build_schema(
        "rel_id product rx_date trx nrx loaded_at",
        rx_date=DATE,
        trx=AMOUNT,
        nrx=AMOUNT,
        loaded_at=TIME,
    ),
    "prescribers": _build_schema(f"rel_id {_MASTER_COLUMN_NAMES}", tier=DOUBLE),
    "prescriber_updates": _build_schema(
        f"update_id rel_id change_type effective_date received_at {_MASTER_COLUMN_NAMES}",
        update_id=LongType(),
        effective_date=DATE,
        received_at=TIME,
        tier=DOUBLE,
    ),
    "call_plan": _build_schema(
        """
        rel_id terr_number terr dist_number district first_name middle_name last_name title
        spec_code spec_description address city state zip dea_number npi ama_number ama_check_digit
        pdrp_indicator decile mkt_trx tier location_phone location_fax crm_id long_decile
        rapid_decile oral_decile cgm_decile
        """,
        decile=DOUBLE,
        mkt_trx=DOUBLE,
        tier=DOUBLE,
        long_decile=DOUBLE,
        rapid_decile=DOUBLE,
        oral_decile=DOUBLE,
        cgm_decile=DOUBLE,
    ),
    "call_log": _build_schema(
        """
        call_id call_name account_id call_status call_activity_type call_date_time call_type
        territory rep_id rep_first_name rep_last_name attendee_first_name attendee_last_name
        address_line1 address_line2 city state zip_code location_id credentials specialty npi me
        detail_1 detail_2 detail_3 detail_4 detail_5 detail_6 detail_7 detail_8 detail_9 detail_10
        parent_call_id custom_1 custom_2 custom_3 custom_4 custom_5
        """,
        call_date_time=TIME,
    ),
    "roster_files": _build_schema(
        "file_path file_name created_at content", created_at=TIME, content=BinaryType()
    ),
    "call_trial": _build_schema(
        "enrolment_id rel_id extra_call held_back focus_trx",
        enrolment_id=LongType(),
        extra_call=BooleanType(),
        held_back=BooleanType(),
        focus_trx=AMOUNT,
    ),
    "zip_alignment": _build_schema(
        "zip region reg_number district dist_number territory terr_number"
    ),
    "zip_alignment_pcp": _build_schema(
        "zip territory terr_number district dist_number"
    ),
    "area_roster": _build_schema(
        "sales_area_level level1_code level2_code level3_code email_address"
    ),
    "data_weeks": _build_schema("week_number week_ending", week_number=DOUBLE),
    "report_months": _build_schema("report_month"),
    "report_templates": _build_schema(
        "template_name body header_cells", header_cells=ArrayType(StringType())
    ),
}
