"""Expressions that serialize rows to .xlsx worksheet XML and parse cell values from it."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructField,
)


def cell_values(fields: Sequence[StructField]) -> list[str]:
    """Return select expressions that convert each column in ``fields`` to its cell text."""
    return [
        f"{_cell_value_sql(f'`{field.name}`', field.dataType)} AS `{field.name}`"
        for field in fields
    ]


def row_xml(fields: Sequence[StructField], row_number_column: str) -> Column:
    """Render the ``cell_values`` of ``fields`` as a sheet row numbered by ``row_number_column``."""
    cells = (
        _cell_xml_sql(str(index), row_number_column, f"`{field.name}`", field.dataType)
        for index, field in enumerate(fields)
    )
    return _build_row_xml(row_number_column, ", ".join(cells))


def heading_xml(headings_column: str) -> Column:
    """Render the array in ``headings_column`` as the header row of a sheet."""
    cell_sql = _cell_xml_sql(
        "index", "1", _cell_value_sql("heading", StringType()), StringType()
    )
    return _build_row_xml(
        "1", f"transform({headings_column}, (heading, index) -> {cell_sql})"
    )


def extract_row_number(xml_column: str) -> Column:
    """Extract the sheet row number from the row XML in ``xml_column``."""
    return F.substring_index(F.substring_index(xml_column, '"', 2), '"', -1).cast(
        "long"
    )


def extract_cell_text(xml_column: str, index: int) -> Column:
    """Extract the cell value at zero-based ``index`` from row XML; null if the cell is missing."""
    # Capture the ">" before the value to distinguish an empty string from no match.
    pattern = f"""concat({_cell_prefix_sql(str(index))}, '[0-9]+"[^>]*>(?:<v|<is><t[^>]*)(>[^<]*)')"""
    text = F.expr(f"substr(nullif(regexp_extract({xml_column}, {pattern}), ''), 2)")
    for entity, character in {
        "&lt;": "<",
        "&gt;": ">",
        "&#13;": "\r",
        "&amp;": "&",
    }.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def _build_row_xml(row_number: str, cells_sql: str) -> Column:
    return F.expr(
        f"""concat_ws('', '<row r="', {row_number}, '">', {cells_sql}, '</row>')"""
    )


def _cell_value_sql(column: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return f"replace(replace(replace({column}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    return (
        f"string(int({column}))"
        if isinstance(data_type, BooleanType)
        else f"string({column})"
    )


def _cell_prefix_sql(index: str) -> str:
    """Return SQL for a cell's opening tag, up to and including its column letters."""
    letters = f"if({index} < 26, '', chr(64 + {index} div 26)), chr(65 + {index} % 26)"
    return f"""concat_ws('', '<c r="', {letters})"""


def _cell_xml_sql(index: str, row_number: str, value: str, data_type: DataType) -> str:
    """Return SQL for one cell's XML. A null value evaluates to null, which omits the cell.

    Types other than numeric and boolean are written as text cells, so spreadsheets neither strip
    leading zeros nor evaluate the value as a formula.
    """
    if isinstance(data_type, BooleanType):
        prefix, suffix = '" t="b"><v>', "</v></c>"
    elif isinstance(data_type, NumericType):
        prefix, suffix = '"><v>', "</v></c>"
    else:
        prefix = '" t="inlineStr"><is><t xml:space="preserve">'
        suffix = "</t></is></c>"
    return f"concat({_cell_prefix_sql(index)}, {row_number}, '{prefix}', {value}, '{suffix}')"
