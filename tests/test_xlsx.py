"""Tests for the .xlsx writer and cell reader that run without Spark."""

from decimal import Decimal
from io import BytesIO
from xml.sax.saxutils import escape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fieldrx.sinks.xlsx import WorkbookWriter, compress, sanitize_tab_name
from fieldrx.sources.xlsx import iter_raw_xml_rows, iter_tab_rows
from tests.workbook_files import read_workbook, workbook_bytes

TEXT = st.lists(st.text() | st.sampled_from(["_x", "0041", "_", "\r"])).map("".join)


@given(st.lists(TEXT, max_size=6))
def test_independently_compressed_blocks_form_valid_tab(texts):
    row_template = (
        '<row r="{0}"><c r="A{0}" t="inlineStr"><is><t>{1}</t></is></c></row>'
    )
    blocks = [
        compress(row_template.format(row_no, escape(text)))
        for row_no, text in enumerate(texts, 1)
    ]
    file = BytesIO()
    writer = WorkbookWriter(file)
    writer.add_tab('A & "B"', "", blocks)
    writer.close()

    assert read_workbook(file.getvalue()) == {
        'A & "B"': {n: [t] for n, t in enumerate(texts, 1)}
    }
    assert list(iter_tab_rows(file, 0)) == [
        (n, {0: text}) for n, text in enumerate(texts, 1)
    ]
    expected_xml = [
        row_template.format(n, escape(text, {"\r": "&#13;"}))
        for n, text in enumerate(texts, 1)
    ]
    assert list(iter_raw_xml_rows(file, 0)) == expected_xml


@given(
    st.lists(
        st.text() | st.sampled_from(["x" * 40, "X" * 41, "\U0001f642" * 20, "'a'", ""])
    )
)
def test_sanitized_tab_names_are_valid_unique_and_within_length_limit(raw_names):
    names = []
    for name in raw_names:
        names.append(sanitize_tab_name(name, names))
    assert len({name.casefold() for name in names}) == len(names)
    for name in names:
        assert 0 < len(name.encode("utf-16-le")) <= 62
        assert not set(name) & set("[]:*?/\\") and name == name.strip("'")


def test_streams_all_rows_of_tab_selected_by_index_or_name():
    long_tab = {row_no: [None, row_no] for row_no in range(1, 3000, 2)}
    file = BytesIO(
        workbook_bytes({"First": {3: [("ri", "ch"), None, 1.5]}, "Long": long_tab})
    )
    assert list(iter_tab_rows(file, 0)) == [(3, {0: "rich", 2: Decimal("1.5")})]
    assert list(iter_tab_rows(file, "Long")) == [
        (row_no, {1: row_no}) for row_no in long_tab
    ]


@pytest.mark.parametrize("limit", [0, 300])
def test_archive_over_size_limit_uses_zip64_records(monkeypatch, limit):
    monkeypatch.setattr("fieldrx.sinks.xlsx.ZIP64_FROM", limit)
    file = BytesIO()
    writer = WorkbookWriter(file)
    writer.add_tab("A", '<row r="1"><c r="A1"><v>7</v></c></row>', [])
    writer.close()
    assert b"PK\6\6" in file.getvalue() and read_workbook(file.getvalue()) == {
        "A": {1: [7]}
    }
