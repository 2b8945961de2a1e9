"""Test that sheet digests reflect cell contents and are computed without rendering."""

from fieldrx.operators.layout import with_sheet_source
from fieldrx.sinks.workbooks import block_digests, sheet_blocks
from tests.support import collect_by_key, final_plan


def test_digests_distinguish_sheets_without_rendering(spark):
    sheets = {
        "first": (2, "a", None, 1.5),
        "shifted cell": (2, None, "a", 1.5),
        "empty text": (2, "a", "", 1.5),
        "other figure": (2, "a", None, 1.501),
        "other line": (3, "a", None, 1.5),
    }
    df = spark.createDataFrame(
        [
            ("region", name, *row)
            for name, row in (sheets | {"copy": sheets["first"]}).items()
        ],
        "area_level STRING, area_name STRING, row_no BIGINT, x STRING, y STRING, trx DOUBLE",
    )
    content = with_sheet_source(df, "list"), ["x", "y", "trx"]
    assert "<row" not in final_plan(block_digests(*content))
    digests = collect_by_key(block_digests(*content), "source_name", "digest")
    assert digests == collect_by_key(sheet_blocks(*content), "source_name", "digest")
    assert digests["copy"] == digests["first"] and len(set(digests.values())) == len(
        sheets
    )
