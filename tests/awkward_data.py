"""Generate a small, fully synthetic test dataset with ties, boundary values and invalid records."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import write_tables

DATA_WEEK = date(2024, 6, 14)

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "Ames",
        "ames",
        " Ames ",
        "Amos",
        "Zed",
        "Éclair",
        "\U0001f642",
        "ｚ",
    ),
    *(
        "0012",
        "=1+1",
        "#note",
        "null",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash",
        "<b>&amp;</b>",
    ),
    *(
        "two\nlines",
        "cr\ronly",
        "crlf\r\nend",
        "tab\t",
        "bell\x07",
        "_x0041_",
        "_x0041\x01",
    ),
    "x" * 255,
]
FLAGS = [None] * 6 + ["Y"] * 4 + ["N", "y", "Y ", ""]
INVALID_PRODUCTS = ["ra1", "RA1 ", "", None]
PRODUCTS = (
    ["RA1"] * 12 + ["RA2", "RA3", "RA6", "LA1", "OR2", "CG1", "OLD1"] + INVALID_PRODUCTS
)
AMOUNTS = [1] * 6 + [
    2,
    0,
    -1,
    -3,
    "0.5",
    "0.001",
    "0.999",
    52,
    53,
    "123456789.125",
    None,
]
BOUNDARY_DAY_OFFSETS = [-1, 0, 0, 6, 7, 90, 91, 181, 182, 363, 364, 454, 455, 727, 728]
LONG_NAME = "A: [very] long name with a * and a ?"

# Region, district and territory, each with its code.
HIERARCHY_PATHS = [
    ("Eastmark", "01", "Harbor Metro", "011", "Core/Docks", "0111"),
    ("Eastmark", "01", "Harbor Metro", "011", "Twin", "0112"),
    ("Eastmark", "01", "Harbor Metro", "011", "Twin", None),
    ("Eastmark", "01", "O'Öre & {data_week}", "012", f"{LONG_NAME} in it", "0121"),
    ("Eastmark", None, "O'Öre & {data_week}", "012", f"{LONG_NAME} too", "0122"),
    ("West/South", "02", "01", "021", "Twin", "0211"),
    ("West/South", "02", "01", "021", "*Unassigned", "0"),
    ("West/South", "02", "", "022", "", ""),
    ("West/South", "02", "100% ", "023", "Nobody", "0231"),
    ("West/South", "02", "*Unassigned", "0", "Lost", "0"),
    (None, None, "Harbor Metro", "011", "Stray", "0113"),
    ("*Unassigned", "0", "Nowhere", "9", None, None),
]
PRIMARY_CARE = [
    ("P/1", "71", "North", "70"),
    ("P2", "72", "North", "70"),
    ("P2", "81", "South", "80"),
]


def write_edge_case_tables(folder: Path, seed: int) -> str:
    rng = random.Random(seed)
    pick = rng.choice
    zips = [f"{number:05}" for number in range(2 * len(HIERARCHY_PATHS))]
    ids = [f"{number:03}" for number in range(120)]

    def random_id():
        return pick(
            [
                ids[0],
                ids[0],
                pick(ids),
                pick(ids),
                pick(ids),
                pick([None, "", "unknown"]),
            ]
        )

    def random_zip():
        return pick(
            [zips[0], pick(zips), pick(zips), pick([*zips, None, "", "99999", "1"])]
        )

    def random_date():
        return DATA_WEEK - timedelta(
            pick([pick(BOUNDARY_DAY_OFFSETS), rng.randrange(40), rng.randrange(900)])
        )

    def random_timestamp():
        start = datetime.fromisoformat(str(pick([DATA_WEEK, random_date()])))
        seconds = pick([0, 300, 600, 600.000001, 5400, 10800, 10801, 86399.999999])
        return start + timedelta(seconds=seconds)

    def maybe_null(value):
        return value if rng.random() < 0.95 else None

    def random_person():
        identifiers = [None, "", "000", *map(str, range(150))]
        text_fields = {
            name: pick(EDGE_CASE_STRINGS)
            for name in ("last_name", "title", "city", "state")
        }
        return text_fields | {
            "first_name": pick(EDGE_CASE_STRINGS[:6]),
            "npi": pick(identifiers),
            "dea_number": pick(identifiers),
            "zip": random_zip(),
            "tier": pick([None, 1.0, 2.0]),
            "pdrp_indicator": pick(FLAGS),
        }

    def random_master_record():
        address = {
            "address1": pick(EDGE_CASE_STRINGS),
            "address2": pick(EDGE_CASE_STRINGS),
        }
        return (
            random_person()
            | address
            | {"specialty": pick(["FM", "FM", "IM", "IM", "", None])}
        )

    def random_primary_care_area(territory_column):
        area = pick([*PRIMARY_CARE, *PRIMARY_CARE, ("", "", "", ""), (None,) * 4])
        return dict(
            zip((territory_column, "terr_number", "district", "dist_number"), area)
        )

    updates = [
        random_master_record()
        | {
            "update_id": number,
            "rel_id": random_id() or "new",
            "change_type": pick(["upsert"] * 5 + ["delete", "delete", "Upsert", None]),
            "effective_date": maybe_null(random_date()),
            "received_at": random_timestamp(),
        }
        for number in range(150)
    ]
    area_cols = (
        "region",
        "reg_number",
        "district",
        "dist_number",
        "territory",
        "terr_number",
    )
    return write_tables(
        folder,
        rx_facts=[
            {
                "rel_id": random_id(),
                "product": pick(PRODUCTS),
                "rx_date": maybe_null(random_date()),
                "trx": pick(AMOUNTS),
                "nrx": pick(AMOUNTS),
                "loaded_at": random_timestamp() + timedelta(days=pick([0, 10])),
            }
            for _ in range(1500)
        ],
        prescribers=[random_master_record() | {"rel_id": rel_id} for rel_id in ids],
        prescriber_updates=updates + rng.sample(updates, 20),
        call_plan=[
            random_person()
            | random_primary_care_area("terr")
            | {
                "rel_id": rel_id,
                "address": pick(EDGE_CASE_STRINGS),
                "decile": pick([None, 1.0, 10.0]),
            }
            for rel_id in [*ids[::2], "outsider"]
        ],
        call_log=[
            {
                "call_id": f"c{number}",
                "account_id": random_id(),
                "call_status": pick(["Submitted", "Submitted", "Saved", None]),
                "call_type": pick(["Group Detail", "Call Only", None]),
                "call_date_time": maybe_null(random_timestamp()),
                "territory": pick(["0111", "", None]),
                "rep_id": pick(["r1", "r1", "r2", "", None]),
                "attendee_first_name": pick(EDGE_CASE_STRINGS[:6]),
                "attendee_last_name": pick(EDGE_CASE_STRINGS),
                "zip_code": random_zip(),
                "npi": pick([None, random_person()["npi"]]),
                "parent_call_id": pick(
                    [None, "c0", f"c{number - 1}", f"c{rng.randrange(450)}"]
                ),
                **{
                    name: pick(EDGE_CASE_STRINGS[:9])
                    for name in ("detail_1", "detail_2", "detail_10")
                },
                "custom_1": pick(EDGE_CASE_STRINGS),
            }
            for number in range(400)
        ],
        zip_alignment=[
            dict(zip(area_cols, path), zip=code)
            for code, path in zip(zips, HIERARCHY_PATHS * 2)
        ],
        zip_alignment_pcp=[
            random_primary_care_area("territory") | {"zip": code} for code in zips
        ],
        area_roster=[
            {
                "sales_area_level": pick(["Terr", "Dist", "REGN", "terr", None]),
                **dict(
                    zip(
                        ("level3_code", "level2_code", "level1_code"),
                        pick(HIERARCHY_PATHS)[1::2],
                    )
                ),
                "email_address": pick(
                    [None, "", "n/a", "a@example.com", "B@example.com"]
                ),
            }
            for _ in range(60)
        ],
        **calendar_tables(),
        report_templates=[
            {
                "template_name": "region",
                "body": "{region} {district} $1\\ {data_week}\r\n{region}",
            },
            {"template_name": "district", "body": "{district}\n{District}"},
            {"template_name": "writer_sheet", "header_cells": WRITER_HEADINGS},
        ],
        call_trial=[
            {
                "enrolment_id": number,
                "rel_id": random_id(),
                "extra_call": maybe_null(pick([True, False])),
                "held_back": pick([True, False]),
                "focus_trx": pick(AMOUNTS),
            }
            for number in rng.sample(range(300), 300)
        ],
    )


WRITER_HEADINGS = [
    *(
        "Region",
        None,
        "Focus C0",
        "Focus C13",
        "not Focus C1",
        "FOCUS C1",
        "Focus C99999999999",
    ),
    *(f"Column {number}" for number in range(8, 26)),
    *(
        "focus c12",
        *(f"Focus C{offset}" for offset in range(11, 1, -1)),
        "Focus C01 (to date)",
    ),
    *("NPI", "Week"),
]


def calendar_tables() -> dict[str, list[dict]]:
    week_endings = [DATA_WEEK - timedelta(weeks=52 - number) for number in range(1, 53)]
    months = sorted({f"{day:%Y%m}" for day in week_endings})[-12:]
    return {
        "data_weeks": [
            {"week_number": float(number), "week_ending": f"{day:%Y%m%d}"}
            for number, day in enumerate(week_endings, 1)
        ],
        "report_months": [{"report_month": month} for month in reversed(months)],
    }
