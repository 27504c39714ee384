from datetime import UTC, datetime

from stockloom.sources.landing import FEED_FORMATS, ingest_feeds
from tests.support import rows

# Synthetic test data, including malformed records.
TILL_CSV = """sale_no,line_no,store_no,till_no,item_no,quantity,sold_at,captured_at
1,1,007,1," P1, ""big""\n猫 ",2,,2026-04-20T00:00:00.000001Z
2,1,"",,,3,2026-04-20T10:00:00+10:00,2026-04-20T01:00:00Z
3,1,007,1,P1,n/a,,2026-04-20T02:00:00Z
4,1,007
"""
DOCKET_JSON = """{"delivery_no": 1, "item_nos": ["P2", null, "P1"], "cartons": [3, 1, null]}
{"delivery_no": 2, "item_nos": ["P1"], "cartons": ["many"]}
not json at all
"""


def test_ingests_landing_files_into_typed_tables_exactly_once(tmp_path, reopen):
    for feed in FEED_FORMATS:
        (tmp_path / feed).mkdir()
    (tmp_path / "till_lines" / "monday.csv").write_text(TILL_CSV, encoding="utf-8")
    (tmp_path / "delivery_dockets" / "monday.json").write_text(
        DOCKET_JSON, encoding="utf-8"
    )

    assert rows(ingest_feeds(reopen(), str(tmp_path))) == [
        ("checkout_items", 0, 0, 0, None),
        ("delivery_dockets", 3, 1, 2, None),
        ("reservation_changes", 0, 0, 0, None),
        ("till_lines", 4, 2, 2, datetime(2026, 4, 20, 1, tzinfo=UTC)),
    ]
    (tmp_path / "checkout_items" / "next day.json").write_text(
        '{"attempt_no": 1}', encoding="utf-8"
    )
    assert rows(ingest_feeds(reopen(), str(tmp_path)), "records") == [
        (0,),
        (0,),
        (0,),
        (1,),
    ]

    tables = reopen()
    assert rows(tables.read("new_till_lines")) == [
        (
            1,
            1,
            "007",
            1,
            ' P1, "big"\n猫 ',
            2,
            None,
            datetime(2026, 4, 20, 0, 0, 0, 1, UTC),
        ),
        (
            2,
            1,
            "",
            None,
            None,
            3,
            datetime(2026, 4, 20, tzinfo=UTC),
            datetime(2026, 4, 20, 1, tzinfo=UTC),
        ),
    ]
    assert rows(tables.read("new_delivery_dockets"), "item_nos", "cartons") == [
        (("P2", None, "P1"), (3, 1, None))
    ]
    corrupt_records = [
        (path.rpartition("/")[2], text.strip())
        for path, text in rows(tables.read("unreadable_till_lines"))
    ]
    assert corrupt_records == [
        ("monday.csv", "3,1,007,1,P1,n/a,,2026-04-20T02:00:00Z"),
        ("monday.csv", "4,1,007"),
    ]
