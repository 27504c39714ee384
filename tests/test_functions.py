from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import collect_list, lit

from stockloom.functions import clock
from stockloom.functions.geo import distance, to_kilometres, position
from stockloom.functions.text import ean13_check_digit
from tests.support import rows


def evaluate(spark, column):
    return rows(spark.range(1).select(column))[0][0]


@pytest.mark.parametrize(
    ("utc", "local"),
    [
        ("2026-03-01T22:05:00.999", "2026-03-02 09:05:00+11"),
        ("2026-04-04T15:30", "2026-04-05 02:30:00+11"),
        ("2026-04-04T16:30", "2026-04-05 02:30:00+10"),
        ("2026-04-20T13:59:59", "2026-04-20 23:59:59+10"),
        ("2026-04-20T15:30", "2026-04-21 01:30:00+10"),
        ("1969-12-31T13:59:59.5", "1969-12-31 23:59:59+10"),
    ],
)
def test_local_time_and_business_date_observe_dst(spark, utc, local):
    instant = lit(datetime.fromisoformat(f"{utc}Z"))
    assert evaluate(spark, clock.format_business_time(instant)) == local
    assert evaluate(spark, clock.business_date(instant)) == date.fromisoformat(
        local[:10]
    )


def test_delivery_timestamp_is_read_as_utc_in_session_dst_gap(spark):
    deliveries = spark.sql(
        "SELECT TIMESTAMP_NTZ '2026-03-08 02:30:00.000001' AS delivered"
    )
    assert rows(deliveries.select(clock.instant_from_utc("delivered"))) == [
        (datetime(2026, 3, 8, 2, 30, 0, 1, UTC),)
    ]


def test_seven_day_window_uses_business_date():
    assert clock.first_recent_date(datetime(2026, 4, 30, 8, tzinfo=UTC)) == date(
        2026, 4, 24
    )
    assert clock.first_recent_date(datetime(2026, 4, 30, 14, tzinfo=UTC)) == date(
        2026, 4, 25
    )


@pytest.mark.parametrize(
    ("here", "there", "km"),
    [
        ((0, 0), (0, 1), "111.19"),
        ((-33.9, 151.2), (-33.9, 151.2), "0.00"),
        ((10, 20), (-10, -160), "20015.09"),
    ],
)
def test_distance_is_symmetric(spark, here, there, km):
    locations = spark.createDataFrame(
        [tuple(map(float, coords)) for coords in (here, there)],
        ["latitude", "longitude"],
    )
    points = collect_list(position())
    distances = locations.agg(
        to_kilometres(distance(points[0], points[1])),
        to_kilometres(distance(points[1], points[0])),
    )
    assert rows(distances) == [(Decimal(km), Decimal(km))]


# These barcodes are synthetic test data.
@pytest.mark.parametrize(
    ("barcode", "digit"),
    [
        ("4006381333931", 1),
        ("0000000000009", 0),
        ("4006381333931\n", None),
        ("400638133393x", None),
        ("", None),
    ],
)
def test_ean13_check_digit_requires_thirteen_ascii_digits(spark, barcode, digit):
    assert evaluate(spark, ean13_check_digit(lit(barcode))) == digit
