"""Business constants and tuning configuration shared by the jobs."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Business rules: the trading time zone, the low-stock threshold, the pickup window for ready orders,
# the lookback window for recent activity, and the website's stock refresh interval.
BUSINESS_ZONE = "Australia/Sydney"
LOW_STOCK_UNITS = 2
COLLECTION_DAYS = 3
RECENT_DAYS = 7
REFRESH_SECONDS = 180

# Default as-of timestamp for the named queries.
EXTRACT_TIME = datetime(2026, 4, 30, 8, tzinfo=UTC)

# By default, Spark's file source ignores files over a week older than the newest one. No file may be skipped.
MAX_FILE_AGE = "36500d"

ROWS_PER_GROUP_CONF = "spark.stockloom.rowsPerGroup"


def get_rows_per_group(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a task may receive before the key is split."""
    return int(spark.conf.get(ROWS_PER_GROUP_CONF, "100000"))
