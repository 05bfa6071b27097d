"""Deduplicate flight reports, keeping the latest report for each flight."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.operators.ranks import latest_per_key
from ledgerwing.sources.schemas import FLIGHT_KEY_COLUMNS, SCHEMAS

# Order a flight's reports by time of receipt, breaking ties on the other columns in schema order.
PRECEDENCE_COLUMNS = (
    "reported_at",
    *(
        name
        for name in SCHEMAS["flights"].names
        if name not in (*FLIGHT_KEY_COLUMNS, "reported_at")
    ),
)


def has_incomplete_flight_key() -> Column:
    """Return whether any flight key column is null."""
    return F.greatest(*(F.col(name).isNull() for name in FLIGHT_KEY_COLUMNS))


def get_latest_reports(flights: DataFrame) -> DataFrame:
    """Return the entire latest report for each flight, dropping rows with an incomplete key."""
    return latest_per_key(
        flights.filter(~has_incomplete_flight_key()),
        FLIGHT_KEY_COLUMNS,
        PRECEDENCE_COLUMNS,
    )
