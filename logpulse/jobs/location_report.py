"""Daily traffic by location, restated whenever a new version of the IP range file arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from logpulse.functions.clock import SERVICE_ZONE, to_local_date
from logpulse.operators.geolocation import RangeIndex
from logpulse.sinks.tables import Table
from logpulse.workspace import materialize

_KEY = ["day", "location"]


class LocationReport:
    """Maintains the (day, location, requests) `table` in `folder`, along with the underlying daily per-IP counts."""

    def __init__(self, spark: SparkSession, folder: str, zone: str = SERVICE_ZONE):
        self._zone = zone
        self._addresses = Table(
            spark, f"{folder}/daily_addresses", "day date, ip string, requests bigint"
        )
        self.table = Table(
            spark,
            f"{folder}/daily_locations",
            "day date, location string, requests bigint",
            _KEY,
        )

    def build(self, requests: DataFrame, index: RangeIndex) -> None:
        """Build the report from `requests`, geolocating IP addresses with `index`."""
        daily = requests.groupBy(
            to_local_date("ts", self._zone).alias("day"), "ip"
        ).agg(count("*").alias("requests"))
        self._addresses.replace(daily)
        geolocated = index.with_location(self._addresses.read())
        self.table.replace(
            geolocated.groupBy(*_KEY).agg(F.sum("requests").alias("requests"))
        )

    def restate(self, old: RangeIndex, new: RangeIndex) -> DataFrame:
        """Update the report from the `old` IP ranges to the `new` ones without rescanning the requests.

        Only rows that gain or lose traffic are updated, and rows that drop to zero are deleted.
        Returns the reassigned traffic as (day, old_location, new_location, requests, ips).
        """
        geolocated = new.with_location(
            old.with_location(self._addresses.read(), "old_location"), "new_location"
        )
        counts = materialize(
            geolocated.groupBy("day", "old_location", "new_location").agg(
                F.sum("requests").alias("requests"), count("*").alias("ips")
            )
        )
        changes = counts.filter(col("old_location") != col("new_location"))
        affected_keys = changes.select(
            "day", explode(array("old_location", "new_location")).alias("location")
        ).distinct()
        totals = counts.groupBy("day", col("new_location").alias("location")).agg(
            F.sum("requests").alias("requests")
        )
        self.table.upsert(
            totals.join(affected_keys, _KEY, "left_semi"), instead_of=affected_keys
        )
        return changes
