"""A persistent registry of every visitor seen so far."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from logpulse.sinks.tables import WriteId, Table

_SCHEMA = (
    "device_id string, first_seen timestamp, last_seen timestamp, requests bigint, last_ip string, "
    "deliveries bigint, last_delivery string"
)


class VisitorRegistry:
    """Maintains one row per device id in the `table` at `path`. Each named batch of requests is merged only once."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, _SCHEMA, ["device_id"])

    def merge(self, requests: DataFrame, batch_name: str) -> None:
        """Upsert the visitors in `requests`, unless a batch with this name was already merged."""
        if not batch_name:
            raise ValueError("a delivery needs a name")
        batch_col = lit(batch_name).alias("last_delivery")
        visitor_events = requests.select(
            "device_id",
            col("ts").alias("first_seen"),
            col("ts").alias("last_seen"),
            lit(1).alias("requests"),
            col("ip").alias("last_ip"),
        )
        visitors = visitor_events.groupBy("device_id").agg(
            *_visitor_aggregates(), lit(1).alias("deliveries"), batch_col
        )
        self.table.accumulate(
            visitors,
            [
                *_visitor_aggregates(),
                F.sum("deliveries").alias("deliveries"),
                batch_col,
            ],
            WriteId(batch_name),
        )

    def changes_by(self, batch_name: str) -> DataFrame:
        """Return the registry with the `change` made by `batch_name`: 'inserted', 'updated' or 'unchanged'.

        `batch_name` must be the most recently merged batch.
        """
        change_type = (
            when(col("last_delivery") != batch_name, "unchanged")
            .when(col("deliveries") == 1, "inserted")
            .otherwise("updated")
        )
        return (
            self.table.read()
            .withColumn("change", change_type)
            .drop("deliveries", "last_delivery")
        )


def _visitor_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge a visitor's records into one row."""
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("requests").alias("requests"),
        F.max(struct("last_seen", "last_ip"))["last_ip"].alias("last_ip"),
    ]
