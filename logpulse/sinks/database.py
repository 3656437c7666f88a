"""Load reports into a relational database over JDBC.

Executors write each report to a staging table in parallel. A single transaction then replaces the affected minutes in
the target tables. Readers never see a partial load, and neither repeated loads nor task retries create duplicates.

Timestamps are stored in UTC and transferred as strings and integers. JDBC would otherwise convert them to the JVM's
time zone, where local times are ambiguous when daylight saving time ends.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    lit,
    make_timestamp,
    sha2,
    timestamp_add,
    unix_seconds,
)

from logpulse.operators.reports import REPORTS
from logpulse.session import is_single_machine, run_concurrently

URL_SETTING = "spark.logpulse.jdbcUrl"
DRIVER_SETTING = "spark.logpulse.jdbcDriver"

_IN_PROCESS_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
_TIME_PARTS = ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE")


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL syntax and capabilities. `types` maps Spark type names to database column types."""

    quote: str
    types: Mapping[str, str]
    identity: str
    table_options: str = ""
    parallel_inserts: bool = True


DIALECTS = {
    "mysql": Dialect(
        quote="`",
        types={
            "timestamp": "DATETIME",
            "bigint": "BIGINT",
            "double": "DOUBLE",
            "string": "LONGTEXT",
        },
        identity="BIGINT NOT NULL AUTO_INCREMENT PRIMARY KEY",
        table_options="DEFAULT CHARSET=utf8mb4 COLLATE=utf8mb4_bin",
    ),
    "derby": Dialect(
        quote='"',
        types={
            "timestamp": "TIMESTAMP",
            "bigint": "BIGINT",
            "double": "DOUBLE",
            "string": "CLOB",
        },
        identity="BIGINT GENERATED ALWAYS AS IDENTITY PRIMARY KEY",
        parallel_inserts=False,
    ),
}


class ReportDatabase:
    """A report database at a JDBC `url`. `properties` holds credentials, the `driver` class and other JDBC options."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections_per_report: int = 4,
        batch_size: int = 5_000,
    ):
        dialect_name = url.removeprefix("jdbc:").partition(":")[0]
        if dialect_name not in DIALECTS:
            raise ValueError(
                f"unsupported database {dialect_name!r}; choose from {sorted(DIALECTS)}"
            )
        self._spark = spark
        self._url = url
        self._dialect = DIALECTS[dialect_name]
        self._properties = dict(properties or {})
        self._connections = connections_per_report
        self._batch_size = batch_size

    def load(self, reports: Mapping[str, DataFrame]) -> None:
        """Atomically replace the minutes in `reports`, creating missing tables. Roll back and raise on failure."""
        staging_tables = {name: f"staging_{uuid.uuid4().hex}" for name in reports}
        with self._connect() as connection:
            try:
                self._create_tables(connection, reports, staging_tables)
                writes = [
                    partial(self._stage, name, df, staging_tables[name])
                    for name, df in reports.items()
                ]
                run_concurrently(self._spark, writes)
                swap_statements = [
                    sql
                    for name in reports
                    for sql in self._swap(name, reports[name], staging_tables)
                ]
                _execute_transaction(
                    connection,
                    [
                        *map(self._parse_times, staging_tables.values()),
                        *swap_statements,
                    ],
                )
            finally:
                tables_to_drop = _table_names(connection) & set(staging_tables.values())
                _execute_transaction(
                    connection, [f"DROP TABLE {table}" for table in tables_to_drop]
                )

    def read(self, report_name: str) -> DataFrame:
        """Read a report table, partitioned into one time range per JDBC connection."""
        time_col = self._quoted("time")
        part_exprs = ", ".join(
            f"{part}({time_col}) AS utc_{part}" for part in _TIME_PARTS
        )
        subquery = f"(SELECT {report_name}.*, {part_exprs} FROM {report_name}) AS dated"
        lower_bounds = [
            f"{time_col} >= '{bound.isoformat(' ', 'seconds')}'"
            for bound in self._cuts(report_name)
        ]
        predicates = [
            f"{start} AND NOT ({end})"
            for start, end in pairwise(["1 = 1", *lower_bounds, "1 = 0"])
        ]
        df = self._spark.read.jdbc(
            self._url, subquery, predicates=predicates, properties=self._properties
        )
        part_cols = [f"utc_{part}" for part in _TIME_PARTS]
        return df.withColumn(
            "time", make_timestamp(*part_cols, lit(0), lit("UTC"))
        ).drop(*part_cols)

    def table_names(self) -> set[str]:
        with self._connect() as connection:
            return _table_names(connection)

    def _cuts(self, report_name: str) -> list[datetime]:
        """Return the boundaries that split a report's time range into one equal-width partition per connection."""
        agg_sql = ", ".join(
            f"{part}({agg}({self._quoted('time')}))"
            for agg in ("MIN", "MAX")
            for part in _TIME_PARTS
        )
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(f"SELECT {agg_sql} FROM {report_name}")
            result_set.next()
            values = [result_set.getInt(i + 1) for i in range(2 * len(_TIME_PARTS))]
        if not any(values):
            return []
        min_time = datetime(*values[: len(_TIME_PARTS)])
        max_time = datetime(*values[len(_TIME_PARTS) :])
        return [
            min_time + (max_time - min_time) * i / self._connections
            for i in range(1, self._connections)
        ]

    def _create_tables(
        self,
        connection,
        reports: Mapping[str, DataFrame],
        staging_tables: Mapping[str, str],
    ) -> None:
        existing_tables = _table_names(connection)
        id_column = ("id", self._dialect.identity)
        statements = []
        for name, df in reports.items():
            columns = [
                (column, self._dialect.types[dtype]) for column, dtype in df.dtypes
            ]
            staging_cols = dict(
                columns,
                time="CHAR(19)",
                row_key="CHAR(64)",
                instant=self._dialect.types["timestamp"],
            )
            statements += self._create(
                staging_tables[name],
                [*staging_cols.items(), id_column],
                "row_key",
                "instant",
            )
            if name not in existing_tables:
                has_composite_key = len(REPORTS[name].key) > 1
                statements += self._create(
                    name,
                    [*columns, id_column] if has_composite_key else columns,
                    "time",
                )
        _execute_transaction(connection, statements)

    def _create(
        self, table: str, columns: Sequence[tuple[str, str]], *index_cols: str
    ) -> list[str]:
        column_defs = ", ".join(
            f"{self._quoted(column)} {sql_type}" for column, sql_type in columns
        )
        return [
            f"CREATE TABLE {table} ({column_defs}) {self._dialect.table_options}",
            *[
                f"CREATE INDEX {table}_{column} ON {table} ({self._quoted(column)})"
                for column in index_cols
            ],
        ]

    def _stage(self, name: str, df: DataFrame, table: str) -> None:
        key = concat_ws(" ", unix_seconds("time"), *REPORTS[name].key[1:])
        utc_time = timestamp_add(
            "SECOND", unix_seconds("time"), lit("1970-01-01").cast("timestamp_ntz")
        )
        keyed_df = df.withColumns(
            {"row_key": sha2(key, 256), "time": utc_time.cast("string")}
        )
        staging_df = keyed_df.repartition(
            self._connections if self._dialect.parallel_inserts else 1, "row_key"
        )
        staging_df.write.option("batchsize", self._batch_size).jdbc(
            self._url, table, "append", self._properties
        )

    def _parse_times(self, table: str) -> str:
        time_col, instant_col = map(self._quoted, ("time", "instant"))
        return f"UPDATE {table} SET {instant_col} = TIMESTAMP(SUBSTR({time_col}, 1, 10), SUBSTR({time_col}, 12))"

    def _swap(
        self, name: str, df: DataFrame, staging_tables: Mapping[str, str]
    ) -> list[str]:
        id_col, key_col = map(self._quoted, ("id", "row_key"))
        target_cols = ", ".join(map(self._quoted, df.columns))
        source_cols = ", ".join(
            self._quoted("instant" if column == "time" else column)
            for column in df.columns
        )
        # The request summary covers every minute of a load, including those where this report no longer has rows.
        delete_sources = {
            staging_tables[name],
            staging_tables.get("requests_minute", staging_tables[name]),
        }
        min_id = f"SELECT MIN(other.{id_col}) FROM {staging_tables[name]} other WHERE other.{key_col} = staged.{key_col}"
        return [
            *[self._delete_minutes(name, table) for table in delete_sources],
            f"INSERT INTO {name} ({target_cols}) SELECT {source_cols} FROM {staging_tables[name]} staged "
            f"WHERE staged.{id_col} <= ({min_id})",
        ]

    def _delete_minutes(self, name: str, staging_table: str) -> str:
        """Build a DELETE for the staged minutes. The bounds allow an index range scan instead of a full table scan."""
        time_col, instant_col = map(self._quoted, ("time", "instant"))
        start, end = (
            f"(SELECT {agg}({instant_col}) FROM {staging_table})"
            for agg in ("MIN", "MAX")
        )
        minutes = f"(SELECT {instant_col} FROM {staging_table})"
        return f"DELETE FROM {name} WHERE {time_col} >= {start} AND {time_col} <= {end} AND {time_col} IN {minutes}"

    def _quoted(self, column: str) -> str:
        return f"{self._dialect.quote}{column}{self._dialect.quote}"

    @contextmanager
    def _connect(self) -> Iterator:
        java = self._spark._jvm.java
        if driver := self._properties.get("driver"):
            # Spark's DriverRegistry can load drivers from application JARs, which are not visible to DriverManager.
            self._spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver
            )
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()


def session_connection(spark: SparkSession) -> tuple[str, dict[str, str]]:
    """Return the JDBC URL and properties from the session config, falling back to a new embedded database.

    Reads `spark.logpulse.jdbcUrl` and, if an explicit driver class is needed, `spark.logpulse.jdbcDriver`.
    """
    url = spark.conf.get(URL_SETTING, None)
    driver = spark.conf.get(DRIVER_SETTING, None)
    return (
        (url, {"driver": driver} if driver else {})
        if url
        else _in_process_connection(spark)
    )


def in_process_database(spark: SparkSession) -> ReportDatabase:
    """Return a new, empty in-memory Derby database. Requires Spark to run in local mode."""
    return ReportDatabase(spark, *_in_process_connection(spark))


def _in_process_connection(spark: SparkSession) -> tuple[str, dict[str, str]]:
    if not is_single_machine(spark):
        raise RuntimeError(
            f"executors cannot reach an in-process database; name a shared one in {URL_SETTING}"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:reports_{uuid.uuid4().hex};create=true", {
        "driver": _IN_PROCESS_DRIVER
    }


def _table_names(connection) -> set[str]:
    names = set()
    with closing(
        connection.getMetaData().getTables(connection.getCatalog(), None, "%", None)
    ) as tables:
        while tables.next():
            if tables.getString("TABLE_TYPE") == "TABLE":
                names.add(tables.getString("TABLE_NAME").lower())
    return names


def _execute_transaction(connection, statements: Sequence[str]) -> None:
    try:
        with closing(connection.createStatement()) as statement:
            for sql in statements:
                statement.executeUpdate(sql)
    except Exception:
        connection.rollback()
        raise
    connection.commit()
