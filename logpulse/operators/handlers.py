"""Apply a user-defined Python function to each message payload."""

import re
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StringType, StructField, StructType

from logpulse.operators.parsing import LogFormat
from logpulse.sources.datasets import MESSAGE_KEY

# Serialize this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Handler = Callable[[bytes], object]

AGENT_PAIRS_TYPE = "struct<pairs: int, os: string, app_version: string>"


def map_payload(
    messages: DataFrame,
    handler: Handler | None = None,
    result_type: str = "binary",
    setup: Callable[[], None] | None = None,
) -> DataFrame:
    """Replace each non-null `payload` with `handler(payload)`, preserving the other columns and adding `error`.

    If the handler raises or its result does not match `result_type`, the payload is set to null and `error` records
    the reason without failing the job. `setup` runs once per task, before the first message. Without a handler,
    payloads pass through unchanged and no Python code runs on the executors.
    """
    non_null_messages = messages.where(col("payload").isNotNull())
    if handler is None:
        return non_null_messages.withColumn("error", lit(None).cast("string"))
    metadata_fields = [field for field in messages.schema if field.name != "payload"]
    payload_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(payload_type)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if setup:
            setup()
        for batch in batches:
            results, errors = _apply(handler, batch["payload"].to_pylist(), arrow_type)
            yield batch.drop_columns("payload").append_column(
                "payload", results
            ).append_column("error", errors)

    schema = StructType(
        [
            *metadata_fields,
            StructField("payload", payload_type),
            StructField("error", StringType()),
        ]
    )
    return non_null_messages.mapInArrow(process_batches, schema).select(
        *messages.columns, "error"
    )


def filter_successes(results: DataFrame) -> DataFrame:
    """Return the messages that `map_payload` processed successfully."""
    return results.where(col("error").isNull()).drop("error")


def filter_failures(results: DataFrame) -> DataFrame:
    """Return (topic, partition_id, msg_offset, error) for the messages that `map_payload` failed to process."""
    return results.where(col("error").isNotNull()).select(*MESSAGE_KEY, "error")


def agent_pairs_handler(log_format: LogFormat = LogFormat()) -> Handler:
    """Build a strict handler that parses the user agent's `key/value` tokens into `AGENT_PAIRS_TYPE`.

    The handler raises on invalid UTF-8 and on lines that end before the user agent field.
    """
    delimiter = log_format.delimiter
    agent_index = log_format.agent
    pair_pattern = re.compile(r"(?<![^ \t\r\n])([^ \t\r\n/]*)/([^ \t\r\n]*)")

    def parse_user_agent(payload: bytes) -> tuple[int, str | None, str | None]:
        pairs = pair_pattern.findall(
            payload.decode("utf-8").split(delimiter)[agent_index]
        )
        first_values = dict(reversed(pairs))
        return len(pairs), first_values.get("os"), first_values.get("appversion")

    return parse_user_agent


def _apply(
    handler: Handler, payloads: list[bytes], arrow_type: pa.DataType
) -> tuple[pa.Array, pa.Array]:
    outcomes = [_try_call(handler, payload) for payload in payloads]
    result_array, batch_error = _try_call(
        pa.array, [result for result, _ in outcomes], arrow_type
    )
    if batch_error:
        # Per-row conversion is slower, so use it to find type mismatches only after batch conversion fails.
        conversion_errors = [
            _try_call(pa.array, [result], arrow_type)[1] for result, _ in outcomes
        ]
        outcomes = [
            (None, error) if error else outcome
            for outcome, error in zip(outcomes, conversion_errors)
        ]
        result_array = pa.concat_arrays(
            [pa.array([result], arrow_type) for result, _ in outcomes]
        )
    return result_array, pa.array([error for _, error in outcomes], pa.string())


def _try_call(func: Callable, *args: object) -> tuple[object, str | None]:
    try:
        return func(*args), None
    except Exception as error:
        return (
            None,
            f"{type(error).__name__}: {error}".encode("utf-8", "replace").decode(),
        )
