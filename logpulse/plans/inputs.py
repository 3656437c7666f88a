"""Readers for the input datasets shared across plans."""

from pyspark.sql import DataFrame, SparkSession

from logpulse.operators.geolocation import RangeIndex
from logpulse.operators.parsing import parse_lines, parse_messages
from logpulse.operators.ranges import load_ip_ranges
from logpulse.sources.datasets import read_dataset


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "log_messages")


def message_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_messages(messages(spark, data_dir))


def incident_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_messages(read_dataset(spark, data_dir, "incident_messages"))


def api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "api_requests")


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "log_files")


def file_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(log_files(spark, data_dir))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "request_history")


def commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "offset_commits")


def verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "ip_verdicts")


def ranges(
    spark: SparkSession, data_dir: str, dataset_name: str = "ip_range_lines"
) -> DataFrame:
    return load_ip_ranges(read_dataset(spark, data_dir, dataset_name))


def range_index(
    spark: SparkSession, data_dir: str, dataset_name: str = "ip_range_lines"
) -> RangeIndex:
    return RangeIndex(ranges(spark, data_dir, dataset_name))
