"""Monitor settings and the parser for `key = value` settings files."""

import re
import zoneinfo
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from pathlib import Path

from logpulse.functions.clock import SERVICE_ZONE
from logpulse.operators.abuse import REQUEST_LIMIT
from logpulse.operators.metrics import PointLabels
from logpulse.operators.offsets import STARTING_OFFSETS
from logpulse.operators.parsing import LogFormat
from logpulse.operators.percentiles import STANDARD_FRACTIONS
from logpulse.sources.feeds import MESSAGES_PER_BATCH

_REQUIRED = object()


class SettingsError(ValueError):
    """Raised when a settings file is unreadable, incomplete or invalid."""


@dataclass(frozen=True)
class ReportSettings:
    """Settings that control how reports are computed."""

    log_format: LogFormat = LogFormat()
    fractions: tuple[float, ...] = STANDARD_FRACTIONS
    threshold: int = REQUEST_LIMIT
    zone: str = SERVICE_ZONE
    labels: PointLabels = PointLabels()


@dataclass(frozen=True)
class Settings:
    """The full monitor configuration: report, source and sink settings."""

    reports: ReportSettings
    by_location: bool
    brokers: str | None
    topics: tuple[str, ...]
    group: str | None
    start: str
    fail_on_data_loss: bool
    min_tasks: int | None
    max_messages_per_batch: int
    max_files_per_batch: int | None
    metrics_url: str | None
    jdbc_url: str | None = field(repr=False)
    jdbc_properties: Mapping[str, str] = field(repr=False)


def read_settings(path: str | Path) -> Settings:
    """Read and validate a settings file."""
    try:
        return parse_settings(Path(path).read_text(encoding="utf-8"))
    except (OSError, UnicodeDecodeError) as error:
        raise SettingsError(f"cannot read the settings: {error}") from error


def parse_settings(text: str) -> Settings:
    """Parse and validate the text of a settings file. Blank lines and lines starting with # or ! are skipped.

    Unknown keys are rejected, because a misspelled setting would otherwise silently fall back to its default.
    """
    entries = _parse_entries(text)
    known_keys = {key for key in entries if key.startswith("jdbc.")}

    def get_setting(
        key: str, convert: Callable[[str], object] = str, default: object = _REQUIRED
    ):
        known_keys.add(key)
        if not entries.get(key):
            if default is _REQUIRED:
                raise SettingsError(f"the setting {key} is missing")
            return default
        try:
            return convert(entries[key])
        except ValueError as error:
            raise SettingsError(f"{key} = {entries[key]}: {error}") from error

    settings = Settings(
        reports=ReportSettings(
            log_format=get_setting("splitColumns", _log_format),
            fractions=get_setting("percentileNums", _fractions),
            threshold=get_setting("abnormalVisitThreshold", _count),
            zone=get_setting("timeZone", _zone, SERVICE_ZONE),
            labels=PointLabels(
                endpoint=get_setting("endpoint", default=PointLabels.endpoint)
            ),
        ),
        by_location=get_setting("aggregateProvinceFlag", _parse_bool),
        brokers=get_setting("brokers", default=None),
        topics=get_setting("topics", _parse_list, ()),
        group=get_setting("group", default=None),
        start=get_setting("startingOffsets", _parse_start_position, "earliest"),
        fail_on_data_loss=get_setting("failOnDataLoss", _parse_bool, False),
        min_tasks=get_setting("numberOfReceivers", _parse_positive_int, None),
        max_messages_per_batch=get_setting(
            "maxMessagesPerBatch", _parse_positive_int, MESSAGES_PER_BATCH
        ),
        max_files_per_batch=get_setting("maxFilesPerBatch", _parse_positive_int, None),
        metrics_url=get_setting("metricsUrl", default=None),
        jdbc_url=get_setting("jdbcUrl", default=None),
        jdbc_properties={
            key.removeprefix("jdbc."): value
            for key, value in entries.items()
            if key.startswith("jdbc.")
        },
    )
    if unknown_keys := sorted(entries.keys() - known_keys):
        raise SettingsError(f"unknown settings: {', '.join(unknown_keys)}")
    return settings


def _parse_entries(text: str) -> dict[str, str]:
    entries = {}
    for line_number, line in enumerate(map(str.strip, text.splitlines()), start=1):
        if line and not line.startswith(("#", "!")):
            key, separator, value = line.partition("=")
            if not separator:
                raise SettingsError(
                    f"line {line_number} is not of the form key = value"
                )
            entries[key.strip()] = value.strip()
    return entries


def _parse_list(text: str) -> tuple[str, ...]:
    return tuple(item.strip() for item in text.split(","))


def _count(text: str) -> int:
    if int(text) < 0:
        raise ValueError("must not be negative")
    return int(text)


def _parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise ValueError("must be at least 1")
    return int(text)


def _parse_start_position(text: str) -> str:
    if text not in STARTING_OFFSETS:
        raise ValueError(f"must be {' or '.join(STARTING_OFFSETS)}")
    return text


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError("must be true or false")
    return text.lower() == "true"


def _zone(text: str) -> str:
    if (
        not re.fullmatch(r"[+-](0\d|1[0-4]):[0-5]\d", text)
        and text not in zoneinfo.available_timezones()
    ):
        raise ValueError("must be an offset like +08:00 or a zone like Europe/Berlin")
    return text


def _log_format(text: str) -> LogFormat:
    field_names = ("ip", "request", "status", "device", "latency")
    positions = [_count(item) for item in _parse_list(text)]
    if len(positions) != len(field_names):
        raise ValueError(f"needs the positions of {', '.join(field_names)}")
    return LogFormat(**dict(zip(field_names, positions)))


def _fractions(text: str) -> tuple[float, ...]:
    fractions = tuple(map(float, _parse_list(text)))
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError("fractions must lie from 0 to 1")
    if len(set(fractions)) < len(fractions):
        raise ValueError("a fraction is given twice")
    return fractions
