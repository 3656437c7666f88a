"""Tests for the CLI and settings file parsing."""

import re
from importlib import resources
from unittest.mock import Mock

import pytest

from logpulse.cli import main
from logpulse.settings import ReportSettings, SettingsError, parse_settings
from logpulse.streaming.catalog import STREAM_JOBS
from tests.samples import at, deliver, log_line, message

BUNDLED_SETTINGS = (
    resources.files("logpulse") / "conf" / "monitor.properties"
).read_text()


def test_bundled_settings_match_defaults():
    settings = parse_settings(BUNDLED_SETTINGS)
    assert settings.reports == ReportSettings() and not settings.by_location


def test_accepts_all_documented_settings():
    settings = parse_settings(re.sub(r"(?m)^# (?=[\w.]+ = )", "", BUNDLED_SETTINGS))
    assert settings.group == "monitor" and settings.jdbc_properties.keys() == {
        "driver",
        "user",
    }
    assert (
        settings.max_messages_per_batch
        == parse_settings(BUNDLED_SETTINGS).max_messages_per_batch
    )


def test_jdbc_password_is_parsed_but_hidden_from_repr():
    # This is a dummy password.
    settings = parse_settings(BUNDLED_SETTINGS + "jdbc.password = not=real\n")
    assert settings.jdbc_properties == {
        "password": "not=real"
    } and "not=real" not in repr(settings)


@pytest.mark.parametrize(
    "line",
    [
        "splitColumns =",
        "splitColumns = 0,2,4,7",
        "splitColumns = 0,2,4,7,x",
        "splitColumns = 0,2,4,7,-1",
        "percentileNums = 0.5,1.01",
        "percentileNums = nan",
        "abnormalVisitThreshold = many",
        "aggregateProvinceFlag = perhaps",
        "timeZone = Nowhere/Special",
        "no equals sign",
        "metricsURL = http://monitoring.example/push",
        "startingOffsets = banana",
        "maxMessagesPerBatch = 0",
    ],
)
def test_rejects_invalid_settings(line):
    with pytest.raises(SettingsError):
        parse_settings(f"{BUNDLED_SETTINGS}\n{line}")


@pytest.mark.parametrize(
    ("arguments", "extra_setting"),
    [
        ("", ""),
        ("run no_such_plan data", ""),
        ("monitor {settings}", ""),
        ("monitor {settings} --output out", ""),
        ("stream alerts {settings} --output out", ""),
        ("monitor {settings} --output out --messages in --once --heartbeat", ""),
        ("monitor {settings}.missing --output out --messages in", ""),
        ("monitor {settings} --output out --messages in", "percentileNums = 2"),
        (
            "monitor {settings} --output out --messages in",
            "aggregateProvinceFlag = true",
        ),
    ],
)
def test_invalid_invocation_prints_usage_before_using_spark(
    arguments, extra_setting, tmp_path, capsys
):
    settings_path = tmp_path / "monitor.properties"
    mock_spark = Mock()
    settings_path.write_text(BUNDLED_SETTINGS + extra_setting)
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.format(settings=settings_path).split(), mock_spark)
    assert (
        exc_info.value.code == 2
        and "usage:" in capsys.readouterr().err
        and not mock_spark.mock_calls
    )


@pytest.fixture
def text_inputs(tmp_path) -> list[str]:
    (tmp_path / "logs" / "web-1").mkdir(parents=True)
    (tmp_path / "logs" / "web-1" / "access.log").write_text(
        f"{log_line(0)}\n{log_line(1, ip='-')}\njunk\n"
    )
    (tmp_path / "ranges.txt").write_text(
        "167772160 167772415 中国 - 东岭\n0 4294967295 Avel - *\n", encoding="utf-8"
    )
    (tmp_path / "settings").write_text(
        BUNDLED_SETTINGS + "aggregateProvinceFlag = true\n"
    )
    option_paths = {"--log-files": "logs", "--ranges": "ranges.txt", "--output": "out"}
    return [
        f"{tmp_path}/settings",
        *[f"{option}={tmp_path}/{path}" for option, path in option_paths.items()],
    ]


def test_runs_plan_by_name(spark, tmp_path, odd_data):
    main(["run", "partition_offsets", odd_data, "--output", f"{tmp_path}/out"], spark)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_runs_streaming_job_by_name(
    job, spark, request, side_by_side, tmp_path_factory
):
    def run_job(job):
        job_dir = tmp_path_factory.mktemp(job)
        (job_dir / "settings").write_text(BUNDLED_SETTINGS)
        deliver(job_dir / "in", [message(0, 0, log_line())])
        main(
            [
                "stream",
                job,
                f"{job_dir}/settings",
                f"--messages={job_dir}/in",
                f"--output={job_dir}",
                "--once",
            ],
            spark,
        )
        return job_dir

    assert any(side_by_side(request.node, run_job).glob("*/[0-9]*/*/*.parquet"))


def test_help_lists_plan_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert (
        "top_ips_hourly: The ten busiest addresses of every hour."
        in capsys.readouterr().out
    )
