"""Accuracy tests for abuse scoring, client segmentation and traffic forecasting on the sample data."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from logpulse.learning.abuse_scores import score_addresses, evaluate_scores
from logpulse.learning.forecast import backtest_last_week, forecast_error
from logpulse.learning.segments import FEATURES, behaviour_segments
from logpulse.plans import abuse, inputs, traffic
from tests.comparison import assert_same_rows, sorted_rows, sql_rows
from tests.samples import at, create_df


def test_abuse_classifier_meets_auc_threshold_on_test_set(spark, data_root):
    scored_df = abuse.abusive_ip_classifier(spark, str(data_root / "sf0.1"))
    test_pdf = scored_df.where("role = 'test'").toPandas()
    abusive_scores, benign_scores = (
        test_pdf.score[test_pdf.label == label].to_numpy() for label in (True, False)
    )
    auc = np.mean(np.sign(abusive_scores[:, None] - benign_scores) / 2 + 0.5)
    assert auc >= 0.8
    [metrics] = sorted_rows(evaluate_scores(scored_df).where("role = 'test'"))
    assert metrics == (
        "test",
        len(abusive_scores),
        len(benign_scores),
        pytest.approx(auc, abs=0.002),
    )


def test_assigns_label_split_and_score_to_every_edge_case_ip(spark, odd_data):
    scored_df = abuse.abusive_ip_classifier(spark, odd_data)
    labels_sql = """SELECT DISTINCT ip, abusive,
                       CASE WHEN abusive IS NULL THEN 'unlabelled' WHEN verdict_id % 5 = 0 THEN 'test' ELSE 'train' END
                FROM history
                LEFT JOIN (FROM ip_verdicts QUALIFY verdict_id = max(verdict_id) OVER (PARTITION BY ip)) USING (ip)"""
    assert_same_rows(
        scored_df.where("score BETWEEN 0 AND 1").drop("score"),
        sql_rows(odd_data, "history", labels_sql),
    )


def test_held_out_labels_do_not_leak_into_training(spark, odd_data):
    verdicts_df = create_df(
        spark, "ip_verdicts", [(1, "-", False, at(0)), (5, "10.9.0.1", True, at(0))]
    )
    assert sorted_rows(
        score_addresses(inputs.history(spark, odd_data), verdicts_df)
        .select("score")
        .distinct()
    ) == [(0.0,)]


def test_segments_explain_most_of_the_variance(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    segments_df = abuse.client_behaviour_segments(spark, data_dir)
    features_sql = """SELECT ip, ln(count(*)), ln(count(DISTINCT device_id)), count(*) FILTER (status >= 400) / count(*),
                         count(*) FILTER (method = 'POST') / count(*) FROM history GROUP BY ip"""
    assert_same_rows(
        segments_df.drop("segment"), sql_rows(data_dir, "history", features_sql)
    )
    clients_pdf = segments_df.toPandas()
    features = clients_pdf[list(FEATURES)]
    z_scores = (features - features.mean()) / features.std(ddof=0)
    residuals = z_scores - z_scores.groupby(clients_pdf.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.4 * (z_scores**2).to_numpy().sum()
    assert (
        clients_pdf.segment.between(0, 7).all()
        and (clients_pdf.groupby(list(FEATURES)).segment.nunique() == 1).all()
    )


@pytest.mark.parametrize("statuses", [[200], [200, 200, 200], [200, 200, 404]])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, statuses):
    rows = [
        (i, at(0), f"ip{i}", "GET", "/", status, "d", 0.1)
        for i, status in enumerate(statuses)
    ]
    segments_df = behaviour_segments(create_df(spark, "request_history", rows)).select(
        "segment"
    )
    assert (segments_df.count(), segments_df.distinct().count()) == (
        len(statuses),
        len(set(statuses)),
    )


def test_forecast_beats_mean_baseline_without_data_leakage(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    backtest_df = traffic.hourly_traffic_forecast(spark, data_dir)
    hours, actual, forecast = map(np.array, zip(*sorted_rows(backtest_df)))
    counts = dict(
        sql_rows(
            data_dir,
            "history",
            "SELECT date_trunc('hour', ts), count(*) FROM history GROUP BY 1",
        )
    )
    assert len(hours) == 168 and actual.tolist() == [
        counts.get(hour, 0) for hour in hours
    ]
    hourly_mean_sql = f"SELECT count(*) / count(DISTINCT day) / 24 FROM history WHERE ts < '{hours[0]}'"
    [(hourly_mean,)] = sql_rows(data_dir, "history", hourly_mean_sql)
    metrics = forecast_error(backtest_df).first()
    assert metrics.mean_absolute_error == pytest.approx(
        np.abs(actual - forecast).mean()
    )
    assert (
        metrics.mean_absolute_error <= 0.7 * np.abs(actual - hourly_mean).mean()
        and metrics.correlation > 0
    )

    history_df = inputs.history(spark, data_dir)
    doubled_holdout_df = history_df.union(
        history_df.where(col("ts") >= lit(f"{hours[0]}Z").cast("timestamp"))
    )
    assert_same_rows(
        backtest_last_week(doubled_holdout_df).drop("actual"),
        backtest_df.drop("actual"),
    )
