"""Score IP addresses for abuse with a classifier trained on the behavioural features of labelled addresses."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    try_divide,
    when,
)

from logpulse.functions.clock import to_local_date, truncate_to_minute, seconds_between
from logpulse.functions.requests import (
    is_error,
    is_identified,
    is_server_error,
    route_of,
)
from logpulse.functions.text import null_if_not_finite
from logpulse.operators.abuse import current_verdicts
from logpulse.workspace import materialize

# Every fifth verdict is held out as the test set.
TEST_SPLIT_MODULUS = 5

_SCORE_STEPS = 10_000


def behaviour_features(requests: DataFrame) -> DataFrame:
    """Compute numeric features per `ip`: request rate, request types, error rates, and route and device diversity."""
    flags = {
        "client_errors": is_error() & ~is_server_error(),
        "not_found": col("status") == 404,
        "refused": col("status").isin(401, 403, 429),
        "posts": col("method") == "POST",
        "anonymous": ~is_identified("device_id"),
        "with_query": col("path").contains("?"),
        "instant": null_if_not_finite(col("latency")) < 0.01,
    }
    total = F.sum("count")
    rate_features = (
        requests.groupBy("ip", truncate_to_minute("ts").alias("time"))
        .agg(
            count("*").alias("count"),
            *[count_if(condition).alias(name) for name, condition in flags.items()],
        )
        .groupBy("ip")
        .agg(
            total.alias("requests"),
            F.max("count").alias("peak_per_minute"),
            avg("count").alias("mean_per_minute"),
            count_distinct(to_local_date("time")).alias("days"),
            (seconds_between(F.min("time"), F.max("time")) / total).alias("mean_pause"),
            *[(F.sum(name) / total).alias(f"share_{name}") for name in flags],
        )
    )

    def compute_diversity(name: str, column: Column) -> DataFrame:
        counts = requests.groupBy("ip", column).count().groupBy("ip")
        return counts.agg(
            count("*").alias(f"{name}s"),
            (F.max("count") / total).alias(f"share_top_{name}"),
        )

    return rate_features.join(compute_diversity("route", route_of("path")), "ip").join(
        compute_diversity("device", col("device_id")), "ip"
    )


def score_addresses(
    requests: DataFrame, verdicts: DataFrame, seed: int = 1
) -> DataFrame:
    """Fit a random forest on the 'train' split and return (ip, label, role, score) for every IP address."""
    features = behaviour_features(requests)
    split = (
        when(col("abusive").isNull(), "unlabelled")
        .when(col("verdict_id") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    feature_array = array(
        *[col(name).cast("double") for name in features.columns if name != "ip"]
    )
    dataset = materialize(
        features.join(current_verdicts(verdicts), "ip", "left").select(
            "ip",
            col("abusive").alias("label"),
            split.alias("role"),
            feature_array.alias("features"),
        )
    ).withColumns(
        {
            "features": array_to_vector(col("features")),
            "target": col("label").cast("double"),
        }
    )

    train_df = dataset.filter(col("role") == "train")
    positive_rate = train_df.agg(avg("target")).first()[0] or 0.0
    if positive_rate in (0.0, 1.0):
        # Training requires examples of both classes, so fall back to a constant score.
        return dataset.select("ip", "label", "role", lit(positive_rate).alias("score"))
    model = RandomForestClassifier(
        labelCol="target", numTrees=40, maxDepth=6, seed=seed
    ).fit(train_df)
    score = vector_to_array(col("probability"))[1]
    return model.transform(dataset).select("ip", "label", "role", score.alias("score"))


def evaluate_scores(predictions: DataFrame) -> DataFrame:
    """Return (role, abusive, harmless, auc) for the train and test splits.

    `auc` is the probability that an abusive address scores higher than a harmless one, with scores truncated to four
    decimals and ties counted as half. It is null unless both classes are present.
    """
    cumulative_negatives = F.sum("harmless").over(
        Window.partitionBy("role").orderBy("step")
    )
    return (
        predictions.filter(col("label").isNotNull())
        .groupBy("role", floor(col("score") * _SCORE_STEPS).alias("step"))
        .agg(
            count_if("label").alias("abusive"),
            count_if(~col("label")).alias("harmless"),
        )
        .withColumn(
            "wins", col("abusive") * (cumulative_negatives - col("harmless") / 2)
        )
        .groupBy("role")
        .agg(
            F.sum("abusive").alias("abusive"),
            F.sum("harmless").alias("harmless"),
            try_divide(
                F.sum("wins"), F.sum("abusive").cast("double") * F.sum("harmless")
            ).alias("auc"),
        )
    )
