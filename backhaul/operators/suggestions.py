"""Predict return causes and ticket types from examples labelled by staff.

Both use naive Bayes implemented with aggregations and joins. The model is a DataFrame, so it stays
distributed, and leave-one-out scoring subtracts counts instead of retraining.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    col,
    concat,
    concat_ws,
    count,
    exp,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from backhaul import codes
from backhaul.functions.times import timestamp_literal
from backhaul.operators.relational import lookup_join

FeatureExtractor = Callable[[Column], Column]

# Bias feature added to every text. Its counts equal the class sizes.
_ANY_TEXT = ""

# Floor on the prior when computing lift. Without it, every feature of a lone outlier would strongly predict its class.
_MIN_CLASS_SHARE = 0.2


def letter_trigrams(text: Column) -> Column:
    """Extract overlapping character trigrams, which are mostly unaffected by a typo."""
    return regexp_extract_all(
        concat(lit(" "), text, lit(" ")), lit("(?s)(?=(.{3}))."), 1
    )


def words(text: Column) -> Column:
    """Extract alphabetic tokens, since order numbers carry no signal about the ticket type."""
    return regexp_extract_all(text, lit(r"\p{L}+"), 0)


def classify(
    texts: DataFrame, examples: DataFrame, extract_features: FeatureExtractor
) -> DataFrame:
    """Train on (text, label) examples and return a `prediction` and `confidence` for the given distinct texts.

    A text with a non-null `own_label` is a training example and is scored leave-one-out. Feature counts
    are smoothed in proportion to class size, so features unseen in a class need no rows.
    """

    def explode_features(df: DataFrame) -> DataFrame:
        features = array_distinct(
            array_append(extract_features(col("text")), _ANY_TEXT)
        )
        return df.withColumn("features", features).select(
            *df.columns,
            size("features").alias("feature_count"),
            explode_outer("features").alias("feature"),
        )

    class_sizes = examples.groupBy("label").agg(count("*").alias("class_size"))
    feature_counts = (
        explode_features(examples)
        .groupBy("feature", "label")
        .agg(count("*").alias("seen"))
    )
    model = lookup_join(feature_counts, class_sizes, ["label"]).withColumn(
        "total", examples.agg(count("*")).scalar()
    )

    is_example = isnotnull("own_label").cast("int")
    is_own_label = expr("own_label <=> label").cast("int")
    prior = try_divide(col("class_size") - is_own_label, col("total") - is_example)
    lift = (col("seen") - is_own_label) / greatest(prior, lit(_MIN_CLASS_SHARE))
    log_score = when(col("feature") == _ANY_TEXT, log(prior)).otherwise(log1p(lift))
    # Sum in fixed point so that scores are deterministic regardless of aggregation order.
    scores = (
        lookup_join(explode_features(texts), model, ["feature"], "inner")
        .filter(col("class_size") > is_own_label)
        .groupBy("text", "feature_count", "label")
        .agg((F.sum((log_score * 1e9).cast("bigint")) / 1e9).alias("score"))
    )
    # Overlapping features are correlated, so scale the scores down before the softmax.
    score_gap = F.max("score").over(Window.partitionBy("text")) - col("score")
    weighted = scores.withColumn(
        "weight", (exp(-score_gap / sqrt("feature_count")) * 1e9).cast("bigint")
    )
    return weighted.groupBy("text").agg(
        F.min(struct(-col("score"), "label"))["label"].alias("prediction"),
        (F.max("weight") / F.sum("weight")).alias("confidence"),
    )


def suggest_causes(mapping: DataFrame) -> DataFrame:
    """Return a suggested_category for each reason token. Reviewed tokens are scored leave-one-out."""
    is_labelled = col("reviewed") & (col("cause_category") != codes.UNKNOWN_CAUSE)
    tokens = mapping.select(
        col("reason_normalized").alias("text"),
        when(is_labelled, col("cause_category")).alias("own_label"),
    )
    examples = tokens.filter("own_label IS NOT NULL").withColumnRenamed(
        "own_label", "label"
    )
    return tokens.join(
        classify(tokens, examples, letter_trigrams), "text", "left"
    ).selectExpr(
        "text AS reason_normalized",
        "own_label AS label",
        "prediction AS suggested_category",
        "confidence",
    )


def predict_ticket_types(tickets: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Train on labelled tickets created before `train_cutoff` and predict the type of all other current tickets."""
    is_training = (
        isnotnull("ticket_type") & (col("created_at") < timestamp_literal(train_cutoff))
    ).eqNullSafe(True)
    tickets = tickets.withColumn("text", concat_ws(" ", words(lower("subject"))))
    examples = tickets.filter(is_training).selectExpr("text", "ticket_type AS label")
    tickets_to_score = tickets.filter(~is_training)
    subjects = tickets_to_score.selectExpr(
        "text", "CAST(NULL AS string) AS own_label"
    ).distinct()
    return lookup_join(
        tickets_to_score, classify(subjects, examples, words), ["text"]
    ).selectExpr(
        "ticket_id",
        "ticket_type AS actual_type",
        "prediction AS predicted_type",
        "confidence",
    )


def accuracy(
    predictions: DataFrame, label_column: str, prediction_column: str
) -> dict[str, float | None]:
    """Return the number of labelled rows (`held_out`) and the prediction `accuracy` on them."""
    is_correct = col(label_column).eqNullSafe(col(prediction_column)).cast("int")
    labelled = predictions.filter(isnotnull(label_column))
    return (
        labelled.agg(count("*").alias("held_out"), avg(is_correct).alias("accuracy"))
        .first()
        .asDict()
    )
