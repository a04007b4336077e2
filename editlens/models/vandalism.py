"""A vandalism risk model trained on patrol labels instead of using fixed weights."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from editlens.functions.times import time_literal
from editlens.models import logistic
from editlens.reports.articles import ARTICLE_NAMESPACE
from editlens.reports.vandalism import (
    DELETION_BYTES,
    get_latest_labels,
    build_signal_columns,
)


def train_vandalism_model(
    edits: DataFrame, labels: DataFrame, until: datetime, path: str
) -> None:
    """Train on labelled revisions made before ``until`` and save the model to ``path``."""
    training_edits = edits.filter(col("event_timestamp") < time_literal(until))
    examples = _revisions(training_edits).join(get_latest_labels(labels), "revision_id")
    logistic.train(examples, list(_features()), path)


def score_revisions(
    edits: DataFrame, labels: DataFrame, since: datetime, path: str
) -> DataFrame:
    """Score revisions made at or after ``since``. Labels are included but never affect scores."""
    score = logistic.probability(logistic.load(edits.sparkSession, path))
    return (
        _revisions(edits)
        .filter(col("edited_at") >= time_literal(since))
        .select("revision_id", "edited_at", score.alias("score"))
        .join(get_latest_labels(labels), "revision_id", "left")
        .select("revision_id", "edited_at", "label", "score")
    )


def _features() -> dict[str, Column]:
    """Return the feature columns, using only information available at edit time."""
    sql_exprs = {
        "anonymous": "user_is_anon",
        "minor": "is_minor",
        "in_article": f"namespace = {ARTICLE_NAMESPACE}",
        "new_page": "event_type = 'new'",
        "deletion": f"byte_delta < -{DELETION_BYTES}",
        "bytes_removed": "log1p(greatest(-byte_delta, 0))",
        "bytes_added": "log1p(greatest(byte_delta, 0))",
        "comment_length": "log1p(length(comment))",
        "comment_unknown": "comment IS NULL",
    }
    return {
        name: F.expr(expr) for name, expr in sql_exprs.items()
    } | build_signal_columns()


def _revisions(edits: DataFrame) -> DataFrame:
    """Deduplicate by revision, keeping the earliest timestamp and the maximum of each feature."""
    return (
        edits.filter("revision_id IS NOT NULL AND event_timestamp IS NOT NULL")
        .groupBy("revision_id")
        .agg(
            F.min("event_timestamp").alias("edited_at"),
            *(F.max(column).alias(name) for name, column in _features().items()),
        )
    )
