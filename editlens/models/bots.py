"""Behavioural bot detection, used to cross-check the rule based on bot flag and username."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from editlens.frames import BOT_TYPE, union_by_editor_type, aliased_columns
from editlens.functions.text import is_blank
from editlens.functions.times import hour_of, time_literal
from editlens.models import logistic

# Default minimum number of edits for an account to be scored. Training uses every account.
MIN_EDITS = 5

# Features avoid raw counts so that periods of different lengths are comparable.
BEHAVIOUR_FEATURES = {
    "pace": "ln(count(*) / count(DISTINCT active_hour))",
    "page_variety": "count(DISTINCT title) / count(*)",
    "minor_share": "count_if(is_minor) / count(*)",
    "removal_share": "count_if(byte_delta < 0) / count(*)",
    "typical_size": "avg(log1p(abs(byte_delta)))",
    "size_spread": "stddev_pop(log1p(abs(byte_delta)))",
    "blank_comment_share": "count_if(blank_comment) / count(*)",
    "numbered_comment_share": "count_if(comment RLIKE '[0-9]') / count(*)",
    "comment_length": "avg(log1p(length(comment)))",
    "comment_spread": "stddev_pop(log1p(length(comment)))",
}


def train_bot_model(
    edits: DataFrame, bot_edits: DataFrame, until: datetime, path: str
) -> None:
    """Train on all accounts in both tables before ``until`` and save the model to ``path``."""
    accounts = _account_features(
        edits, bot_edits, col("event_timestamp") < time_literal(until)
    )
    logistic.train(
        accounts.withColumnRenamed("routed_as_bot", "label"),
        list(BEHAVIOUR_FEATURES),
        path,
    )


def score_accounts(
    edits: DataFrame,
    bot_edits: DataFrame,
    since: datetime,
    path: str,
    min_edits: int = MIN_EDITS,
) -> DataFrame:
    """Predict each account's bot probability, using only its edits at or after ``since``.

    A high score in the human table, or a low one in the bot table, suggests a misrouted account.
    """
    accounts = _account_features(
        edits, bot_edits, col("event_timestamp") >= time_literal(since)
    )
    score = logistic.probability(logistic.load(edits.sparkSession, path))
    active_accounts = accounts.filter(col("total_edits") >= min_edits)
    return active_accounts.select(
        "user", "routed_as_bot", "total_edits", score.alias("score")
    )


def _account_features(
    edits: DataFrame, bot_edits: DataFrame, time_filter: Column
) -> DataFrame:
    return (
        union_by_editor_type(edits, bot_edits)
        .filter(time_filter & col("user").isNotNull())
        .withColumns(
            {
                "active_hour": hour_of("event_timestamp"),
                "blank_comment": is_blank("comment"),
            }
        )
        .groupBy("user", *aliased_columns(routed_as_bot=f"editor_type = '{BOT_TYPE}'"))
        .agg(*aliased_columns(total_edits="count(*)", **BEHAVIOUR_FEATURES))
    )
