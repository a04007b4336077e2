"""Test model accuracy on held-out data, data leakage, and fallbacks when training data is missing."""

from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, reverse

from editlens import schemas
from editlens.functions.times import time_literal
from editlens.models import bots, clusters, forecast, queries, vandalism
from editlens.models.queries import CUTOFF
from editlens.reports.duckdb_sql import ALL_EDITS
from editlens.sources.datasets import read_edit_tables, read_edits, read_table
from tests.awkward import START
from tests.builders import at, edit, make_edits_df, make_df, sorted_values, values
from tests.comparison import assert_matches_sql


def compute_roc_auc(scored_df, label_col):
    labeled_pdf = scored_df.dropna(subset=[label_col]).toPandas()
    is_positive = labeled_pdf[label_col].to_numpy(dtype=bool)
    ranks = labeled_pdf["score"].rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_vandalism_model_ranks_held_out_edits_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored_df = queries.vandalism_model(spark, sample_dir)
    assert compute_roc_auc(scored_df, "label") >= 0.8

    edits_df = read_edits(spark, sample_dir)
    labels_df = read_table(spark, sample_dir, "patrol_labels")
    train_labels_df = labels_df.join(scored_df, "revision_id", "anti")
    vandalism.train_vandalism_model(edits_df, train_labels_df, CUTOFF, str(tmp_path))
    rescored_df = vandalism.score_revisions(
        edits_df, train_labels_df, CUTOFF, str(tmp_path)
    )
    scores = dict(values(scored_df, "revision_id", "score"))
    assert dict(values(rescored_df, "revision_id", "score")) == pytest.approx(
        scores, abs=1e-9
    )


def add_duplicates_and_nulls(rows, rng):
    """Return the rows with random values set to null and a 10% sample duplicated."""
    fields = ["user_is_anon", "byte_delta", "is_minor", "comment", "namespace"]
    rows_with_nulls = [
        row | {name: None for name in fields if rng.random() < 0.03} for row in rows
    ]
    return rows_with_nulls + rng.sample(rows_with_nulls, len(rows) // 10)


def test_vandalism_model_learns_pattern_missed_by_fixed_weights(spark, tmp_path):
    rng, edits, labels = Random(3), [], []
    for revision_id in range(300):
        is_spam = rng.random() < 0.3
        byte_delta = rng.randint(2000, 9000) if is_spam else rng.randint(-900, 90)
        timestamp = at(hours=revision_id)
        edits.append(
            edit(
                revision_id=revision_id,
                event_timestamp=timestamp,
                byte_delta=byte_delta,
            )
        )
        labels.append(
            {"revision_id": revision_id, "reviewed_at": at(), "is_vandalism": is_spam}
        )
    inputs = (
        make_edits_df(spark, add_duplicates_and_nulls(edits, rng)),
        make_df(spark, labels, schemas.PATROL_LABEL),
    )
    vandalism.train_vandalism_model(*inputs, at(hours=200), str(tmp_path))
    scored_df = vandalism.score_revisions(*inputs, at(hours=200), str(tmp_path))
    assert scored_df.where("score BETWEEN 0 AND 1").count() == 100
    assert compute_roc_auc(scored_df, "label") >= 0.9


def test_vandalism_model_falls_back_to_base_rate_for_single_class_labels(
    spark, tmp_path
):
    null_fields = dict.fromkeys(
        ["user", "user_is_anon", "byte_delta", "is_minor", "comment"]
    )
    edits = [
        edit(revision_id=1),
        edit(revision_id=1, event_timestamp=at(days=2)),
        edit(revision_id=2, event_timestamp=at(days=1), **null_fields),
        edit(revision_id=3, event_timestamp=at(days=2)),
        edit(revision_id=None, event_timestamp=at(days=2)),
    ]
    reviews = [(1, 0, False), (2, 1, False), (2, 1, True), (2, 2, None)]
    reviews += [(3, 1, True), (3, 2, False)]
    labels = [
        {
            "revision_id": revision_id,
            "reviewed_at": at(days=day),
            "is_vandalism": is_vandalism,
        }
        for revision_id, day, is_vandalism in reviews
    ]
    inputs = make_edits_df(spark, edits), make_df(spark, labels, schemas.PATROL_LABEL)
    vandalism.train_vandalism_model(*inputs, at(days=1), str(tmp_path))
    assert sorted_values(
        vandalism.score_revisions(*inputs, at(days=1), str(tmp_path))
    ) == [
        (2, at(days=1), True, pytest.approx(1 / 3)),
        (3, at(days=2), False, pytest.approx(1 / 3)),
    ]


def test_bot_model_scores_are_independent_of_username_and_source_table(
    spark, sample_dir, tmp_path
):
    edits_df, bot_edits_df = read_edit_tables(spark, sample_dir)
    bots.train_bot_model(edits_df, bot_edits_df, CUTOFF, str(tmp_path))
    scored_df = bots.score_accounts(edits_df, bot_edits_df, CUTOFF, str(tmp_path))
    assert compute_roc_auc(scored_df, "routed_as_bot") >= 0.85

    swapped_dfs = [
        df.withColumn("user", reverse("user")) for df in (bot_edits_df, edits_df)
    ]
    rescored_df = bots.score_accounts(*swapped_dfs, CUTOFF, str(tmp_path))
    assert sorted_values(rescored_df, "score") == pytest.approx(
        sorted_values(scored_df, "score")
    )


def test_bot_model_detects_misrouted_accounts(spark, tmp_path):
    rng = Random(4)

    def make_bot_edits(user, day):
        timestamps = [at(days=day, seconds=second) for second in range(12)]
        common_fields = {"user": user, "is_minor": True, "comment": "task 7"}
        return [
            edit(title=str(ts), event_timestamp=ts, **common_fields)
            for ts in timestamps
        ]

    def make_human_edits(user, day):
        deltas = {at(days=day, hours=hour): rng.randint(-900, 900) for hour in range(8)}
        return [
            edit(user=user, event_timestamp=ts, byte_delta=deltas[ts]) for ts in deltas
        ]

    human_rows = [
        row for i in range(15) for row in make_human_edits(f"h{i}", 0)
    ] + make_bot_edits("Sly", 1)
    bot_rows = [
        row for i in range(15) for row in make_bot_edits(f"r{i}", 0)
    ] + make_human_edits("Abbott", 1)
    tables = [
        make_edits_df(spark, add_duplicates_and_nulls(rows, rng))
        for rows in (human_rows, bot_rows)
    ]
    bots.train_bot_model(*tables, at(days=1), str(tmp_path))
    scores = dict(
        values(bots.score_accounts(*tables, at(days=1), str(tmp_path)), "user", "score")
    )
    assert scores["Abbott"] < 0.2 and scores["Sly"] > 0.8


def test_four_distinct_editor_profiles_get_separate_clusters(spark, tmp_path):
    # Each profile is (edit count, page count, minor flag, byte delta).
    profiles = {
        "a": (1, 1, False, None),
        "b": (1, 1, True, 9000),
        "c": (30, 1, True, 5),
    }
    profiles["d"] = (30, 30, False, 9000)
    rows = [
        edit(
            user=f"{profile}{user_index}",
            title=str(i % page_count),
            is_minor=is_minor,
            byte_delta=delta,
        )
        for profile, (edit_count, page_count, is_minor, delta) in profiles.items()
        for user_index in range(6)
        for i in range(edit_count + user_index % 2)
    ]
    profiles_df = clusters.editor_profiles(make_edits_df(spark, rows))
    clusters.train_clusters(profiles_df, str(tmp_path))
    assignments = values(
        clusters.assign_clusters(profiles_df, str(tmp_path)), "user", "cluster"
    )
    profile_clusters = {(user[0], cluster) for user, cluster in assignments}
    assert sorted(cluster for _, cluster in profile_clusters) == [0, 1, 2, 3]


def test_clusters_have_lower_inertia_than_edit_count_quartiles(spark, sample_dir):
    result_df = queries.editor_clusters(spark, sample_dir)
    pdf = result_df.orderBy(desc("total_edits"), "user").toPandas()
    log_features = np.log([pdf.total_edits, pdf.unique_articles, 1 + pdf.avg_abs_delta])
    features = np.column_stack([pdf.minor_share, *log_features])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    cluster_features = [features[pdf.cluster == cluster_id] for cluster_id in range(4)]

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    assert set(pdf.cluster) == {0, 1, 2, 3}
    assert compute_inertia(cluster_features) < compute_inertia(
        np.array_split(features, 4)
    )
    distances = [
        ((features - group.mean(axis=0)) ** 2).sum(axis=1) for group in cluster_features
    ]
    assert (np.argmin(distances, axis=0) == pdf.cluster).mean() >= 0.97


@pytest.mark.parametrize(
    ("deltas", "expected"), [([5], 1), ([5, 5, 5], 1), ([5, 5, 900], 2)]
)
def test_clustering_handles_fewer_distinct_profiles_than_clusters(
    spark, tmp_path, deltas, expected
):
    rows = [edit(user=f"u{i}", byte_delta=delta) for i, delta in enumerate(deltas)]
    profiles_df = clusters.editor_profiles(make_edits_df(spark, rows))
    clusters.train_clusters(profiles_df, str(tmp_path))
    assert (
        len(
            set(values(clusters.assign_clusters(profiles_df, str(tmp_path)), "cluster"))
        )
        == expected
    )


def test_forecast_beats_mean_baseline_without_data_leakage(spark, sample_dir):
    result_df = queries.volume_forecast(spark, sample_dir)
    history_df = read_edits(spark, sample_dir).where(
        col("event_timestamp") < time_literal(CUTOFF)
    )
    baseline = np.mean(values(forecast.hourly_volume(history_df), "edits_in_hour"))
    actual, predicted = np.array(values(result_df, "actual_edits", "forecast_edits")).T
    assert len(actual) == 168
    assert np.abs(actual - predicted).mean() <= 0.9 * np.abs(actual - baseline).mean()

    columns = ("hour_bucket", "forecast_edits")
    history_only_forecast_df = forecast.volume_forecast(history_df, CUTOFF)
    assert sorted_values(history_only_forecast_df, *columns) == sorted_values(
        result_df, *columns
    )


def test_forecast_is_robust_to_spikes_outages_and_outlier_timestamps(spark):
    counts = dict.fromkeys(range(14 * 24), 2) | {
        30: 500,
        31: 0,
        32: 0,
        -900: 1,
        -90_000: 1,
    }
    rows = [
        edit(event_timestamp=at(hours=hour))
        for hour in counts
        for _ in range(counts[hour])
    ]
    result_df = forecast.volume_forecast(make_edits_df(spark, rows), at(days=14))
    assert set(values(result_df, "actual_edits", "forecast_edits")) == {(0, 2.0)}


def test_older_weeks_affect_forecast(spark):
    def compute_forecast_total(first_day):
        hours = range(first_day * 24, 14 * 24)
        rows = [
            edit(event_timestamp=at(hours=h))
            for h in hours
            for _ in range(5 if h < 0 else 1)
        ]
        result_df = forecast.volume_forecast(make_edits_df(spark, rows), at(days=14))
        return sum(values(result_df, "forecast_edits"))

    assert compute_forecast_total(0) == 168
    assert compute_forecast_total(-28) > 2 * 168


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_models_return_defaults_without_training_data(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert set(values(queries.vandalism_model(spark, data_dir), "score")) <= {0.5}
    assert set(values(queries.bot_behaviour_model(spark, data_dir), "score")) <= {0.5}
    assert set(values(queries.editor_clusters(spark, data_dir), "cluster")) <= {
        0,
        1,
        2,
        3,
    }
    assert (
        values(queries.volume_forecast(spark, data_dir), "forecast_edits")
        == [0.0] * 168
    )


SPLIT_TIME = START + timedelta(days=1)

# Reference queries for the non-prediction columns of each model's output.
REFERENCE_SQL = {
    "vandalism_model": f"""
        SELECT revision_id, min(event_timestamp) AS edited_at,
               (SELECT is_vandalism FROM patrol_labels AS verdict
                WHERE verdict.revision_id = wiki_edits.revision_id AND is_vandalism IS NOT NULL
                ORDER BY reviewed_at DESC, is_vandalism DESC LIMIT 1) AS label
        FROM wiki_edits WHERE revision_id IS NOT NULL GROUP BY 1 HAVING edited_at >= '{SPLIT_TIME}'""",
    "bot_behaviour_model": f"""
        SELECT "user", editor_type = 'Bot' AS routed_as_bot, count(*) AS total_edits
        FROM {ALL_EDITS} WHERE "user" IS NOT NULL AND event_timestamp >= '{SPLIT_TIME}'
        GROUP BY ALL HAVING total_edits >= 5""",
    "volume_forecast": f"""
        SELECT hour_bucket, count(title) AS actual_edits
        FROM (SELECT TIMESTAMP '{SPLIT_TIME}' + to_hours(unnest(range(168))) AS hour_bucket)
        LEFT JOIN wiki_edits ON date_trunc('hour', event_timestamp) = hour_bucket GROUP BY 1""",
    "editor_clusters": """
        SELECT "user", count(*) AS total_edits, count(DISTINCT title) AS unique_articles,
               avg((is_minor IS TRUE)::INT) AS minor_share,
               avg(abs(coalesce(byte_delta, 0))) AS avg_abs_delta
        FROM wiki_edits WHERE "user" IS NOT NULL AND NOT user_is_anon GROUP BY 1""",
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_non_prediction_columns_match_reference_sql(spark, awkward_dir, name):
    cutoff_kwargs = {} if name == "editor_clusters" else {"cutoff": SPLIT_TIME}
    result_df = getattr(queries, name)(spark, awkward_dir, **cutoff_kwargs)
    assert_matches_sql(
        result_df.drop("score", "cluster", "forecast_edits"),
        REFERENCE_SQL[name],
        awkward_dir,
    )
