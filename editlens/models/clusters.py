"""K-means segmentation of registered editors by editing behaviour, not just edit count."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from editlens.frames import aliased_columns
from editlens.reports.editors import registered_edits
from editlens.runtime import checkpoint_with_metrics
from editlens.sources.tables import Table, save_result

# Clustering features. Counts and sizes are log-transformed because they are heavy-tailed.
FEATURES = {
    "minor_share": "minor_share",
    "log_edits": "ln(total_edits)",
    "log_articles": "ln(unique_articles)",
    "log_size": "log1p(avg_abs_delta)",
}


def editor_profiles(edits: DataFrame) -> DataFrame:
    """Return one row per registered editor with the aggregates used by ``FEATURES``."""
    return (
        registered_edits(edits)
        .groupBy("user")
        .agg(
            *aliased_columns(
                total_edits="count(*)",
                unique_articles="count(DISTINCT title)",
                minor_share="count_if(is_minor) / count(*)",
                avg_abs_delta="coalesce(sum(abs(byte_delta)), 0) / count(*)",
            )
        )
    )


def train_clusters(
    profiles: DataFrame, path: str, n_clusters: int = 4, seed: int = 1
) -> None:
    """Run k-means on standardised ``editor_profiles`` and save the model to ``path``.

    The model has one row per feature: its ``mean``, ``scale`` and coordinates in all ``centres``.
    Editors with identical feature vectors are fitted as one weighted point.
    """
    moments = profiles.selectExpr(
        *(f"array(avg({expr}), stddev_pop({expr}))" for expr in FEATURES.values())
    ).first()
    means = [mean or 0.0 for mean, _ in moments]
    scales = [1 / stddev if stddev and stddev > 1e-12 else 0.0 for _, stddev in moments]
    point = f"array({', '.join(_standardise_features(means, scales))})"
    points, metrics = checkpoint_with_metrics(
        profiles.groupBy(*aliased_columns(point=point)).count(), points="count(*)"
    )
    if (k := min(n_clusters, metrics["points"])) > 1:
        kmeans = KMeans(k=k, weightCol="count", seed=seed, tol=0.01, maxIter=30)
        vectors = points.withColumn("features", array_to_vector("point"))
        centres = kmeans.fit(vectors).clusterCenters()
    else:
        centres = [[0.0] * len(FEATURES)]
    model = pa.table(
        {
            "axis": list(FEATURES),
            "mean": means,
            "scale": scales,
            "centres": list(zip(*centres)),
        }
    )
    save_result(profiles.sparkSession.createDataFrame(model).coalesce(1), path)


def assign_clusters(profiles: DataFrame, path: str) -> DataFrame:
    """Add ``cluster``, the zero-based index of the nearest saved centre, to ``editor_profiles``."""
    model = {
        row.axis: row
        for row in Table.open(profiles.sparkSession, path).read().collect()
    }
    feature_rows = [model[name] for name in FEATURES]
    point = _standardise_features(
        [row.mean for row in feature_rows], [row.scale for row in feature_rows]
    )
    distances = [
        " + ".join(
            f"pow({expr} - {coordinate!r}D, 2)"
            for expr, coordinate in zip(point, centre)
        )
        for centre in zip(*(row.centres for row in feature_rows))
    ]
    candidates = ", ".join(
        f"struct({distance} AS distance, {cluster_id}L AS cluster)"
        for cluster_id, distance in enumerate(distances)
    )
    return profiles.selectExpr(
        "*", f"array_min(array({candidates})).cluster AS cluster"
    )


def _standardise_features(means: Sequence[float], scales: Sequence[float]) -> list[str]:
    return [
        f"({expr} - {mean!r}D) * {scale!r}D"
        for expr, mean, scale in zip(FEATURES.values(), means, scales)
    ]
