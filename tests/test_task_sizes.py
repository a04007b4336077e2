"""The amount of data per task must not grow with the input size."""

from editlens.reports import activity
from tests.builders import edit, make_edits_df, values


def test_activity_totals_partition_count_scales_with_input_size(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(activity, "EDITS_PER_TASK", 10, raising=False)
    cores = spark.sparkContext.defaultParallelism
    for num_partitions in (2 * cores, 4 * cores):
        rows = [
            edit(title=f"Page {n}", namespace=n % 3) for n in range(5 * num_partitions)
        ]
        totals = activity.activity_totals(
            make_edits_df(spark, rows), make_edits_df(spark, rows)
        )
        totals.explain()
        assert f", {num_partitions}), REPARTITION_BY_NUM" in capsys.readouterr().out
        grand_total = totals.filter("all_types AND all_dates AND all_namespaces")
        metrics = values(grand_total, "total_edits", "unique_editors", "unique_pages")
        assert metrics == [(10 * num_partitions, 1, 5 * num_partitions)]
