from itertools import product

from editlens.operators.changes import HUMAN, accepted, route_changes
from editlens.operators.dedup import latest_per_event
from editlens.plans.publishing import vandalism_preview
from editlens.reports.vandalism import vandalism_risk
from tests.builders import ABSENT, change, make_changes_df, delivery, values


def test_preview_matches_load_deduplication_when_timestamps_tie(spark):
    combinations = product(["Alpha", " Beta"], [0, 9_000], ["", ABSENT], ["", "why"])
    variants = [
        dict(zip(("title", "newlen", "minor", "comment"), combo))
        for combo in combinations
    ]
    deliveries = [
        delivery(change(rcid=rcid, oldlen=8_000, **variant))
        for rcid, pair in enumerate(product(variants, repeat=2))
        for variant in pair
    ]
    changes_df = make_changes_df(spark, deliveries)
    loaded_df = latest_per_event(accepted(route_changes(changes_df), route=HUMAN))
    preview_rows = values(vandalism_preview(changes_df, limit=None))
    assert preview_rows == values(vandalism_risk(loaded_df, limit=None))
    # A pair is reported if both duplicates are deletions, or its only deletion has the greater title.
    assert len(preview_rows) == 8 * 8 + 2 * 4 * 4
