"""Test that k-means iterations avoid joining the likes of videos with common tags."""

import random

from tests.support import row_multiset, event, create_df
from vidlake.models import segments
from vidlake.operators.joins import skew_join
from vidlake.schemas import ACTIVITY_LOG


def test_common_tags_skip_per_iteration_likes_join_without_changing_segments(
    spark, monkeypatch
):
    rng = random.Random(6)
    activity_log = []
    join_row_counts = []
    for i in range(160):
        activity_log.append(
            event(
                -1, i, "created", 0, [f"{i % 8} {n}" for n in rng.sample(range(5), 3)]
            )
        )
        activity_log += [
            event(i, video_id, "like")
            for video_id in rng.sample(range(i % 8, 160, 8), 6)
        ]
    activity_log = create_df(spark, activity_log, ACTIVITY_LOG)

    def skew_join_spy(facts_df, lookup_df, *args):
        if (
            set(facts_df.columns) == {"user_id", "video_id"}
            and "centre_0" in lookup_df.columns
        ):
            join_row_counts.append(facts_df.count())
        return skew_join(facts_df, lookup_df, *args)

    monkeypatch.setattr(segments, "skew_join", skew_join_spy)
    baseline_segments = row_multiset(segments.cluster_users_by_tags(activity_log))
    assert len(baseline_segments) == 160 and not any(join_row_counts)
    monkeypatch.setattr(segments, "COMMON_TAGS", 15)
    assert row_multiset(
        segments.cluster_users_by_tags(activity_log)
    ) == baseline_segments and any(join_row_counts)
