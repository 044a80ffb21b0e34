"""Property checks for queries without an exact expected output: error bounds and held-out accuracy.

Each check recomputes the ground truth by brute force. Accuracy is asserted only when
``has_signal`` is true, because random tables contain no learnable patterns.
"""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations

import numpy as np
import pytest

from tests.support import sql_records


def check_approx_video_audience(rows, data_dir, has_signal):
    reactions = [
        e
        for e in sql_records(data_dir, "arrivals")
        if e["event"] in ("like", "commented")
    ]
    audiences = _group_values(
        [e for e in reactions if None not in (e["user_id"], e["video_id"])],
        "video_id",
        "user_id",
    )
    assert sorted(row.video_id for row in rows) == sorted(audiences)
    for row in rows:
        assert row.audience == pytest.approx(
            len(audiences[row.video_id]), rel=0.05, abs=1
        )


def check_approx_rolling_active_users(rows, data_dir, has_signal):
    events = [
        {**e, "date": e["event_time"].date()}
        for e in sql_records(data_dir, "clean_events")
    ]
    users_by_date = _group_values(events, "date", "user_id")
    assert sorted(row.event_date for row in rows) == sorted(users_by_date)
    for row in rows:
        for days in (1, 7, 28):
            users = set().union(
                *[
                    users_by_date.get(row.event_date - timedelta(offset), ())
                    for offset in range(days)
                ]
            )
            assert row[f"users_{days}d"] == pytest.approx(len(users), rel=0.05, abs=2)


def check_approx_like_delay_quantiles(rows, data_dir, has_signal):
    events = sql_records(data_dir, "clean_events")
    creations = [e for e in events if e["event"] == "created"]
    creation_times = _group_values(creations, "video_id", "timestamp")
    tags = _group_values(
        [{**e, "tag": tag} for e in creations for tag in e["tags"] or () if tag],
        "video_id",
        "tag",
    )
    delays = defaultdict(list)
    for like in (e for e in events if e["event"] == "like"):
        for tag in tags.get(like["video_id"], ()):
            if (
                delay := like["timestamp"] - min(creation_times[like["video_id"]])
            ) >= 0:
                delays[tag].append(delay)
    assert sorted((row.tag, row.n_likes) for row in rows) == sorted(
        (tag, len(values)) for tag, values in delays.items()
    )
    for row in rows:
        sorted_delays = sorted(delays[row.tag])
        assert row.p50 <= row.p90 <= row.p99
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert value in sorted_delays
            assert (
                bisect_left(sorted_delays, value) / len(sorted_delays)
                <= quantile + 0.005
            )
            assert (
                bisect_right(sorted_delays, value) / len(sorted_delays)
                >= quantile - 0.005
            )


def check_approx_heavy_hitters(rows, data_dir, has_signal):
    events = sql_records(data_dir, "arrivals")
    occurrences = {
        "user": [e["user_id"] for e in events],
        "video": [e["video_id"] for e in events],
        "tag": [tag for e in events for tag in e["tags"] or ()],
    }
    for kind, items in occurrences.items():
        counts = Counter(str(item) for item in items if item is not None)
        total = counts.total()
        estimates = {row.item: row.n_estimate for row in rows if row.kind == kind}
        assert {item for item, count in counts.items() if count >= total / 200} <= set(
            estimates
        )
        for item, estimate in estimates.items():
            assert counts[item] >= total / 400
            assert abs(estimate - counts[item]) <= total / 1000


def check_creator_influence(rows, data_dir, has_signal):
    creators = {
        row["video_id"]: row["creator_id"]
        for row in sql_records(data_dir, "video_creators")
    }
    likes = [
        (like["user_id"], creators.get(like["video_id"]))
        for like in sql_records(data_dir, "like_pairs")
    ]
    edges = Counter(
        (user, creator) for user, creator in likes if creator not in (None, user)
    )
    assert {row.user_id: row.score for row in rows} == pytest.approx(
        exact_pagerank(edges), rel=1e-6
    )


def check_tag_communities(rows, data_dir, has_signal):
    tag_sets = _video_tags(data_dir).values()
    weights = Counter(pair for tags in tag_sets for pair in permutations(tags, 2))
    community = {row.tag: row.community for row in rows}
    assert sorted(row.tag for row in rows) == sorted({tag for tag, _ in weights})
    members = _group_values(rows, "community", "tag")
    for row in rows:
        assert (row.community, row.community_size) == (
            min(members[row.community]),
            len(members[row.community]),
        )

    volumes, total_weight = Counter(), weights.total()
    for (tag, _), weight in weights.items():
        volumes[community[tag]] += weight / total_weight
    internal_weight = sum(
        weight
        for (src, dst), weight in weights.items()
        if community[src] == community[dst]
    )
    modularity = internal_weight / total_weight - sum(
        volume**2 for volume in volumes.values()
    )
    assert modularity >= 0.25 or not has_signal


def check_recommend_from_likes(rows, data_dir, has_signal):
    first_likes = defaultdict(dict)
    for like in sorted(
        sql_records(data_dir, "clean_events"),
        key=lambda e: (e["timestamp"], e["video_id"]),
    ):
        if like["event"] == "like":
            first_likes[like["user_id"]].setdefault(like["video_id"])
    held_out = {
        user: videos.popitem()[0]
        for user, videos in first_likes.items()
        if len(videos) >= 5
    }
    like_counts = Counter(video for videos in first_likes.values() for video in videos)
    popular_videos = sorted(like_counts, key=lambda video: (-like_counts[video], video))

    recommendations = defaultdict(list)
    for row in sorted(rows):
        recommendations[row.user_id].append(row)
    assert set(recommendations) <= set(held_out)
    baseline = {
        user: [video for video in popular_videos if video not in first_likes[user]][:10]
        for user in held_out
    }
    for user in held_out:
        videos, scores = {row.video_id for row in recommendations[user]}, [
            row.score for row in recommendations[user]
        ]
        assert [row.rank for row in recommendations[user]] == list(
            range(1, len(baseline[user]) + 1)
        )
        assert (
            len(videos) == len(scores)
            and videos <= like_counts.keys() - first_likes[user].keys()
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    if has_signal:
        hits = sum(row.video_id == held_out[row.user_id] for row in rows)
        assert hits >= 1.5 * sum(
            held_out[user] in videos for user, videos in baseline.items()
        )
        assert len({row.video_id for row in rows}) >= 3 * len(
            set().union(*baseline.values())
        )


def check_suggest_user_categories(rows, data_dir, has_signal):
    interests = _group_values(sql_records(data_dir, "interests"), "user_id", "tag")
    train_tag_counts = Counter(
        tag for user_id, tags in interests.items() if user_id % 5 for tag in tags
    )
    profile_user_ids = {
        profile["user_id"] for profile in sql_records(data_dir, "profiles")
    }
    assert sorted(row.user_id for row in rows) == sorted(
        _user_preferences(data_dir).keys() & profile_user_ids
    )
    assert all(
        row.category in train_tag_counts and row.held_out == (row.user_id % 5 == 0)
        for row in rows
    )
    if has_signal:
        eval_rows = [row for row in rows if row.held_out and row.user_id in interests]
        baseline_hits = sum(
            train_tag_counts.most_common(1)[0][0] in interests[row.user_id]
            for row in eval_rows
        )
        assert (
            sum(row.category in interests[row.user_id] for row in eval_rows)
            >= 1.5 * baseline_hits
        )


def check_predict_subscription(rows, data_dir, has_signal):
    profiles = [
        p for p in sql_records(data_dir, "profiles") if p["subscription"] in ("0", "1")
    ]
    expected = [
        (p["user_id"], int(p["subscription"]), p["user_id"] % 5 == 0) for p in profiles
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(0 <= row.probability <= 1 for row in rows)
    if has_signal:
        neg_scores, pos_scores = (
            [row.probability for row in rows if row.held_out and row.label == label]
            for label in (0, 1)
        )
        roc_auc = (np.sign(np.subtract.outer(pos_scores, neg_scores)).mean() + 1) / 2
        assert roc_auc >= 0.65


def check_forecast_video_likes(rows, data_dir, has_signal):
    events = sql_records(data_dir, "clean_events")
    max_landed_at = max(
        arrival["landed_at"] for arrival in sql_records(data_dir, "arrivals")
    )
    creation_times = _group_values(
        [e for e in events if e["event"] == "created"], "video_id", "event_time"
    )
    created_at = {
        video: min(times)
        for video, times in creation_times.items()
        if min(times) + timedelta(8) <= max_landed_at
    }
    likes = [e for e in events if e["event"] == "like" and e["video_id"] in created_at]
    likes_by_age = Counter(
        (e["video_id"], (e["event_time"] - created_at[e["video_id"]]).days)
        for e in likes
    )
    expected = [
        (
            v,
            v % 5 == 0,
            likes_by_age[v, 0],
            sum(likes_by_age[v, age] for age in range(1, 8)),
        )
        for v in created_at
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert all(0 <= row.predicted < math.inf for row in rows)
    if has_signal:
        train_mean = np.mean(
            [math.log1p(row.next_week_likes) for row in rows if not row.held_out]
        )
        y_true, y_pred = np.log1p(
            [(row.next_week_likes, row.predicted) for row in rows if row.held_out]
        ).T
        assert np.linalg.norm(y_true - y_pred) <= 0.9 * np.linalg.norm(
            y_true - train_mean
        )


def check_segment_users(rows, data_dir, has_signal):
    preferences = _user_preferences(data_dir)
    assert sorted(row[:2] for row in rows) == sorted(
        (user, len(tags)) for user, tags in preferences.items()
    )
    tag_index = {
        tag: i for i, tag in enumerate(sorted(set().union(*preferences.values())))
    }
    vectors = np.zeros((len(rows), len(tag_index)))
    for vector, row in zip(vectors, rows):
        for tag, n_videos in preferences[row.user_id].items():
            vector[tag_index[tag]] = n_videos
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    segment_ids, assignments = np.unique(
        [row.segment for row in rows], return_inverse=True
    )
    assert set(segment_ids) <= set(range(8))
    centroids = [
        vectors[assignments == segment].mean(axis=0)
        for segment in range(len(segment_ids))
    ]
    distances = np.array(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assigned_distances = distances[assignments, range(len(rows))]
    assert np.mean(assigned_distances <= distances.min(axis=0) + 1e-9) >= 0.9
    if has_signal:
        assert len(segment_ids) == 8
        assert (
            assigned_distances.sum()
            <= 0.88 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
        )


def check_score_unusual_accounts(rows, data_dir, has_signal):
    events = sql_records(data_dir, "clean_events")
    change_counts = Counter(
        change["id"]
        for change in sql_records(data_dir, "feed_changes")
        if change["id"] is not None
    )
    assert sorted(row.user_id for row in rows) == sorted(
        {e["user_id"] for e in events} | change_counts.keys()
    )
    like_counts = Counter(e["user_id"] for e in events if e["event"] == "like")
    assert all(
        0 <= row.score < math.inf and row.likes == like_counts[row.user_id]
        for row in rows
    )
    if has_signal:
        flagged_users = {row.user_id for row in rows if row.is_unusual}
        burst_users = {row["user_id"] for row in sql_records(data_dir, "like_bursts")}
        assert burst_users | {change_counts.most_common(1)[0][0]} <= flagged_users
        assert len(flagged_users) < len(rows) / 50


def exact_pagerank(edges):
    """Compute the exact PageRank of ``{(source, target): weight}`` by solving the linear system."""
    index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge})
    }
    adjacency = np.zeros((len(index), len(index)))
    for (source, target), weight in edges.items():
        adjacency[index[target], index[source]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(index)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            index, np.linalg.solve(coefficients, np.full(len(index), 0.15 / len(index)))
        )
    )


def _group_values(rows, key, value):
    groups = defaultdict(set)
    for row in rows:
        groups[row[key]].add(row[value])
    return dict(groups)


def _video_tags(data_dir):
    return _group_values(
        [row for row in sql_records(data_dir, "given_tags") if row["tag"]],
        "video_id",
        "tag",
    )


def _user_preferences(data_dir):
    tags = _video_tags(data_dir)
    preferences = defaultdict(Counter)
    for like in sql_records(data_dir, "like_pairs"):
        if like["video_id"] in tags:
            preferences[like["user_id"]].update(tags[like["video_id"]])
    return dict(preferences)
