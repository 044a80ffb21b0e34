"""Tag affinity: how often users like videos that match the interests in their profile.

All variants count likes from users with a profile on videos that have a creation event, excluding
videos the user created. They return ``count_same`` and ``count_diff`` per user and differ only in the
match condition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    arrays_overlap,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sort_array,
    when,
)

from vidlake.analytics.tags import concat_video_tags
from vidlake.functions.tags import category_pieces, join_tags, split_categories
from vidlake.operators.events import (
    deduplicate_events,
    flatten_events,
    has_both_ids,
    is_type,
)
from vidlake.operators.intervals import lookup_at
from vidlake.operators.joins import skew_join
from vidlake.operators.tagging import (
    TAGGING_TYPES,
    created_videos,
    given_tags,
    build_tag_periods,
)
from vidlake.sources.dataset import read_log, read_profiles
from vidlake.workspace import (
    FIELD_BYTES,
    broadcast_if_small,
    checkpointed,
    checkpoint_and_count,
    checkpoint_lookup_table,
)

LONG_LIST_THRESHOLD = 256

_MAX_TIMESTAMP = 2**63 - 1
_Splitter = Callable[[Column], Column]


def exclude_own_videos(log: DataFrame) -> DataFrame:
    """Count distinct likes (``n_likes``) per user and video, excluding videos the user created."""
    return (
        deduplicate_events(log, ["like", "created"])
        .filter(has_both_ids())
        .groupBy("user_id", "video_id")
        .agg(count("*").alias("n_likes"), bool_or(is_type("created")).alias("is_own"))
        .filter(~col("is_own"))
        .drop("is_own")
    )


def exact_affinity(
    log: DataFrame, profiles: DataFrame, long_lists: int = LONG_LIST_THRESHOLD
) -> DataFrame:
    """Count likes by whether one of the user's categories equals any tag ever assigned to the video."""
    return compute_like_affinity(
        deduplicate_events(log, ["like"]), log, profiles, long_lists
    )


def compute_like_affinity(
    likes: DataFrame,
    log: DataFrame,
    profiles: DataFrame,
    long_lists: int = LONG_LIST_THRESHOLD,
) -> DataFrame:
    """Compute affinity counts for already deduplicated ``likes``, using the creation and tag events in ``log``.

    A video's creators and tags are normally joined to its likes as two small arrays. Videos with
    ``long_lists`` or more entries use row-level joins on user and category instead, so the cost per
    like stays bounded for popular, heavily tagged videos.
    """
    likes = likes.filter(has_both_ids()).select("user_id", "video_id")
    tag_events = flatten_events(
        log, TAGGING_TYPES, ["user_id", "video_id", "event", "tags"]
    )
    tag_events = checkpointed(tag_events.filter(col("video_id").isNotNull()))
    entry_counts = tag_events.groupBy("video_id").agg(
        F.sum(1 + coalesce(array_size("tags"), lit(0))).alias("n")
    )
    skewed_videos, n_skewed = checkpoint_and_count(
        entry_counts.filter(col("n") >= long_lists).drop("n")
    )
    skewed_videos = broadcast_if_small(skewed_videos, 2 * FIELD_BYTES * n_skewed)

    flagged_likes = _match_by_lists(
        likes, skew_join(tag_events, skewed_videos, ["video_id"], "left_anti"), profiles
    )
    if n_skewed:
        likes, tag_events = (
            skew_join(df, skewed_videos, ["video_id"], "left_semi")
            for df in (likes, tag_events)
        )
        flagged_likes = flagged_likes.unionByName(
            _match_by_rows(likes, tag_events, profiles)
        )
    return _sum_affinity_counts(flagged_likes)


def likes_by_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count likes per user and video, excluding creators' likes of their own videos."""
    return exclude_own_videos(read_log(spark, data_dir))


def likes_with_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligible likes with the user's categories and matching tags, to explain the affinity counts."""
    log = read_log(spark, data_dir)
    profiles = read_profiles(spark, data_dir)
    likes = _eligible_like_counts(log)
    tags = given_tags(log).withColumn("match", col("tag"))
    matches = (
        skew_join(
            _explode_categories(likes, profiles), tags, ["video_id", "tag"], "left"
        )
        .groupBy("user_id", "video_id", "n_likes")
        .agg(join_tags(sort_array(collect_list("match"))).alias("matching_tags"))
    )
    enriched = skew_join(matches, profiles.select("user_id", "categories"), ["user_id"])
    return enriched.select(
        "user_id", "video_id", "n_likes", "categories", "matching_tags"
    )


def tag_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, count the likes of other users' videos that do and do not match their categories."""
    return exact_affinity(
        read_log(spark, data_dir), read_profiles(spark, data_dir)
    ).orderBy("user_id")


def substring_affinity(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count likes by whether a category is a substring of the video's concatenated tags (``art`` matches ``party``).

    The substring search runs once per distinct video and category, and only the match flag is joined to the likes.
    """
    likes = _eligible_like_counts(log)
    join_keys = ["video_id", "tag"]
    like_categories = checkpointed(
        _explode_categories(likes, profiles, category_pieces)
    )
    candidates = skew_join(
        like_categories.select(join_keys).distinct(),
        concat_video_tags(log),
        ["video_id"],
    )
    matches = candidates.filter(col("tags").contains(col("tag"))).select(
        *join_keys, lit(True).alias("is_match")
    )
    return _sum_affinity_counts(
        _aggregate_matches(
            skew_join(like_categories, matches, join_keys, "left"), likes.columns
        )
    )


def tag_affinity_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tag affinity by matching categories as substrings of the video's comma-separated tags."""
    return substring_affinity(read_log(spark, data_dir), read_profiles(spark, data_dir))


def affinity_at_like_time(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count timestamped likes by whether one of the user's categories was a tag of the video in that second.

    All tags a video ever had are hashed into a 64-bit Bloom filter. A category whose bit is unset can never
    match, so only the remaining categories need a point-in-time lookup in the video's tag history.
    """
    has_timestamp = col("timestamp").isNotNull()
    fields = ["user_id", "video_id", "timestamp"]
    periods = build_tag_periods(log).select(
        "video_id",
        "tag",
        col("on_at").alias("first"),
        coalesce(col("off_at") - 1, lit(_MAX_TIMESTAMP)).alias("last"),
        lit(True).alias("value"),
    )
    periods = checkpointed(periods)
    likes = (
        deduplicate_events(log, ["like"])
        .filter(has_both_ids() & has_timestamp)
        .select(fields)
    )
    likes = _with_tag_bits(
        likes, flatten_events(log, ["created"], fields).filter(has_timestamp), periods
    )
    candidate_tags = F.filter(
        "wanted", lambda tag: _tag_bit(tag).bitwiseAND(col("tag_bits")) != 0
    ).alias("wanted")
    # These IDs distinguish a user's likes of one video in the same second. Checkpoint to keep them stable.
    like_id = monotonically_increasing_id().alias("like_no")
    likes = checkpointed(
        _with_user_categories(likes, profiles).select(*fields, candidate_tags, like_id)
    )

    like_categories = likes.select(*fields, "like_no", explode("wanted").alias("tag"))
    flagged_likes = lookup_at(
        like_categories, periods, ["video_id", "tag"], col("timestamp"), "is_match"
    )
    matches = (
        flagged_likes.filter("is_match")
        .groupBy("user_id")
        .agg(count_distinct("like_no").alias("count_same"))
    )
    counts = (
        likes.groupBy("user_id")
        .count()
        .join(matches, "user_id", "left")
        .fillna({"count_same": 0})
    )
    return counts.select(
        "user_id", "count_same", (col("count") - col("count_same")).alias("count_diff")
    )


def tag_affinity_at_like_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tag affinity using the video's tags as of each like's timestamp, accounting for tag removals."""
    return affinity_at_like_time(
        read_log(spark, data_dir), read_profiles(spark, data_dir)
    )


def _match_by_lists(
    likes: DataFrame, tag_events: DataFrame, profiles: DataFrame
) -> DataFrame:
    videos = tag_events.groupBy("video_id").agg(
        bool_or(is_type("created")).alias("is_created"),
        collect_set(when(is_type("created"), col("user_id"))).alias("creators"),
        array_distinct(flatten(collect_list("tags"))).alias("tags"),
    )
    return (
        skew_join(
            _with_user_categories(likes, profiles),
            videos.filter("is_created"),
            ["video_id"],
        )
        .filter(~array_contains("creators", col("user_id")))
        .select(
            "user_id",
            lit(1).alias("n_likes"),
            arrays_overlap("wanted", "tags").alias("is_match"),
        )
    )


def _match_by_rows(
    likes: DataFrame, tag_events: DataFrame, profiles: DataFrame
) -> DataFrame:
    likes = _aggregate_eligible_likes(likes, tag_events.filter(is_type("created")))
    tags = given_tags(tag_events).withColumn("is_match", lit(True))
    return _aggregate_matches(
        skew_join(
            _explode_categories(likes, profiles), tags, ["video_id", "tag"], "left"
        ),
        likes.columns,
    )


def _aggregate_eligible_likes(likes: DataFrame, creations: DataFrame) -> DataFrame:
    """Count identical rows as ``n_likes``, excluding self-likes and videos with no creation event."""
    join_keys = ["user_id", "video_id"]
    return (
        likes.groupBy(likes.columns)
        .agg(count("*").alias("n_likes"))
        .transform(
            skew_join, creations.select(join_keys).distinct(), join_keys, "left_anti"
        )
        .transform(
            skew_join,
            creations.select("video_id").distinct(),
            ["video_id"],
            "left_semi",
        )
    )


def _with_tag_bits(
    likes: DataFrame, creations: DataFrame, tags: DataFrame
) -> DataFrame:
    """Add the video's ``tag_bits`` bitmask to each like, excluding self-likes and videos with no creation event.

    A single join adds the bitmask and one creator. Additional creators are rare and use a separate anti join.
    """
    join_keys = ["user_id", "video_id"]
    creations = checkpointed(creations.select(join_keys).distinct())
    creators = creations.groupBy("video_id").agg(F.min("user_id").alias("creator"))
    is_other_user = ~col("user_id").eqNullSafe(col("creator"))
    extra_creators = checkpoint_lookup_table(
        skew_join(creations, creators, ["video_id"])
        .filter(is_other_user)
        .select(join_keys)
    )
    bitmasks = tags.groupBy("video_id").agg(
        bit_or(_tag_bit(col("tag"))).alias("tag_bits")
    )
    likes = (
        skew_join(likes, creators.join(bitmasks, "video_id", "left"), ["video_id"])
        .filter(is_other_user)
        .drop("creator")
    )
    return skew_join(likes, extra_creators, join_keys, "left_anti")


def _tag_bit(tag: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), pmod(F.hash(tag), lit(64)))


def _eligible_like_counts(log: DataFrame) -> DataFrame:
    return skew_join(
        exclude_own_videos(log), created_videos(log), ["video_id"], "left_semi"
    )


def _with_user_categories(
    likes: DataFrame, profiles: DataFrame, splitter: _Splitter = split_categories
) -> DataFrame:
    user_categories = profiles.select(
        "user_id", splitter(col("categories")).alias("wanted")
    )
    return skew_join(likes, user_categories, ["user_id"])


def _explode_categories(
    likes: DataFrame, profiles: DataFrame, splitter: _Splitter = split_categories
) -> DataFrame:
    """Explode each like into one row per user category (``tag``), or one row with a null tag if there are none."""
    exploded_categories = posexplode_outer("wanted").alias("index", "tag")
    return _with_user_categories(likes, profiles, splitter).select(
        *likes.columns, exploded_categories
    )


def _aggregate_matches(
    like_categories: DataFrame, like_columns: list[str]
) -> DataFrame:
    """Aggregate back to one row per like. Only each like's matching rows and first row need to be shuffled."""
    required_rows = like_categories.filter(
        col("is_match") | (coalesce("index", lit(0)) == 0)
    )
    flagged_likes = required_rows.groupBy(like_columns).agg(
        (count("is_match") > 0).alias("is_match")
    )
    return flagged_likes.select("user_id", "n_likes", "is_match")


def _sum_affinity_counts(likes: DataFrame) -> DataFrame:
    n_matching = when(col("is_match"), col("n_likes")).otherwise(0)
    return likes.groupBy("user_id").agg(
        F.sum(n_matching).alias("count_same"),
        F.sum(col("n_likes") - n_matching).alias("count_diff"),
    )
