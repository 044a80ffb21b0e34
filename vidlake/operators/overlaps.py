"""Exact counts of the likers that videos have in common. Inputs are distinct ``user_id, video_id`` pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
)

from vidlake.operators.joins import ROWS_PER_TASK, fan_out_join, skew_join, spread
from vidlake.operators.ordered import top_per_key
from vidlake.workspace import (
    FIELD_BYTES,
    broadcast_if_small,
    checkpointed,
    checkpoint_and_count,
    checkpoint_lookup_table,
    checkpoint_with_metrics,
)

BLOCK_SIZE = 128
CROWDED_VIDEO_PAIRS = ROWS_PER_TASK // 10
HEAVY_USER_LIKES = 512
HEAVY_LIST_LENGTH = 1024
TRIAL_LISTS = 32


def count_common_likers(likes: DataFrame) -> DataFrame:
    """Count the ``common`` likers of each video pair that has any, with ``video_a < video_b``.

    Most pairs occur once, so map-side aggregation saves little. Instead, each liker's lists of lower video ids
    are shuffled by video, and that video's pairs are generated and counted in one task. Only hot videos, which
    would overload a task, have their pairs aggregated map-side and then shuffled. The cost is still
    quadratic in a user's likes, so callers first filter out the likes of heavy users.
    """
    blocks, metrics = checkpoint_with_metrics(
        spread(likes, ["user_id"])
        .withColumn(
            "n_lower",
            row_number().over(Window.partitionBy("user_id").orderBy("video_id")) - 1,
        )
        .groupBy("user_id", floor(col("n_lower") / BLOCK_SIZE).alias("block"))
        .agg(
            sort_array(collect_list("video_id")).alias("videos"),
            F.sum("n_lower").alias("n_pairs"),
        ),
        n_pairs=F.sum("n_pairs"),
    )
    hot_videos = checkpoint_lookup_table(
        blocks.select("block", posexplode("videos").alias("index", "video_b"))
        .groupBy("video_b")
        .agg(F.sum(col("block") * BLOCK_SIZE + col("index")).alias("n_pairs"))
        .filter(col("n_pairs") > CROWDED_VIDEO_PAIRS)
        .select("video_b")
    )
    lower_id_lists = _collect_lower_id_videos(blocks)
    regular_lists = spread(
        skew_join(lower_id_lists, hot_videos, ["video_b"], "left_anti"),
        ["video_b"],
        metrics["n_pairs"] or 0,
    )
    return _count_pairs(regular_lists).union(
        _count_pairs(skew_join(lower_id_lists, hot_videos, ["video_b"], "left_semi"))
    )


def get_top_overlaps(
    likes: DataFrame,
    limit: int,
    min_common: int,
    heavy_user_threshold: int = HEAVY_USER_LIKES,
) -> DataFrame:
    """Return the top ``limit`` related videos per video, ranked by ``common`` likers, then id.

    All users are counted, but heavy users' likes are not expanded into pairs. Instead, each video gets a
    short list of its heavy likers, least active first, and two lists are intersected only for pairs that
    could qualify for the result. The choice of heavy users affects performance, never the result.
    """
    like_counts = (
        likes.groupBy("user_id").count().filter(col("count") > heavy_user_threshold)
    )
    most_active = like_counts.orderBy(desc("count"), "user_id").limit(HEAVY_LIST_LENGTH)
    liker_index = row_number().over(Window.orderBy("count", "user_id")).alias("liker")
    heavy_users, n_heavy = checkpoint_and_count(
        most_active.select("user_id", liker_index)
    )
    heavy_users = broadcast_if_small(heavy_users, 2 * FIELD_BYTES * n_heavy)
    heavy_lists, n_lists = checkpoint_and_count(
        likes.join(heavy_users, "user_id")
        .groupBy("video_id")
        .agg(sort_array(collect_list("liker")).alias("heavy"))
    )

    pairs = count_common_likers(likes.join(heavy_users, "user_id", "left_anti"))
    pairs = pairs.filter(col("common") + n_heavy >= min_common)
    for side in "ab":
        side_lists = heavy_lists.toDF(f"video_{side}", f"heavy_{side}")
        side_lists = broadcast_if_small(
            side_lists, FIELD_BYTES * n_lists * (3 + n_heavy)
        )
        upper_bound = col("common") + coalesce(array_size(f"heavy_{side}"), lit(0))
        pairs = skew_join(pairs, side_lists, [f"video_{side}"], "left").filter(
            upper_bound >= min_common
        )
    total_common = col("common") + _intersection_size("heavy_a", "heavy_b")
    light_user_matches = _symmetrise_pairs(
        pairs.select("video_a", "video_b", total_common.alias("common")).filter(
            col("common") >= min_common
        )
    )
    order_by = [desc("common"), "related_id"]
    light_user_matches = checkpointed(
        top_per_key(light_user_matches, ["video_id"], order_by, limit)
    )

    cutoffs = light_user_matches.filter(col("rank") == limit).select(
        "video_id", col("common").alias("needed")
    )
    candidates = heavy_lists.filter(size("heavy") >= min_common).join(
        cutoffs, "video_id", "left"
    )
    matches = (
        light_user_matches.drop("rank")
        .unionByName(
            _find_heavy_user_matches(
                checkpoint_and_count(candidates.fillna({"needed": min_common}))[0],
                limit,
            )
        )
        .groupBy("video_id", "related_id")
        .agg(F.max("common").alias("common"))
    )
    return top_per_key(matches, ["video_id"], order_by, limit)


def _collect_lower_id_videos(blocks: DataFrame) -> DataFrame:
    """For each like of ``video_b``, list the user's liked videos with ``lower`` ids, one row per block.

    Block pairs are repartitioned first, so no single task generates all the lists of a very active user.
    """
    within_block = blocks.select(
        "videos", posexplode("videos").alias("index", "video_b")
    ).filter(col("index") > 0)
    later_blocks = blocks.filter(col("block") > 0).select(
        "user_id", explode(sequence(lit(0), col("block") - 1)).alias("block"), "videos"
    )
    full_blocks = blocks.filter(size("videos") == BLOCK_SIZE).select(
        "user_id", "block", "videos"
    )
    block_pairs = skew_join(
        later_blocks,
        full_blocks.withColumnRenamed("videos", "lower"),
        ["user_id", "block"],
    )
    cross_block = spread(block_pairs, ["user_id", "block", "videos"]).select(
        explode("videos").alias("video_b"), "lower"
    )
    return within_block.select(
        "video_b", F.slice("videos", 1, col("index")).alias("lower")
    ).union(cross_block)


def _count_pairs(lower_id_lists: DataFrame) -> DataFrame:
    pairs = lower_id_lists.select(explode("lower").alias("video_a"), "video_b")
    return pairs.groupBy("video_a", "video_b").agg(count("*").alias("common"))


def _find_heavy_user_matches(videos: DataFrame, limit: int) -> DataFrame:
    """Find each video's top matches with at least ``needed`` common likers, counting only heavy users.

    This is the only source of pairs whose common likers are all heavy users. Videos with identical lists
    are interchangeable, so one representative (``leader``) is compared per group, and only the group's
    ``lowest`` ids can win a tie. ``limit + 1`` matches are kept because self-matches are dropped afterwards.

    A first pass against a few long lists raises each representative's overlap threshold. This shortens
    its prefix, so the full search compares fewer lists.
    """
    representatives = videos.groupBy("heavy").agg(
        F.min("video_id").alias("leader"), F.min("needed").alias("needed")
    )
    members = skew_join(videos, representatives.drop("needed"), ["heavy"]).select(
        "leader", "video_id"
    )
    lowest_ids = top_per_key(videos, ["heavy"], ["video_id"], limit + 1).groupBy(
        "heavy"
    )
    representatives, _ = checkpoint_and_count(
        representatives.join(
            lowest_ids.agg(sort_array(collect_list("video_id")).alias("lowest")),
            "heavy",
        )
    )

    entries = representatives.select("*", posexplode("heavy").alias("index", "liker"))
    entries = entries.withColumn("n_from_here", size("heavy") - col("index"))
    longest_suffixes = top_per_key(
        entries, ["liker"], [desc("n_from_here"), "leader"], TRIAL_LISTS
    )
    cutoff_matches = _rank_candidate_lists(entries, longest_suffixes, limit + 1).filter(
        col("rank") == limit + 1
    )
    cutoffs = checkpoint_lookup_table(cutoff_matches.select("leader", "common"))
    query_entries = skew_join(entries, cutoffs, ["leader"], "left").withColumn(
        "needed", greatest("needed", "common")
    )
    matches = skew_join(
        members, _rank_candidate_lists(query_entries, entries, limit + 1), ["leader"]
    )
    return matches.filter(col("video_id") != col("related_id")).select(
        "video_id", "related_id", "common"
    )


def _rank_candidate_lists(
    query_entries: DataFrame, candidate_entries: DataFrame, limit: int
) -> DataFrame:
    """Rank the candidate videos for each ``leader`` in ``query_entries``, using prefix filtering.

    Two lists that share ``needed`` likers both have at least that many entries from their first common
    ``liker`` onwards. They are joined on that liker and intersected in the same task, so only the top
    pairs are shuffled.
    """
    is_in_prefix = col("n_from_here") >= col("needed")
    prefixes = query_entries.filter(is_in_prefix).select(
        "liker", "leader", "needed", "heavy"
    )
    candidate_lists = candidate_entries.select(
        "liker", "n_from_here", "lowest", col("heavy").alias("other")
    )
    common_likers = array_intersect("heavy", "other")
    candidates = (
        fan_out_join(prefixes, candidate_lists, ["liker"])
        .filter(
            is_in_prefix
            & (size(common_likers) >= col("needed"))
            & (array_min(common_likers) == col("liker"))
        )
        .select("leader", size(common_likers).alias("common"), "lowest")
        .select("leader", "common", explode("lowest").alias("related_id"))
    )
    return top_per_key(candidates, ["leader"], [desc("common"), "related_id"], limit)


def _intersection_size(left: str, right: str) -> Column:
    return coalesce(array_size(array_intersect(left, right)), lit(0))


def _symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    directions = [
        struct(col(source_col).alias("video_id"), col(target_col).alias("related_id"))
        for source_col, target_col in [("video_a", "video_b"), ("video_b", "video_a")]
    ]
    return pairs.select(inline(array(*directions)), "common")
