-- uses: creations, given_tags
WITH RECURSIVE catalogue AS (SELECT count(DISTINCT video_id) AS total FROM creations),
frequent_tags AS (
    SELECT tag, list(video_id) AS videos, total
    FROM given_tags, catalogue
    WHERE tag <> ''
    GROUP BY tag, total
    HAVING count(*) >= greatest(5, total / 200)
),
tag_sets AS (
    SELECT [tag] AS members, videos, total FROM frequent_tags
    UNION ALL
    SELECT list_append(members, tag), list_intersect(smaller.videos, extra.videos) AS carriers, extra.total
    FROM tag_sets AS smaller JOIN frequent_tags AS extra ON tag > members[-1]
    WHERE len(carriers) >= greatest(5, extra.total / 200)
)
SELECT array_to_string(members, ';') AS tags, len(members)::INTEGER AS n_tags,
       len(videos) AS n_videos, len(videos) / total AS support
FROM tag_sets
WHERE len(members) > 1
