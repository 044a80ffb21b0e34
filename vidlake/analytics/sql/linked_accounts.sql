WITH RECURSIVE uses AS (
    SELECT DISTINCT id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM (
        SELECT id, email FROM site_users UNION ALL SELECT id, email FROM user_updates
        UNION ALL SELECT id, email FROM user_changes UNION ALL SELECT id, email FROM stored_users
    )
    WHERE id IS NOT NULL AND contains(email, '@')
),
links AS (
    SELECT DISTINCT one.id, other.id AS neighbour
    FROM uses AS one JOIN uses AS other ON one.address = other.address AND one.id <> other.id
),
reachable AS (
    SELECT id, neighbour FROM links
    UNION
    SELECT reachable.id, links.neighbour FROM reachable JOIN links ON links.id = reachable.neighbour
)
SELECT id, min(neighbour) AS group_id, count(*) AS group_size FROM reachable GROUP BY id
