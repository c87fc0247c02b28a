-- changes between consecutive scrapes of each profile
SELECT id AS detail_id, profile_id, created_at, followers_count,
       lag(followers_count) OVER w AS prev_followers,
       followers_count::BIGINT - lag(followers_count) OVER w AS follower_change,
       posts_count::BIGINT - lag(posts_count) OVER w AS post_change,
       (epoch_us(created_at) - epoch_us(lag(created_at) OVER w)) // 1000000 AS gap_seconds
FROM op_profile_details
WINDOW w AS (PARTITION BY profile_id ORDER BY created_at, id)
