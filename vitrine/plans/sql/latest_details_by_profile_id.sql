-- newest scrape per profile id (ties to the greatest detail id), keeping unscraped profiles
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY created_at DESC, id DESC) AS rn,
         count(*) OVER (PARTITION BY profile_id) AS scrapes
  FROM op_profile_details)
SELECT p.id AS profile_id, p.username, r.id AS detail_id, r.created_at, r.full_name, r.biography,
       r.external_url, r.followers_count, r.following_count, r.posts_count,
       coalesce(r.scrapes, 0) AS scrapes
FROM op_profiles p LEFT JOIN ranked r ON r.profile_id = p.id AND r.rn = 1
