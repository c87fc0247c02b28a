-- active profiles never scraped or last scraped more than 30 days before 2026-01-01
WITH latest AS (SELECT profile_id, max(created_at) AS last_scraped_at
                FROM op_profile_details GROUP BY profile_id)
SELECT p.id AS profile_id, p.username, l.last_scraped_at,
       floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(l.last_scraped_at))
             / 86400000000.0)::BIGINT AS age_days
FROM op_profiles p LEFT JOIN latest l ON l.profile_id = p.id
WHERE p.status = 'active'
  AND (l.last_scraped_at IS NULL
       OR l.last_scraped_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY)
