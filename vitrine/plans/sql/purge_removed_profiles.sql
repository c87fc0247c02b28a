-- rows before and after deleting removed profiles with their links and scrapes
WITH gone AS (SELECT id FROM op_profiles WHERE status = 'removed')
SELECT 'op_profiles' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE id IN (SELECT id FROM gone)) AS rows_deleted,
       count(*) FILTER (WHERE id NOT IN (SELECT id FROM gone)) AS rows_after FROM op_profiles
UNION ALL SELECT 'profile_keyword_links', count(*),
       count(*) FILTER (WHERE profile_id IN (SELECT id FROM gone)),
       count(*) FILTER (WHERE profile_id NOT IN (SELECT id FROM gone)) FROM profile_keyword_links
UNION ALL SELECT 'op_profile_details', count(*),
       count(*) FILTER (WHERE profile_id IN (SELECT id FROM gone)),
       count(*) FILTER (WHERE profile_id NOT IN (SELECT id FROM gone)) FROM op_profile_details
