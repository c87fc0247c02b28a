-- non-NULL references that resolve to no parent row
SELECT 'profile_keyword_links' AS child, 'profile_id' AS column_name,
       count(*) FILTER (WHERE profile_id IS NOT NULL
                        AND profile_id NOT IN (SELECT id FROM op_profiles WHERE id IS NOT NULL)) AS orphans
FROM profile_keyword_links
UNION ALL SELECT 'profile_keyword_links', 'keyword_id',
       count(*) FILTER (WHERE keyword_id IS NOT NULL
                        AND keyword_id NOT IN (SELECT id FROM keyword_table WHERE id IS NOT NULL))
FROM profile_keyword_links
UNION ALL SELECT 'op_profile_details', 'profile_id',
       count(*) FILTER (WHERE profile_id IS NOT NULL
                        AND profile_id NOT IN (SELECT id FROM op_profiles WHERE id IS NOT NULL))
FROM op_profile_details
UNION ALL SELECT 'api_requests', 'profile_id',
       count(*) FILTER (WHERE profile_id IS NOT NULL
                        AND profile_id NOT IN (SELECT id FROM op_profiles WHERE id IS NOT NULL))
FROM api_requests
