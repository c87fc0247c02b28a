-- one detail request per active profile, positioned by id
SELECT row_number() OVER (ORDER BY id) - 1 AS ordinal, id AS profile_id, username,
       ['https://www.picshelf.example/' || username || '/'] AS direct_urls, 'details' AS results_type
FROM op_profiles WHERE status = 'active'
