-- duplicated values of each declared key; keys with a NULL part never collide
WITH d AS (
  SELECT 'search_raw' AS t, 'id' AS k, count(*) AS n FROM search_raw WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'search_raw', 'search_term_id,country_code,loaded_at', count(*) FROM search_raw
    WHERE search_term_id IS NOT NULL AND country_code IS NOT NULL AND loaded_at IS NOT NULL
    GROUP BY search_term_id, country_code, loaded_at
  UNION ALL SELECT 'profile_raw', 'id', count(*) FROM profile_raw WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'profile_raw', 'profile_id,loaded_at', count(*) FROM profile_raw
    WHERE profile_id IS NOT NULL AND loaded_at IS NOT NULL GROUP BY profile_id, loaded_at
  UNION ALL SELECT 'keyword_table', 'id', count(*) FROM keyword_table WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'keyword_table', 'search_term,category,keyword_en,country', count(*)
    FROM keyword_table WHERE search_term IS NOT NULL AND category IS NOT NULL
      AND keyword_en IS NOT NULL AND country IS NOT NULL
    GROUP BY search_term, category, keyword_en, country
  UNION ALL SELECT 'op_profiles', 'id', count(*) FROM op_profiles WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'op_profiles', 'username', count(*) FROM op_profiles
    WHERE username IS NOT NULL GROUP BY username
  UNION ALL SELECT 'profile_keyword_links', 'profile_id,keyword_id', count(*)
    FROM profile_keyword_links WHERE profile_id IS NOT NULL AND keyword_id IS NOT NULL
    GROUP BY profile_id, keyword_id
  UNION ALL SELECT 'op_profile_details', 'id', count(*) FROM op_profile_details
    WHERE id IS NOT NULL GROUP BY id
)
SELECT t AS table_name, k AS key_columns, count(*) FILTER (WHERE n > 1) AS duplicated,
       coalesce(sum(n - 1) FILTER (WHERE n > 1), 0)::BIGINT AS excess_rows
FROM d GROUP BY t, k
