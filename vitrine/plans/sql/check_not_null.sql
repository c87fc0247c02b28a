-- NULL counts of every required column
SELECT 'search_raw' AS table_name, c.column_name, c.nulls FROM (
  SELECT unnest(['id', 'search_term_id', 'data', 'loaded_at']) AS column_name,
         unnest([count(*) - count(id), count(*) - count(search_term_id), count(*) - count(data),
                 count(*) - count(loaded_at)]) AS nulls FROM search_raw) c
UNION ALL SELECT 'profile_raw', c.column_name, c.nulls FROM (
  SELECT unnest(['id', 'profile_id', 'data', 'loaded_at']) AS column_name,
         unnest([count(*) - count(id), count(*) - count(profile_id), count(*) - count(data),
                 count(*) - count(loaded_at)]) AS nulls FROM profile_raw) c
UNION ALL SELECT 'keyword_table', c.column_name, c.nulls FROM (
  SELECT unnest(['id', 'search_term', 'country', 'created_at']) AS column_name,
         unnest([count(*) - count(id), count(*) - count(search_term), count(*) - count(country),
                 count(*) - count(created_at)]) AS nulls FROM keyword_table) c
UNION ALL SELECT 'op_profiles', c.column_name, c.nulls FROM (
  SELECT unnest(['id', 'username', 'status', 'created_at', 'updated_at']) AS column_name,
         unnest([count(*) - count(id), count(*) - count(username), count(*) - count(status),
                 count(*) - count(created_at), count(*) - count(updated_at)]) AS nulls
  FROM op_profiles) c
UNION ALL SELECT 'profile_keyword_links', c.column_name, c.nulls FROM (
  SELECT unnest(['profile_id', 'keyword_id', 'created_at']) AS column_name,
         unnest([count(*) - count(profile_id), count(*) - count(keyword_id),
                 count(*) - count(created_at)]) AS nulls FROM profile_keyword_links) c
UNION ALL SELECT 'op_profile_details', c.column_name, c.nulls FROM (
  SELECT unnest(['id', 'profile_id', 'created_at']) AS column_name,
         unnest([count(*) - count(id), count(*) - count(profile_id),
                 count(*) - count(created_at)]) AS nulls FROM op_profile_details) c
UNION ALL SELECT 'landed_responses', c.column_name, c.nulls FROM (
  SELECT unnest(['run_id', 'ordinal', 'body', 'loaded_at']) AS column_name,
         unnest([count(*) - count(run_id), count(*) - count(ordinal), count(*) - count(body),
                 count(*) - count(loaded_at)]) AS nulls FROM landed_responses) c
