-- payload values that fail their boolean or integer cast, one row per raw row and key
WITH r AS (SELECT DISTINCT ON (id) * FROM profile_raw),
kv AS (
  SELECT id, profile_id, k AS json_key, json_extract_string(data, '$.' || k) AS value,
         k IN ('private', 'verified', 'hasChannel', 'joinedRecently', 'isBusinessAccount') AS is_bool
  FROM r, (SELECT unnest(['private', 'verified', 'hasChannel', 'joinedRecently', 'isBusinessAccount',
                          'postsCount', 'followsCount', 'followersCount', 'igtvVideoCount',
                          'highlightReelCount']) AS k))
SELECT id AS raw_profile_id, profile_id, json_key, value FROM kv
WHERE value IS NOT NULL AND (
  (is_bool AND lower(value) NOT IN ('true', 't', 'yes', 'y', 'on', '1', 'false', 'f', 'no', 'n', 'off', '0'))
  OR (NOT is_bool AND (NOT regexp_full_match(value, '[+-]?[0-9]+') OR TRY_CAST(value AS INTEGER) IS NULL)))
