-- what each seed snapshot run did to the term history
WITH seed AS (
  SELECT seed_version, category, search_term, search_term_en, country,
         md5(coalesce(search_term, '_dbt_utils_surrogate_key_null_') || '-'
             || coalesce(country, '_dbt_utils_surrogate_key_null_')) AS k
  FROM term_seed_versions
  QUALIFY row_number() OVER (PARTITION BY seed_version, k ORDER BY category NULLS LAST, search_term NULLS LAST,
                             search_term_en NULLS LAST, country NULLS LAST) = 1),
runs AS (SELECT seed_version, snapshot_at AS snapshot_at FROM term_seed_versions GROUP BY seed_version, snapshot_at
         QUALIFY row_number() OVER (PARTITION BY seed_version ORDER BY count(*) DESC, snapshot_at) = 1),
c AS (
  SELECT seed_version, k,
         lag((category, search_term, search_term_en, country)) OVER (PARTITION BY k ORDER BY seed_version) AS prev,
         (category, search_term, search_term_en, country) AS cur
  FROM seed),
firsts AS (SELECT k, min(seed_version) AS v0 FROM seed GROUP BY k)
SELECT r.seed_version, r.snapshot_at,
       (SELECT count(*) FROM c WHERE c.seed_version = r.seed_version AND prev IS NULL) AS new_keys,
       (SELECT count(*) FROM c WHERE c.seed_version = r.seed_version AND prev IS NOT NULL
          AND prev IS DISTINCT FROM cur) AS changed_keys,
       (SELECT count(*) FROM c WHERE c.seed_version = r.seed_version AND prev IS NOT NULL
          AND prev IS NOT DISTINCT FROM cur) AS unchanged_keys,
       (SELECT count(*) FROM firsts f WHERE f.v0 < r.seed_version
          AND f.k NOT IN (SELECT k FROM seed WHERE seed.seed_version = r.seed_version)) AS absent_keys
FROM runs r
