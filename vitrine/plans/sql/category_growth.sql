WITH active AS (SELECT id FROM op_profiles WHERE status = 'active'),
joined AS (
  SELECT k.category, l.profile_id, min(l.created_at) AS since, max(l.created_at) AS last
  FROM profile_keyword_links l JOIN active a ON a.id = l.profile_id JOIN keyword_table k ON k.id = l.keyword_id
  GROUP BY ALL
),
scrapes AS (SELECT d.* FROM op_profile_details d JOIN active a ON a.id = d.profile_id),
last AS (
  SELECT date_trunc('month', timezone('UTC', max(seen))) AS month
  FROM (SELECT last AS seen FROM joined UNION ALL SELECT created_at FROM scrapes)
),
months AS (
  SELECT category, unnest(generate_series(date_trunc('month', timezone('UTC', min(since))),
                                          (SELECT month FROM last), INTERVAL 1 MONTH)) AS month
  FROM joined GROUP BY category
),
states AS (
  SELECT m.category, m.month, j.profile_id, any_value(j.since) AS since, count(s.id) > 0 AS scraped,
         arg_max(struct_pack(n := s.followers_count), struct_pack(t := s.created_at, i := s.id)).n AS followers
  FROM months m
  JOIN joined j ON j.category IS NOT DISTINCT FROM m.category
               AND timezone('UTC', j.since) < m.month + INTERVAL 1 MONTH
  LEFT JOIN scrapes s ON s.profile_id = j.profile_id AND timezone('UTC', s.created_at) < m.month + INTERVAL 1 MONTH
  GROUP BY m.category, m.month, j.profile_id
)
SELECT category, CAST(month AS DATE) AS month, count(*) AS shops,
       count(*) FILTER (WHERE timezone('UTC', since) >= month) AS new_shops,
       count(*) FILTER (WHERE scraped) AS scraped, CAST(coalesce(sum(followers), 0) AS BIGINT) AS followers
FROM states GROUP BY category, month
