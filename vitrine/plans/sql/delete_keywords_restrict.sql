-- keywords without a category that are still linked, with their link counts
SELECT l.keyword_id, count(*) AS links
FROM profile_keyword_links l JOIN keyword_table k ON k.id = l.keyword_id
WHERE k.category IS NULL GROUP BY l.keyword_id
