-- one row per operational profile with its latest scrape and newest link's keyword
SELECT p.id, p.username, p.country, p.status, p.notes, p.updated_at,
       d.full_name, d.biography, d.followers_count, d.posts_count, d.external_url,
       d.created_at AS last_scraped_at, 'https://www.picshelf.example/' || p.username AS profile_url,
       k.search_term, k.keyword_en AS search_term_en, k.category, k.country AS keyword_country
FROM op_profiles p
LEFT JOIN (SELECT DISTINCT ON (profile_id) * FROM op_profile_details
           ORDER BY profile_id, created_at DESC, id DESC) d ON d.profile_id = p.id
LEFT JOIN (SELECT DISTINCT ON (profile_id) * FROM profile_keyword_links
           ORDER BY profile_id, created_at DESC, keyword_id DESC) l ON l.profile_id = p.id
LEFT JOIN keyword_table k ON k.id = l.keyword_id
