-- permissions array stored in each user's metadata
SELECT id, email,
       CASE WHEN json_type(json_extract(raw_app_meta_data, '$.permissions')) = 'ARRAY'
            THEN from_json(json_extract(raw_app_meta_data, '$.permissions'), '["VARCHAR"]') END
         AS permissions
FROM app_users
