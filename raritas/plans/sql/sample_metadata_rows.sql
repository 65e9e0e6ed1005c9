-- Ten rows in seeded hash order of meta_id (seed 42).
SELECT * FROM card_metadata ORDER BY md5('42:' || CAST(meta_id AS VARCHAR)), meta_id LIMIT 10
