, p_tuples AS (SELECT category, sub_category, min(src_no) AS first_src FROM valid GROUP BY ALL)
, p_category AS (SELECT category, row_number() OVER (ORDER BY f) AS id FROM
    (SELECT category, min(first_src) AS f FROM p_tuples WHERE category IS NOT NULL GROUP BY ALL))
, p_subcategory AS (SELECT category, sub_category, row_number() OVER (ORDER BY f) AS id FROM
    (SELECT category, sub_category, min(first_src) AS f FROM p_tuples
     WHERE category IS NOT NULL AND sub_category IS NOT NULL GROUP BY ALL))
SELECT 'category' AS level, id AS member_id, category AS name, CAST(NULL AS BIGINT) AS parent_id FROM p_category
UNION ALL SELECT 'subcategory', s.id, s.sub_category, c.id FROM p_subcategory s JOIN p_category c ON c.category = s.category
