SELECT category, sub_category, row_number() OVER (ORDER BY first_src) AS member_no
FROM (SELECT category, sub_category, min(src_no) AS first_src FROM valid GROUP BY ALL)
