SELECT date_id, full_date, day, month, month_name, quarter, year, row_number() OVER (ORDER BY date_id) AS row_pos FROM dim_date ORDER BY date_id
