SELECT date_id, full_date, day, month, month_name, quarter, year FROM dim_date
