SELECT on_date AS date, (isodow(on_date) % 7)::INT AS day_of_week_num,
       is_weekday::INT AS is_business_day, week_start_date, month_start_date,
       last_day(on_date) AS month_end_date, left(on_date::VARCHAR, 7) AS year_month,
       on_date - day_of_week_num AS sunday_week_start_date,
       (is_weekday AND NOT EXISTS (FROM dim_holiday WHERE holiday_date = on_date))::INT
           AS is_working_day
FROM calendar
