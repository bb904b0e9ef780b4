SELECT full_date, year(full_date)::INTEGER AS year, quarter(full_date)::INTEGER AS quarter,
    month(full_date)::INTEGER AS month, rpad(monthname(full_date), 9, ' ') AS month_name,
    day(full_date)::INTEGER AS day, isodow(full_date)::INTEGER AS day_of_week,
    rpad(dayname(full_date), 9, ' ') AS day_name, isodow(full_date) > 5 AS is_weekend
FROM (SELECT DATE '2025-12-25' + range::INTEGER AS full_date FROM range(102))
