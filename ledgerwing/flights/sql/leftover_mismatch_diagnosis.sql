WITH explained AS (
    SELECT diff_minutes, CASE
        WHEN actual_elapsed_time IN (0, 999) OR 0 IN (dep_time, arr_time) THEN 'default_value'
        WHEN actual_elapsed_time < 0 THEN 'negative_elapsed'
        WHEN diff_minutes < 0 AND (1 - diff_minutes) % 1440 <= 2 THEN 'multi_day'
        WHEN abs(diff_minutes) <= 10 THEN 'rounding'
        WHEN abs(diff_minutes) BETWEEN 59 AND 61 THEN 'one_hour'
        ELSE 'other' END AS cause
    FROM zoned_flights
    WHERE abs(diff_minutes) > 1
), counted AS (
    SELECT cause, count(diff_minutes) AS num_flights, (SELECT count(*) FROM explained) AS total
    FROM unnest(['default_value', 'negative_elapsed', 'multi_day', 'rounding', 'one_hour', 'other'])
        AS causes (cause)
    LEFT JOIN explained USING (cause)
    GROUP BY cause
)
SELECT cause, num_flights, (20000 * num_flights + total) // nullif(2 * total, 0) * 0.01 AS percent,
       num_flights > 0 AND num_flights = max(num_flights) OVER () AS dominant
FROM counted
