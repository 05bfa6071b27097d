SELECT origin, dest, count(*) AS n_flights,
       (20000 * count(*) FILTER (actual_elapsed_time > scheduled) + n_flights)
           // (2 * n_flights) * 0.01 AS percent_over,
       avg(actual_elapsed_time - scheduled) AS avg_diff_minutes
FROM utc_flights
WHERE scheduled IS NOT NULL AND month(flight_date) = 1
GROUP BY origin, dest
HAVING n_flights >= 30
