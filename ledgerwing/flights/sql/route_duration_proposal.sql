WITH proposed AS (
    SELECT *, date_trunc('month', flight_date)::DATE AS month,
           quantile_disc(actual_elapsed_time, 0.5)
               OVER (PARTITION BY origin, dest, date_trunc('month', flight_date)) AS median
    FROM utc_flights
    WHERE scheduled IS NOT NULL AND flight_date IS NOT NULL
)
SELECT origin, dest, month, count(*) AS n_flights, median AS proposed_minutes,
       avg(abs(actual_elapsed_time - scheduled)) AS schedule_error,
       avg(abs(actual_elapsed_time::BIGINT - median)) AS proposed_error
FROM proposed
GROUP BY ALL
HAVING n_flights >= 30
