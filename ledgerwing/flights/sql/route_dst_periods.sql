WITH days AS (
    SELECT origin, dest, flight_date, count(*) AS n,
           CASE WHEN avg((diff_minutes BETWEEN 59 AND 61)::INT) > 0.5 THEN 60
                WHEN avg((diff_minutes BETWEEN -61 AND -59)::INT) > 0.5 THEN -60
                ELSE 0 END AS shift_minutes
    FROM utc_flights
    WHERE diff_minutes IS NOT NULL AND flight_date IS NOT NULL
    GROUP BY origin, dest, flight_date
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY origin, dest ORDER BY flight_date)
            - row_number() OVER (PARTITION BY origin, dest, shift_minutes ORDER BY flight_date)
                  AS run
    FROM days
)
SELECT origin, dest, min(flight_date) AS first_date, max(flight_date) AS last_date,
       shift_minutes, sum(n)::BIGINT AS n_flights
FROM runs
WHERE shift_minutes <> 0
GROUP BY origin, dest, shift_minutes, run
