WITH compared AS (
    SELECT *, quantile_disc(actual_elapsed_time, 0.5) FILTER (abs(diff_minutes) <= 1)
                  OVER (PARTITION BY origin, dest) AS typical_minutes
    FROM zoned_flights
)
SELECT * EXCLUDE (diff_minutes, dep_time, arr_time),
       CASE sign(abs(actual_elapsed_time::BIGINT - typical_minutes)
                 - abs(flight_duration - typical_minutes))
            WHEN 1 THEN 'elapsed_time' WHEN -1 THEN 'clocks' END AS suspect,
       CASE suspect WHEN 'elapsed_time' THEN flight_duration
            WHEN 'clocks' THEN actual_elapsed_time END AS repaired_minutes
FROM compared
WHERE abs(diff_minutes) > 1
