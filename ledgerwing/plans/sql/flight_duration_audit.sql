SELECT rollover, count(counted) AS total_flights,
       sum(if(abs(diff) > 1, 1, 0)) FILTER (counted IS NOT NULL)::BIGINT AS different_flights,
       (20000 * different_flights + total_flights) // nullif(2 * total_flights, 0) * 0.01
           AS percent_different,
       avg(diff) AS avg_diff_minutes, stddev_samp(diff) AS std_diff_minutes,
       min(diff) AS min_diff_minutes, max(diff) AS max_diff_minutes
FROM local_diffs
GROUP BY rollover
