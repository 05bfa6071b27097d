WITH delays AS (
    SELECT *, (dep_time_f - sched_dep_f + 1560) % 1440 - 120 AS dep_delay,
           (arr_time_f - sched_arr_f + 1560) % 1440 - 120 AS arr_delay,
           cancelled = 0 AND diverted = 0 AND dep_delay + arr_delay IS NOT NULL AS timed
    FROM current_flights
)
SELECT airline, origin, date_trunc('month', flight_date)::DATE AS month, count(*) AS n_flights,
       count(*) FILTER (cancelled = 1) AS n_cancelled, count(*) FILTER (diverted = 1) AS n_diverted,
       count(*) FILTER (timed) AS n_timed, count(*) FILTER (timed AND arr_delay >= 15) AS n_late,
       count(*) FILTER (timed AND arr_delay >= 15 AND dep_delay < 15) AS n_late_en_route,
       avg(dep_delay) FILTER (timed) AS avg_dep_delay,
       avg(arr_delay) FILTER (timed) AS avg_arr_delay
FROM delays
GROUP BY ALL
