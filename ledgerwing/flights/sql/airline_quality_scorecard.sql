SELECT airline, date_trunc('month', flight_date)::DATE AS month,
       count(*) AS total_flights,
       count(*) - count(diff_minutes) AS missing_flights,
       count(*) FILTER (abs(diff_minutes) > 1) AS different_flights,
       count(*) FILTER (abs(diff_minutes) BETWEEN 59 AND 61) AS dst_flights,
       (20000 * (different_flights - dst_flights) + total_flights) // (2 * total_flights) * 0.01
           AS percent_unexplained
FROM utc_flights
GROUP BY airline, month
