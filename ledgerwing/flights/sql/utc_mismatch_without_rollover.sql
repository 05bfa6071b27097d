SELECT count(*) AS total_flights,
       sum(if(abs(signed_diff_minutes) > 1, 1, 0))::BIGINT AS different_flights,
       (20000 * different_flights + total_flights) // nullif(2 * total_flights, 0) * 0.01
           AS percent_different
FROM utc_flights
