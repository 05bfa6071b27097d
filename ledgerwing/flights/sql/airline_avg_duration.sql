SELECT airline,
       sign(sum(actual_elapsed_time)) * 0.1
           * ((abs(sum(actual_elapsed_time) * 20)::HUGEINT + count(actual_elapsed_time))
              // nullif(2 * count(actual_elapsed_time), 0)) AS avg_flight_duration_minutes
FROM flights
GROUP BY airline
HAVING count(actual_elapsed_time) > 0
