SELECT flight_date, origin, dest, dep_time, dep_time_f, arr_time, arr_time_f, actual_elapsed_time,
       to_minutes(actual_elapsed_time) AS actual_elapsed_time_f
FROM decoded_flights
WHERE cancelled = 0
  AND dep_time IS NOT NULL AND arr_time IS NOT NULL AND actual_elapsed_time IS NOT NULL
