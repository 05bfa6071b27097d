-- Completed flights that have all three times.
SELECT * FROM decoded_flights
WHERE cancelled = 0 AND diverted = 0
  AND dep_time IS NOT NULL AND arr_time IS NOT NULL AND actual_elapsed_time IS NOT NULL
