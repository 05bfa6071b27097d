SELECT flight_date, origin, dest, actual_elapsed_time,
       signed_duration, flight_duration, signed_diff_minutes, diff_minutes
FROM local_flights
