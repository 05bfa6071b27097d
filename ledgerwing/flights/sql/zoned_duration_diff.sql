SELECT flight_date, origin, dest, actual_elapsed_time, flight_duration, diff_minutes
FROM zoned_flights
