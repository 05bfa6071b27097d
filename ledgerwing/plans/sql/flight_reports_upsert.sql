SELECT * EXCLUDE (dep_time_f, arr_time_f, sched_dep_f, sched_arr_f) FROM current_flights
