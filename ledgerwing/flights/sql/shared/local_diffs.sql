-- Each valid flight's difference without and with rollover; one uncounted row each if none.
SELECT rollover, cancelled AS counted, if(rollover, diff_minutes, signed_diff_minutes) AS diff
FROM (VALUES (false), (true)) modes(rollover) LEFT JOIN local_flights ON true
