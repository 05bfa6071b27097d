"""Validation of reported flight durations against departure and arrival times.

Clock times are local HHMM values without a date. All derived times, offsets and durations are
in whole minutes. Reports are not deduplicated, so every duplicate is counted.
"""
