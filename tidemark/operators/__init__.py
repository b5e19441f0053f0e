"""Keyed DataFrame operators: calendars, windows, statistics, models and epochs."""
