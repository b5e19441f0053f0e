-- The change panel: every change measure, without the value itself.
SELECT * EXCLUDE (value) FROM change_rows
