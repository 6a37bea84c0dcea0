-- uses: alerts_by_time_window
SELECT * EXCLUDE (alert_categories) FROM alerts_by_time_window
