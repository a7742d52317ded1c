-- uses: db_alerts_by_clock
SELECT * EXCLUDE (clock) FROM db_alerts_by_clock WHERE clock = 'event'
