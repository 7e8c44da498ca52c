-- uses: signalled_events
SELECT * EXCLUDE (ts, us) FROM signalled_events
