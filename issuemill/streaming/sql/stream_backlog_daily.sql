-- The stream ends where a full rebuild does.
SELECT * FROM $mart_backlog_daily
