-- The implementation score of all indicators together.
SELECT sum(percentage) / 100 FROM system_indicators
WHERE status = 'Available' AND isfinite(percentage)
