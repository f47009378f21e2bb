-- Campaigns created at or after the default cut-off.
SELECT id FROM campaign WHERE createdon >= TIMESTAMP '2026-01-01 00:00:00'
