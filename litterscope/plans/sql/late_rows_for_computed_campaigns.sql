-- Processed campaigns with fixes or sightings that arrived after the default last run.
WITH lf AS (SELECT id_ref_campaign_fk AS campaign_id, count(DISTINCT id) AS n FROM trajectory_point
            WHERE createdon > TIMESTAMP '2026-06-30 00:00:00' GROUP BY 1),
     ls AS (SELECT id_ref_campaign_fk AS campaign_id, count(DISTINCT id) AS n FROM trash
            WHERE createdon > TIMESTAMP '2026-06-30 00:00:00' GROUP BY 1)
SELECT c.id AS campaign_id, coalesce(lf.n, 0) AS late_fixes, coalesce(ls.n, 0) AS late_sightings
FROM campaign c LEFT JOIN lf ON lf.campaign_id = c.id LEFT JOIN ls ON ls.campaign_id = c.id
WHERE c.has_been_computed AND (lf.n IS NOT NULL OR ls.n IS NOT NULL)
