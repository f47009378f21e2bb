-- One summary row per never-processed campaign.  The run time stamp is 2027-01-01.
WITH batch AS (SELECT * FROM campaign WHERE has_been_computed IS NULL),
bounds AS (
  SELECT id_ref_campaign_fk AS id, min(time) AS start_date, max(time) AS end_date
  FROM trajectory_point WHERE id_ref_campaign_fk IN (SELECT id FROM batch) GROUP BY 1
),
pts AS (@published_trajectory_point@),
ends AS (
  SELECT b.id,
         min((p.id, p.x, p.y)) FILTER (WHERE p.time = b.start_date) AS s,
         min((p.id, p.x, p.y)) FILTER (WHERE p.time = b.end_date) AS e
  FROM bounds b JOIN pts p ON p.id_ref_campaign_fk = b.id GROUP BY b.id
),
moves AS (
  SELECT id_ref_campaign_fk AS id, sum(distance) AS distance, avg(speed) AS avg_speed
  FROM pts WHERE distance > 0 GROUP BY 1
),
litter AS (
  SELECT id_ref_campaign_fk AS id, count(DISTINCT id) AS trash_count FROM trash GROUP BY 1
)
SELECT c.id, c.locomotion, c.isaidriven, c.remark, c.id_ref_user_fk, c.riverside, c.id_ref_model_fk,
       b.start_date, b.end_date, (epoch_us(b.end_date) - epoch_us(b.start_date)) / 1e6 AS duration_s,
       e.s[2] AS start_x, e.s[3] AS start_y, e.e[2] AS end_x, e.e[3] AS end_y,
       m.distance, m.avg_speed, l.trash_count,
       CASE WHEN m.distance <> 0 THEN l.trash_count / (m.distance / 1000) END AS trash_per_km,
       CASE WHEN l.trash_count IS NOT NULL THEN TIMESTAMP '2027-01-01 00:00:00' ELSE c.createdon END AS createdon
FROM batch c LEFT JOIN bounds b ON b.id = c.id LEFT JOIN ends e ON e.id = c.id
LEFT JOIN moves m ON m.id = c.id LEFT JOIN litter l ON l.id = c.id
