-- Majority vote of each campaign's located fixes for the river of their nearest segment.
WITH nearest AS (@nearest_segment_any_river@),
fixes AS (SELECT DISTINCT ON (id) id, id_ref_campaign_fk FROM trajectory_point WHERE id_ref_campaign_fk IS NOT NULL),
votes AS (
  SELECT f.id_ref_campaign_fk AS campaign_id, n.river_id, count(*) AS votes
  FROM nearest n JOIN fixes f ON f.id = n.id GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY votes DESC, river_id ASC NULLS LAST) AS r,
         sum(votes) OVER (PARTITION BY campaign_id) AS n_fixes
  FROM votes
)
SELECT campaign_id, river_id, votes, CAST(n_fixes AS BIGINT) AS n_fixes FROM ranked WHERE r = 1
