-- With an empty ledger the pending campaigns are those never processed.
SELECT id AS campaign_id FROM campaign WHERE has_been_computed IS NULL
