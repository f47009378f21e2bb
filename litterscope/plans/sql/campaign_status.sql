-- With an empty ledger a campaign is complete exactly when its flag is true.
SELECT id, coalesce(has_been_computed, false) AS computed FROM campaign
