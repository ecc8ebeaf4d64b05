SELECT * EXCLUDE (replayable, in_ledger)
         REPLACE (if(replayable, TIMESTAMP '2025-07-01', rejected_at) AS rejected_at,
                  if(replayable, 'REPLAYED', status) AS status)
FROM flagged_queue
