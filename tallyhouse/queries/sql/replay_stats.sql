SELECT count(*) AS total, count(*) FILTER (q.replayable) AS replayable,
       count(*) FILTER (NOT q.replayable) AS still_pending,
       count(DISTINCT movement_id) FILTER (q.replayable AND NOT in_ledger) AS new_movements
FROM flagged_queue q WHERE status = 'PENDING'
