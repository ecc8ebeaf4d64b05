SELECT * REPLACE (
    CASE WHEN regexp_full_match(occurred_at,
            '(\d{4}-\d{2}-\d{2})([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
         THEN TRY_CAST(regexp_replace(occurred_at, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END AS occurred_at)
FROM movements_history
