SELECT min(occurred_at)::DATE AS first_day, max(occurred_at)::DATE AS today FROM movements
