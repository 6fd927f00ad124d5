SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day, source_table,
       count(DISTINCT delta_id) AS n_changes,
       count(DISTINCT delta_id) FILTER (active = 0) AS n_inactive
FROM delta_rows GROUP BY ALL
