-- Four stages, each reading both stores as the stage before left them.
WITH snapshot_1 AS {{live_kpi_refresh}},
reset_rows AS (WITH kpi_snapshot AS (FROM snapshot_1) FROM {{reappointment_review}}),
snapshot_2 AS (WITH kpi_snapshot AS (FROM snapshot_1), emitted AS (FROM reset_rows) FROM {{snapshot_after}}),
history_2 AS (WITH emitted AS (FROM reset_rows) FROM {{history_after}}),
rows_of_a AS (
    WITH kpi_snapshot AS (FROM snapshot_2), kpi_history AS (FROM history_2), closing AS {{default_close}}
    FROM {{close_rows}}
),
snapshot_3 AS (WITH kpi_snapshot AS (FROM snapshot_2), emitted AS (FROM rows_of_a) FROM {{snapshot_after}}),
history_3 AS (WITH kpi_history AS (FROM history_2), emitted AS (FROM rows_of_a) FROM {{history_after}}),
rows_of_b AS (
    WITH kpi_snapshot AS (FROM snapshot_3), kpi_history AS (FROM history_3),
         closing AS (SELECT '2022-12' AS campaign, 'B' AS mailplan)
    FROM {{close_rows}}
),
snapshot_4 AS (WITH kpi_snapshot AS (FROM snapshot_3), emitted AS (FROM rows_of_b) FROM {{snapshot_after}}),
history_4 AS (WITH kpi_history AS (FROM history_3), emitted AS (FROM rows_of_b) FROM {{history_after}})
SELECT 'snapshot' AS store, dataset, accountnumber, kpi_cd, campaign, kpi_val_nr AS kpi_value,
       kpi_val_txt AS kpi_text
FROM (FROM snapshot_4 EXCEPT FROM kpi_snapshot)
UNION ALL
SELECT 'history', dataset, accountnumber, kpi_cd, campaign, kpi_value, kpi_log
FROM (FROM history_4 EXCEPT FROM kpi_history)
