WITH closing AS (SELECT '2022-11' AS campaign, 'C' AS mailplan), emitted AS {{close_rows}}
SELECT * FROM {{history_after}} WHERE campaign = '2022-11'
