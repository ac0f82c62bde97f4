WITH due AS (
    SELECT dataset, ltrim(accountnumber, ' ') AS number, true AS is_due
    FROM accounts a
    WHERE removalreason <> 0 AND NOT EXISTS (
        FROM invoices i
        WHERE i.dataset = a.dataset AND ltrim(invoiceaccount, ' ') = ltrim(accountnumber, ' ')
          AND (invoicedate >= TIMESTAMP '2022-01-15' OR postedat >= TIMESTAMP '2022-01-15')
    )
), entries(table_name, dataset, filed_as, sales) AS (
    SELECT 'invoices', dataset, invoiceaccount, coalesce(awardsales, 0) FROM invoices
    UNION ALL SELECT 'campaign_sales', dataset, accountnumber, coalesce(awardsales, 0) FROM campaign_sales
    UNION ALL SELECT 'accounts', dataset, accountnumber, NULL FROM accounts
    UNION ALL SELECT 'worklist', dataset, accountnumber, NULL FROM worklist
    UNION ALL SELECT 'kpi_snapshot', dataset, accountnumber, NULL FROM kpi_snapshot
    UNION ALL SELECT 'kpi_history', dataset, accountnumber, NULL FROM kpi_history
    UNION ALL SELECT 'kpi_edits', dataset, accountnumber, NULL FROM kpi_edits
)
SELECT table_name, dataset, count(*) AS rows_before, count(is_due) AS rows_erased,
       count(*) FILTER (is_due IS NULL OR sales IS NOT NULL) AS rows_after,
       count(DISTINCT number) FILTER (is_due IS NULL) AS accounts_after,
       sum(sales)::DECIMAL(18, 2) AS award_sales
FROM (SELECT *, nullif(ltrim(filed_as, ' '), '') AS number FROM entries) LEFT JOIN due USING (dataset, number)
GROUP BY table_name, dataset
