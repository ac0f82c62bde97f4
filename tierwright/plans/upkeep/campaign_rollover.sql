WITH master AS (
    SELECT *, EXISTS (
        FROM org_units u
        WHERE u.dataset = a.dataset AND unitlevel = grouplevel AND levelcode = groupcode
          AND status = 0 AND mailplan = 'C'
    ) AS closes
    FROM accounts a
), booked AS (
    SELECT dataset, accountnumber, false AS closes, count(*) AS entries, sum(awardsales) AS sales
    FROM campaign_sales WHERE campaign = '2022-12' GROUP BY ALL
    UNION ALL
    SELECT dataset, invoiceaccount, true, 1, sum(awardsales) FROM invoices WHERE purpose = '2022-12' GROUP BY ALL
)
SELECT m.dataset, ltrim(m.accountnumber, ' ') AS accountnumber, m.loatoassign + closes::INT AS loatoassign,
       coalesce(entries, 0) AS booked_rows, coalesce(sales, 0)::DECIMAL(18, 2) AS booked_sales,
       if(closes AND w.currcamp = '2022-12', w.loatoassign + 1, w.loatoassign) AS queued_tenure,
       if(closes AND w.currcamp = '2022-12', '2023-01', w.currcamp) AS currcamp,
       if(closes AND w.currcamp = '2022-12', '2022-12', w.lastcampend) AS lastcampend
FROM master m LEFT JOIN booked USING (dataset, accountnumber, closes)
LEFT JOIN (SELECT DISTINCT * FROM worklist) w
    ON w.dataset = m.dataset AND ltrim(w.accountnumber, ' ') = ltrim(m.accountnumber, ' ')
