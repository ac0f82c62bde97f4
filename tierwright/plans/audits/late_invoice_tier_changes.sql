WITH closing_days AS (
    SELECT dataset, period, enddate
    FROM campaign_calendar JOIN {{valid_campaigns}} ON campaign = campnumber WHERE place = 3
), quarters AS (
    SELECT dataset, accountnumber, period, quarter,
           coalesce(sum(if(invoicedate::DATE <= enddate AND postedat::DATE > enddate, 0, awardsales)), 0)
               ::DECIMAL(18, 2) AS on_time_sales,
           coalesce(sum(awardsales), 0)::DECIMAL(18, 2) AS all_sales
    FROM {{attributed_invoices}} LEFT JOIN closing_days USING (dataset, period) GROUP BY ALL
)
SELECT q.dataset, accountnumber, period, on_time_sales, all_sales,
       max(tier) FILTER (threshold <= greatest(on_time_sales, 0)) AS on_time_tier,
       max(tier) FILTER (threshold <= greatest(all_sales, 0)) AS restated_tier
FROM quarters q JOIN {{rungs}} r ON r.dataset = q.dataset AND cycle_id = quarter
GROUP BY ALL HAVING on_time_tier IS DISTINCT FROM restated_tier
