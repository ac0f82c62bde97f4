-- Each account's sales in the `closing` campaign and the two before it, with the note that quotes them.
WITH known AS {{valid_campaigns}}, bounds AS (
    SELECT earliest.campaign AS low, closing.campaign AS high
    FROM closing JOIN known latest USING (campaign) JOIN known earliest ON earliest.n = latest.n - 2
)
SELECT dataset, ltrim(accountnumber, ' ') AS accountnumber,
       coalesce(sum(awardsales), 0)::DECIMAL(18, 2) AS window_sales,
       'AWS: ' || if(window_sales < 0, '-', '')
           || coalesce(nullif(rtrim(trim(abs(window_sales)::VARCHAR, '0'), '.'), ''), '0') AS kpi_log
FROM campaign_sales JOIN bounds ON low <= campaign AND campaign <= high
WHERE ltrim(accountnumber, ' ') <> ''
GROUP BY 1, 2
