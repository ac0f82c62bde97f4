WITH closes AS (FROM {{valid_campaigns}} WHERE campaign BETWEEN '2021-03' AND '2022-12'),
booked AS (FROM {{monthly_sales}} SEMI JOIN closes USING (n)),
starts AS (
    SELECT dataset, accountnumber, n AS started, month + 4 AS first_cycle FROM booked
    QUALIFY n - lag(n, 1, -9) OVER (PARTITION BY dataset, accountnumber ORDER BY n) > 3
), timeline AS (
    SELECT *, n - started + 1 AS tenure FROM starts JOIN closes ON n >= started
    QUALIFY started = max(started) OVER (PARTITION BY dataset, accountnumber, n)
), held AS (
    SELECT t.dataset, t.accountnumber, started, t.n, if(tenure = 3, first_cycle, t.quarter) AS cycle,
           coalesce(sum(amount), 0) AS sales
    FROM timeline t
    LEFT JOIN booked b ON b.dataset = t.dataset AND b.accountnumber = t.accountnumber AND t.n - b.n IN (0, 1, 2)
    WHERE tenure = 3 OR (tenure > 3 AND t.place = 3) GROUP BY ALL
), reviews AS (
    SELECT held.*, tier, max(tier) OVER (
               PARTITION BY held.dataset, accountnumber, started ORDER BY n
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
    FROM held
    LEFT JOIN {{tier_bands}} b ON b.dataset = held.dataset AND cycle_id = cycle AND low <= sales AND sales < high
)
SELECT t.dataset, t.accountnumber, campaign, tenure, coalesce(sales, 0)::DECIMAL(18, 2) AS qualified_sales,
       if(tenure < 3, 1, r.tier) AS tier,
       (r.n = t.n AND r.tier IS NOT NULL AND (best IS NULL OR r.tier > best)) IS TRUE AS first_time
FROM timeline t ASOF LEFT JOIN reviews r
    ON r.dataset = t.dataset AND r.accountnumber = t.accountnumber AND r.started = t.started AND t.n >= r.n
