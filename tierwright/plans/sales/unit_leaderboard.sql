SELECT dataset, period, accountnumber, unitlevel, levelcode, amount AS award_sales,
       rank() OVER (PARTITION BY dataset, period, unitlevel, levelcode ORDER BY amount DESC)::INT AS place,
       rank() OVER (PARTITION BY dataset, period ORDER BY amount DESC)::INT AS market_place
FROM {{quarterly_sales}} JOIN {{placed_accounts}} USING (dataset, accountnumber)
WHERE amount > 0 AND status = 0 QUALIFY place <= 3
