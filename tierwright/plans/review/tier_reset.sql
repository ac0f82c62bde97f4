SELECT * REPLACE (1::DECIMAL(18, 2) AS kpi_value) FROM {{qualified_sales_reset}}
