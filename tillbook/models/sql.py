"""DuckDB SQL reference implementation of price elasticity, used to verify results in tests."""

from tillbook.sales.sql import DEMAND_ROWS

PRICE_ELASTICITY = f"""
SELECT product_id, count(*) AS weeks, regr_slope(ln(share), ln(price)) AS elasticity,
       regr_intercept(ln(share), ln(price)) AS intercept, regr_r2(ln(share), ln(price)) AS r_squared
FROM (
    SELECT product_id, sum(quantity) / sum(sum(quantity)) OVER (PARTITION BY week) AS share,
           (median(item_value::DECIMAL(18,4)) FILTER (quantity = 1 AND item_value > 0))::DOUBLE
               AS price
    FROM (SELECT *, date_trunc('week', order_date) AS week FROM {DEMAND_ROWS})
    WHERE year(order_date) IN (2024, 2025) GROUP BY product_id, week
)
WHERE price IS NOT NULL GROUP BY product_id
HAVING weeks >= 20 AND count(DISTINCT price) > 1 AND count(DISTINCT share) > 1
"""
