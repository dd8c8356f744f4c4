"""Reference implementations of the stock planning queries in DuckDB SQL, used by the tests."""

from tillbook.sales.sql import DEMAND_ROWS

_DAILY_DEMAND = f"""(
    SELECT branch_id, product_id, order_date, sum(quantity)::BIGINT AS units
    FROM {DEMAND_ROWS} GROUP BY ALL
)"""

# Closed-form exponential smoothing: each observation has weight 0.1, decayed by 0.9 per later one.
CROSTON_RATES = f"""
SELECT branch_id, product_id, n AS demand_days,
       sum(units * if(k = 1, 1, 0.1) * pow(0.9, n - k)) AS demand_size,
       sum(gap * if(k = 2, 1, 0.1) * pow(0.9, n - k)) AS demand_interval,
       demand_size / demand_interval AS daily_rate
FROM (
    SELECT *, row_number() OVER in_time AS k, order_date - lag(order_date) OVER in_time AS gap,
           count(*) OVER (PARTITION BY branch_id, product_id) AS n
    FROM {_DAILY_DEMAND} WHERE year(order_date) IN (2024, 2025)
    WINDOW in_time AS (PARTITION BY branch_id, product_id ORDER BY order_date)
)
WHERE n >= 2 GROUP BY branch_id, product_id, n
"""

REORDER_POINTS = f"""
WITH days AS (
    SELECT * FROM {_DAILY_DEMAND} WHERE DATE '2025-12-31' - order_date BETWEEN 0 AND 83
), calendar AS (
    SELECT DISTINCT branch_id, product_id, DATE '2025-12-31' - back::INT AS order_date
    FROM days, range(84) steps(back)
)
SELECT branch_id, product_id, sum(units)::BIGINT AS units, avg(coalesce(units, 0)) AS daily_mean,
       stddev_samp(coalesce(units, 0)) AS daily_sd, 1.645 * daily_sd * sqrt(3) AS safety_stock,
       3 * daily_mean + safety_stock AS reorder_point
FROM calendar LEFT JOIN days USING (branch_id, product_id, order_date)
GROUP BY branch_id, product_id
"""

_COUNTS = """(
    SELECT branch_id, product_id, count_date, min(on_hand) AS on_hand FROM stock_counts
    WHERE product_id IS NOT NULL AND on_hand >= 0 AND count_date <= DATE '2025-12-31' GROUP BY ALL
)"""

# Projected stock is scaled by 84 so that the comparison uses exact integer arithmetic.
REPLENISHMENT = f"""
WITH last_counts AS (
    FROM {_COUNTS} QUALIFY count_date = max(count_date) OVER (PARTITION BY branch_id, product_id)
), shelves AS (
    SELECT c.branch_id, c.product_id, count_date,
           greatest(on_hand - coalesce(sum(units), 0), 0) AS left_over
    FROM last_counts c LEFT JOIN {_DAILY_DEMAND} d
        ON d.branch_id = c.branch_id AND d.product_id = c.product_id
       AND order_date > count_date AND order_date <= DATE '2025-12-31'
    GROUP BY c.branch_id, c.product_id, count_date, on_hand
), levels AS (
    SELECT *, coalesce(left_over, 0)::BIGINT AS stock, ceil(reorder_point)::BIGINT AS reorder_level,
           ceil(reorder_level + 7 * units / 84)::BIGINT AS target
    FROM ({REORDER_POINTS}) LEFT JOIN shelves USING (branch_id, product_id)
), due AS (
    SELECT *, list_filter(
        range(366), lambda day: 84 * stock - day * units <= 84 * reorder_level)[1]::INT AS wait
    FROM levels
)
SELECT branch_id, product_id, branch, product, count_date, stock, reorder_level, target,
       DATE '2025-12-31' + wait AS order_on,
       coalesce(ceil(target - stock + wait * units / 84), 0)::BIGINT AS order_units
FROM due LEFT JOIN branches USING (branch_id) LEFT JOIN products USING (product_id)
"""

STOCK_MOVEMENTS = f"""
WITH periods AS (
    SELECT branch_id, product_id, count_date AS from_date, lead(count_date) OVER pair AS to_date,
           on_hand AS opening, lead(on_hand) OVER pair AS closing
    FROM {_COUNTS} WINDOW pair AS (PARTITION BY branch_id, product_id ORDER BY count_date)
    QUALIFY to_date IS NOT NULL
), with_sales AS (
    SELECT p.*, coalesce(sum(units), 0)::BIGINT AS sold
    FROM periods p LEFT JOIN {_DAILY_DEMAND} d
        ON d.branch_id = p.branch_id AND d.product_id = p.product_id
       AND order_date > from_date AND order_date <= to_date
    GROUP BY ALL
)
SELECT *, greatest(closing - opening + sold, 0) AS implied_delivery,
       greatest(opening - sold - closing, 0) AS unexplained_loss
FROM with_sales
"""

STALLED_PRODUCTS = f"""
WITH days AS (SELECT *, DATE '2025-12-31' - order_date AS age FROM {_DAILY_DEMAND}),
recent AS (SELECT * FROM days WHERE age BETWEEN 0 AND 27)
SELECT branch_id, product_id, count(*) AS base_days, sum(units)::BIGINT AS base_units,
       max(order_date) AS last_sold,
       (SELECT count(DISTINCT branch_id) FROM recent WHERE recent.product_id = days.product_id)
           AS selling_branches
FROM days ANTI JOIN recent USING (branch_id, product_id)
WHERE age BETWEEN 28 AND 111 AND branch_id IN (SELECT branch_id FROM recent)
GROUP BY branch_id, product_id HAVING base_days >= 6
"""
