"""DuckDB reference queries for the business reports, used to compute expected test results."""

from tillbook.sales.sql import (
    ADDRESSED_ROWS,
    COMPLETED_ROWS,
    CURRENT_ORDERS,
    GEOGRAPHY,
    SALES_ROWS,
)

_DAILY_REVENUE = f"""(
    SELECT branch_id, order_date, sum(order_total)::DECIMAL(28,2) AS revenue
    FROM {COMPLETED_ROWS} GROUP BY ALL
)"""

_BASKET_MEMBERS = """(
    SELECT DISTINCT order_id, product_id FROM sales_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)"""

OWNED_SALES = f"""
WITH lines AS (
    SELECT * EXCLUDE (received_at), min(received_at) AS received_at
    FROM sales_items WHERE order_id IS NOT NULL GROUP BY ALL
    UNION SELECT * FROM sales_items WHERE order_id IS NULL
), owned AS (
    SELECT i.*, first(
               branch_id ORDER BY abs(epoch_us(i.received_at) - epoch_us(o.received_at)), branch_id
           ) AS branch_id
    FROM lines i LEFT JOIN sales_orders o ON o.order_id = i.order_id AND o.branch_id IS NOT NULL
    GROUP BY ALL
)
SELECT order_id, branch_id, channel, order_date, status, line_no, product_id, quantity, item_value,
       note, owned.received_at, product, branch, state, country
FROM owned LEFT JOIN ({CURRENT_ORDERS}) USING (order_id, branch_id)
LEFT JOIN products USING (product_id) LEFT JOIN branches USING (branch_id)
LEFT JOIN states USING (state_id) LEFT JOIN countries USING (country_id)
"""

RESTATEMENTS = """
WITH versions AS MATERIALIZED (
    SELECT branch_id, order_id, date_trunc('month', order_date)::DATE AS month, received_at,
           CASE WHEN status = 'Finalizado' THEN coalesce(order_total, 0) ELSE 0 END AS booked,
           row_number() OVER (ORDER BY received_at DESC, status, channel, order_date, order_total)
               AS age
    FROM sales_orders WHERE branch_id IS NOT NULL AND order_id IS NOT NULL
), months AS (
    SELECT DISTINCT branch_id, order_id, month AS month_start,
           month + INTERVAL 1 MONTH + INTERVAL 3 DAY AS close
    FROM versions WHERE month IS NOT NULL
), states AS (
    SELECT branch_id, order_id, month_start, bool_or(received_at < close) AS known,
           first(CASE WHEN month = month_start THEN booked END ORDER BY age)
               FILTER (received_at < close) AS at_close,
           first(CASE WHEN month = month_start THEN booked END ORDER BY age) AS today
    FROM months JOIN versions USING (branch_id, order_id) GROUP BY ALL
), changes AS (
    SELECT *, coalesce(today, 0) - coalesce(at_close, 0) AS change,
           NOT known AND count(at_close) OVER (PARTITION BY branch_id, order_id) = 0 AS late
    FROM states WHERE at_close IS NOT NULL OR today IS NOT NULL
)
SELECT branch_id, month_start, coalesce(sum(at_close), 0)::DECIMAL(28,2) AS reported,
       count(*) FILTER (late) AS late_orders,
       coalesce(sum(change) FILTER (late), 0)::DECIMAL(28,2) AS late_revenue,
       count(*) FILTER (NOT late AND change <> 0) AS corrected_orders,
       coalesce(sum(change) FILTER (NOT late), 0)::DECIMAL(28,2) AS corrections,
       coalesce(sum(today), 0)::DECIMAL(28,2) AS revenue
FROM changes GROUP BY ALL
"""

NET_SALES = f"""
SELECT year(order_date)::INT AS order_year, branch_id, branch, country, count(*) AS orders,
       sum(order_total)::DECIMAL(28,2) AS revenue,
       sum(round(delivery_fee, 2))::DECIMAL(28,2) AS delivery_fees,
       avg(order_total) AS average_order
FROM ({CURRENT_ORDERS}) LEFT JOIN branches USING (branch_id) LEFT JOIN states USING (state_id)
LEFT JOIN countries USING (country_id)
WHERE status = 'Finalizado' GROUP BY ALL
"""

PRODUCT_REVENUE = """
SELECT *, rank() OVER (ORDER BY revenue_as_unit_price DESC) AS revenue_rank
FROM (
    SELECT product_id, product, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
           round(coalesce(sum(item_value), 0), 2)::DECIMAL(28,2) AS revenue_as_line_total,
           round(coalesce(sum(quantity * item_value::DECIMAL(28,3)), 0), 2)::DECIMAL(28,2)
               AS revenue_as_unit_price
    FROM products LEFT JOIN (
        SELECT DISTINCT * EXCLUDE (received_at) FROM sales_items
        WHERE order_id IN (SELECT order_id FROM sales_orders WHERE status = 'Finalizado')
    ) USING (product_id)
    GROUP BY ALL
)
"""

ALLOCATED_TOTALS = """
WITH weights AS (
    SELECT order_id, product_id, branch_id, (order_total * 100)::HUGEINT AS cents,
           sum(quantity * (item_value * 1000)::HUGEINT) AS weight
    FROM (SELECT * FROM sales_orders QUALIFY count(*) OVER (PARTITION BY order_id) = 1)
    JOIN sales_items USING (order_id)
    WHERE order_total >= 0 AND product_id IS NOT NULL AND quantity > 0 AND item_value > 0
    GROUP BY order_id, product_id, branch_id, order_total
), shares AS (
    SELECT *, (cents * weight) // sum(weight) OVER (PARTITION BY order_id) AS share,
           (cents * weight) % sum(weight) OVER (PARTITION BY order_id) AS remainder
    FROM weights
)
SELECT order_id, product_id, branch_id, ((share + (
           row_number() OVER (PARTITION BY order_id ORDER BY remainder DESC, product_id)
           <= cents - sum(share) OVER (PARTITION BY order_id)
       )::INT)::DECIMAL(18,0) * 0.01)::DECIMAL(18,2) AS allocated
FROM shares
"""

DAILY_CLOSE = f"""
SELECT *, sum(revenue) OVER (
           PARTITION BY branch_id, date_trunc('month', order_date) ORDER BY order_date
       )::DECIMAL(28,2) AS month_to_date
FROM (
    SELECT branch_id, order_date, count(*) AS orders,
           count(*) FILTER (status = 'Finalizado') AS completed,
           count(*) FILTER (status = 'Pendente') AS pending,
           count(*) FILTER (status = 'Cancelado') AS cancelled,
           coalesce(sum(order_total) FILTER (status = 'Finalizado'), 0)::DECIMAL(28,2) AS revenue
    FROM ({CURRENT_ORDERS}) WHERE order_date IS NOT NULL GROUP BY ALL
)
"""

ROLLING_REVENUE = f"""
SELECT *, rank() OVER (PARTITION BY order_date ORDER BY revenue_28d DESC) AS chain_rank
FROM (
    SELECT d.branch_id, d.order_date, d.revenue,
           (sum(e.revenue) FILTER (e.order_date > d.order_date - 7))::DECIMAL(28,2) AS revenue_7d,
           sum(e.revenue)::DECIMAL(28,2) AS revenue_28d
    FROM {_DAILY_REVENUE} d JOIN {_DAILY_REVENUE} e
        ON e.branch_id = d.branch_id AND e.order_date BETWEEN d.order_date - 27 AND d.order_date
    GROUP BY d.branch_id, d.order_date, d.revenue
)
"""

REVENUE_ANOMALIES = f"""
WITH baselines AS (
    SELECT d.*, e.revenue::DECIMAL(32,4) AS earlier,
           median(e.revenue::DECIMAL(32,4)) OVER (PARTITION BY d.branch_id, d.order_date) AS middle
    FROM {_DAILY_REVENUE} d JOIN {_DAILY_REVENUE} e ON e.branch_id = d.branch_id
        AND d.order_date - e.order_date IN (7, 14, 21, 28, 35, 42, 49, 56)
), judged AS (
    SELECT branch_id, order_date, revenue, middle, median(abs(earlier - middle)) AS deviation
    FROM baselines GROUP BY ALL HAVING count(*) >= 6
)
SELECT branch_id, order_date, revenue, middle::DOUBLE AS expected, deviation::DOUBLE AS spread,
       if(revenue > middle, 'high', 'low') AS direction
FROM judged WHERE deviation > 0 AND abs(revenue - middle) > 5 * deviation
"""

PENDING_RESOLUTION = """
WITH openings AS (
    SELECT branch_id, order_id, min(received_at) AS opened FROM sales_orders
    WHERE status = 'Pendente' AND branch_id IS NOT NULL AND order_id IS NOT NULL GROUP BY ALL
), outcomes AS (
    SELECT p.*, status, received_at FROM openings p LEFT JOIN sales_orders o
        ON o.branch_id = p.branch_id AND o.order_id = p.order_id AND received_at >= opened
        AND status IN ('Finalizado', 'Cancelado')
    QUALIFY row_number() OVER (
        PARTITION BY p.branch_id, p.order_id ORDER BY received_at, status) = 1
)
SELECT branch_id, count(*) AS pending_orders, count(*) FILTER (status = 'Finalizado') AS completed,
       count(*) FILTER (status = 'Cancelado') AS cancelled,
       count(*) FILTER (status IS NULL) AS still_open,
       count(*) FILTER (status IS NULL
           AND opened + INTERVAL 168 HOUR < (SELECT max(received_at) FROM sales_orders)) AS overdue,
       avg(epoch_us(received_at) - epoch_us(opened)) / 3600e6 AS mean_hours
FROM outcomes GROUP BY branch_id
"""

MONTHLY_GROWTH = f"""
WITH months AS (
    SELECT country_id, date_trunc('month', order_date)::DATE AS month_start, country,
           sum(order_total)::DECIMAL(28,2) AS revenue
    FROM {COMPLETED_ROWS} {GEOGRAPHY} GROUP BY ALL
)
SELECT m.*, p.revenue AS previous_month, y.revenue AS previous_year,
       (m.revenue - p.revenue)::DOUBLE / nullif(p.revenue, 0)::DOUBLE AS month_growth,
       (m.revenue - y.revenue)::DOUBLE / nullif(y.revenue, 0)::DOUBLE AS year_growth
FROM months m
LEFT JOIN months p ON p.country_id = m.country_id
    AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.country_id = m.country_id
    AND y.month_start = m.month_start - INTERVAL 12 MONTH
"""

GEOGRAPHY_ROLLUP = f"""
WITH sold AS (SELECT *, year(order_date)::INT AS order_year FROM {COMPLETED_ROWS} {GEOGRAPHY})
SELECT * EXCLUDE (parent) REPLACE (revenue::DECIMAL(28,2) AS revenue),
       revenue::DOUBLE / nullif(parent, 0)::DOUBLE AS parent_share
FROM (
    SELECT order_year, 'branch' AS level, country_id, state_id, branch_id, branch AS name,
           count(*) AS orders, sum(order_total) AS revenue,
           sum(sum(order_total)) OVER (PARTITION BY order_year, state_id) AS parent
    FROM sold GROUP BY order_year, country_id, state_id, branch_id, branch
    UNION ALL
    SELECT order_year, 'state', country_id, state_id, NULL, state, count(*), sum(order_total),
           sum(sum(order_total)) OVER (PARTITION BY order_year, country_id)
    FROM sold GROUP BY order_year, country_id, state_id, state
    UNION ALL
    SELECT order_year, 'country', country_id, NULL, NULL, country, count(*), sum(order_total),
           sum(sum(order_total)) OVER (PARTITION BY order_year)
    FROM sold GROUP BY order_year, country_id, country
    UNION ALL
    SELECT order_year, 'chain', NULL, NULL, NULL, NULL, count(*), sum(order_total), NULL
    FROM sold GROUP BY order_year
)
"""

CHANNEL_STATUS_CUBE = """
SELECT grouping(order_year) = 1 AS all_years, grouping(channel) = 1 AS all_channels,
       grouping(status) = 1 AS all_statuses, order_year, channel, status, count(*) AS orders,
       sum(order_total)::DECIMAL(28,2) AS revenue,
       sum(round(delivery_fee, 2))::DECIMAL(28,2) AS delivery_fees,
       count(DISTINCT branch_id) AS branch_count
FROM (SELECT *, year(order_date)::INT AS order_year FROM sales_orders)
GROUP BY CUBE (order_year, channel, status) HAVING count(*) > 0
"""

TOP_PRODUCTS = f"""
SELECT branch_id, order_year, row_number() OVER (
           PARTITION BY branch_id, order_year ORDER BY revenue DESC, product_id)::INT AS position,
       product_id, product, units_sold, revenue
FROM (
    SELECT branch_id, order_year, product_id, product,
           coalesce(sum(quantity), 0)::BIGINT AS units_sold,
           coalesce(sum(item_value), 0)::DECIMAL(28,2) AS revenue
    FROM {SALES_ROWS} WHERE status = 'Finalizado' AND order_date IS NOT NULL GROUP BY ALL
)
QUALIFY position <= 5
"""

ABC_CLASSES = """
SELECT branch_id, product_id, revenue, running::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN running - revenue < 0.80 * total THEN 'A'
            WHEN running - revenue < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, sum(revenue) OVER (PARTITION BY branch_id) AS total,
           sum(revenue) OVER (PARTITION BY branch_id ORDER BY revenue DESC, product_id) AS running
    FROM (
        SELECT branch_id, product_id, sum(round(item_value, 2))::DECIMAL(28,2) AS revenue
        FROM sales_orders JOIN sales_items USING (order_id)
        WHERE status = 'Finalizado' AND branch_id IS NOT NULL AND product_id IS NOT NULL
        GROUP BY ALL HAVING revenue > 0
    )
)
"""

NOTE_REQUESTS = r"""
SELECT product_id, row_number() OVER (
           PARTITION BY product_id ORDER BY line_count DESC, request)::INT AS position,
       request, line_count
FROM (
    SELECT product_id, request, count(*) AS line_count
    FROM (
        SELECT product_id, unnest(list_distinct(list_transform(
                   regexp_split_to_array(lower(nfc_normalize(note)), '[,;]'),
                   lambda piece: trim(regexp_replace(piece, '[ \t\r\n]+', ' ', 'g'), ' ')
               ))) AS request
        FROM sales_items WHERE product_id IS NOT NULL
    )
    WHERE request NOT IN ('', '--') GROUP BY ALL
)
QUALIFY position <= 3
"""

PRODUCT_PAIRS = f"""
WITH members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS held FROM {_BASKET_MEMBERS})
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS baskets,
       count(*) / a.held AS confidence,
       count(*) / a.held / (b.held / (SELECT count(DISTINCT order_id) FROM members)) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.held, b.held HAVING count(*) >= 5
"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE members AS {_BASKET_MEMBERS},
everything AS (SELECT count(DISTINCT order_id) AS total FROM members),
holders(order_id, ids, baskets) AS (
    SELECT DISTINCT order_id, []::BIGINT[], 0::BIGINT FROM members
    UNION ALL
    SELECT order_id, longer, count(*) OVER (PARTITION BY longer) AS baskets
    FROM (
        SELECT order_id, list_append(ids, product_id) AS longer
        FROM holders JOIN members USING (order_id) WHERE len(ids) = 0 OR product_id > ids[-1]
    ), everything
    QUALIFY baskets >= 10 AND baskets * 1000 >= total
)
SELECT DISTINCT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, baskets,
       baskets / total AS support
FROM holders, everything WHERE len(ids) > 0
"""

DELIVERY_RETENTION = f"""
SELECT *, first(customers) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cohort_size,
       customers / cohort_size AS retention
FROM (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
           count(DISTINCT (branch_id, address)) AS customers
    FROM (
        SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY branch_id, address))::DATE
            AS cohort_month
        FROM {ADDRESSED_ROWS}
        WHERE status = 'Finalizado' AND branch_id IS NOT NULL AND order_date IS NOT NULL
    )
    GROUP BY ALL
)
"""

EXACT_DELIVERY_REACH = f"""
SELECT country_id, period, count(*) AS deliveries, count(DISTINCT address) AS addresses
FROM (
    SELECT country_id, address,
           unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS period
    FROM {ADDRESSED_ROWS} {GEOGRAPHY} WHERE order_date IS NOT NULL
)
GROUP BY ALL
"""

FREQUENT_ADDRESSES = f"""
SELECT address, count(*) AS orders, (sum(count(*)) OVER ())::BIGINT AS total_deliveries
FROM {ADDRESSED_ROWS} GROUP BY address QUALIFY orders * 2000 >= total_deliveries
"""

RESTATED_MARTS = f"""
WITH rated AS MATERIALIZED (
    SELECT s.*, rate::DECIMAL(19,6) AS rate FROM {SALES_ROWS} s
    LEFT JOIN (
        SELECT *, lead(valid_from) OVER (PARTITION BY country_id ORDER BY valid_from) AS valid_to
        FROM (SELECT DISTINCT country_id, valid_from, rate FROM exchange_rates WHERE rate > 0)
    ) r ON s.country_id = r.country_id AND order_date >= valid_from
       AND order_date < coalesce(valid_to, DATE 'infinity')
), amounts AS (
    SELECT 'product' AS mart, product, NULL::INT AS order_year, NULL::VARCHAR AS branch,
           NULL::VARCHAR AS country, item_value AS amount, rate
    FROM rated
    UNION ALL SELECT 'country', NULL, NULL, NULL, country, order_total, rate FROM rated
    UNION ALL SELECT 'year_branch', NULL, order_year, branch, country, order_total, rate FROM rated
)
SELECT mart, product, order_year, branch, country, count(*) AS sales,
       sum(amount)::DECIMAL(28,2) AS booked_revenue,
       round(sum(amount * rate), 2)::DECIMAL(28,2) AS revenue,
       count(*) - count(rate) AS unconverted_sales
FROM amounts GROUP BY ALL
"""
