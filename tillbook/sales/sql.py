"""DuckDB SQL reference implementations of the sales queries, used to verify results in tests.

Each query references the input tables by name. The SQL fragments are shared with the
`sql` modules of the other packages.
"""

GEOGRAPHY = """
    JOIN branches USING (branch_id) JOIN states USING (state_id) JOIN countries USING (country_id)
"""

SALES_ROWS = f"""(
    SELECT * EXCLUDE (received_at, item_value), round(item_value, 2) AS item_value,
           year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
           concat_ws('-', order_id, line_no, order_date) AS uid,
           o.received_at AS header_at, i.received_at AS line_at
    FROM sales_orders o JOIN sales_items i USING (order_id) JOIN products USING (product_id)
    {GEOGRAPHY}
)"""

COMPLETED_ROWS = """(
    SELECT * FROM sales_orders
    WHERE status = 'Finalizado' AND branch_id IS NOT NULL AND order_date IS NOT NULL
      AND order_total IS NOT NULL
)"""

DEMAND_ROWS = """(
    SELECT branch_id, product_id, order_date, quantity, item_value
    FROM sales_orders JOIN sales_items USING (order_id)
    WHERE status = 'Finalizado' AND quantity > 0 AND product_id IS NOT NULL
      AND branch_id IS NOT NULL AND order_date IS NOT NULL
)"""

ADDRESSED_ROWS = r"""(
    SELECT *, trim(regexp_replace(lower(delivery_address), '[ \t\r\n]+', ' ', 'g'), ' ') AS address
    FROM sales_orders WHERE address NOT IN ('', '--')
)"""

LATEST_EXPORT = """(
    SELECT DISTINCT branch_id, branch, state_id FROM branch_exports
    WHERE export_date = (SELECT max(export_date) FROM branch_exports)
)"""

ORDER_STATUS_COUNTS = """
SELECT count(*) AS orders,
       count(*) FILTER (status = 'Finalizado') AS completed,
       count(*) FILTER (status = 'Pendente') AS pending,
       count(*) FILTER (status = 'Cancelado') AS cancelled
FROM sales_orders
"""

SALES_BY_PRODUCT = f"""
SELECT *, row_number() OVER (ORDER BY units_sold DESC NULLS LAST, product NULLS LAST) AS position
FROM (
    SELECT product, sum(quantity)::BIGINT AS units_sold, sum(item_value)::DECIMAL(28,2) AS revenue
    FROM {SALES_ROWS} GROUP BY product
)
ORDER BY position
"""

SALES_BY_COUNTRY = f"""
SELECT country, count(*) AS sales, sum(order_total)::DECIMAL(28,2) AS revenue
FROM {SALES_ROWS} GROUP BY country
"""

SALES_BY_YEAR_BRANCH = f"""
SELECT *, row_number() OVER (
           ORDER BY order_year DESC NULLS LAST, revenue DESC NULLS LAST,
                    branch NULLS LAST, country NULLS LAST) AS position
FROM (
    SELECT order_year, branch, country, count(*) AS sales,
           sum(order_total)::DECIMAL(28,2) AS revenue
    FROM {SALES_ROWS} GROUP BY ALL
)
ORDER BY position
"""

CURRENT_ORDERS = """
SELECT *, count(*) OVER pair AS versions, min(received_at) OVER pair AS first_received_at
FROM sales_orders
WHERE branch_id IS NOT NULL AND order_id IS NOT NULL
WINDOW pair AS (PARTITION BY branch_id, order_id)
QUALIFY row_number() OVER (
    PARTITION BY branch_id, order_id
    ORDER BY received_at DESC, status NULLS LAST, channel NULLS LAST, order_date NULLS LAST,
             order_total NULLS LAST, delivery_address NULLS LAST, delivery_fee NULLS LAST) = 1
"""

BRANCH_HISTORY = """
WITH dumps AS (
    SELECT export_date, row_number() OVER (ORDER BY export_date) AS dump_no
    FROM (SELECT DISTINCT export_date FROM branch_exports)
), listed AS (
    SELECT *, dump_no - row_number() OVER (
                  PARTITION BY branch_id, branch, state_id ORDER BY dump_no) AS run
    FROM (SELECT DISTINCT * FROM branch_exports) JOIN dumps USING (export_date)
), runs AS (
    SELECT branch_id, branch, state_id, min(export_date) AS valid_from, max(dump_no) AS last_dump
    FROM listed GROUP BY branch_id, branch, state_id, run
)
SELECT branch_id, row_number() OVER (PARTITION BY branch_id ORDER BY valid_from)::INT AS version_no,
       branch, state_id, valid_from, export_date AS valid_to
FROM runs LEFT JOIN dumps ON dump_no = last_dump + 1
"""

SALES_BY_STATE_AS_OF = f"""
SELECT year(order_date)::INT AS order_year, e.state_id, state, count(*) AS orders,
       sum(order_total)::DECIMAL(28,2) AS revenue, count(DISTINCT o.branch_id) AS branch_count
FROM {COMPLETED_ROWS} o
ASOF LEFT JOIN (SELECT DISTINCT * FROM branch_exports) e
    ON o.branch_id = e.branch_id AND o.order_date >= e.export_date
LEFT JOIN states s ON s.state_id = e.state_id
GROUP BY ALL
"""
