"""Reference DuckDB SQL for the data quality checks, used to compute expected results in tests."""

from tillbook import schemas
from tillbook.sales.sql import ADDRESSED_ROWS, GEOGRAPHY
from tillbook.sources.sql import DROP_LINES, DROP_RECORDS

INVALID_ORDERS = """
SELECT branch_id, order_id, order_date, order_total, status, received_at, concat_ws(',',
           CASE WHEN order_id IS NULL THEN 'order_id' END,
           CASE WHEN branch_id IS NULL OR branch_id NOT IN (SELECT branch_id FROM branches)
               THEN 'branch' END,
           CASE WHEN order_date IS NULL OR order_date > received_at::DATE THEN 'date' END,
           CASE WHEN order_total IS NULL OR order_total < 0 THEN 'total' END,
           CASE WHEN delivery_fee < 0 OR (delivery_fee > 0 AND channel = 'Balcão') THEN 'fee' END,
           CASE WHEN status IS NULL OR status NOT IN ('Finalizado', 'Pendente', 'Cancelado')
               THEN 'status' END) AS faults
FROM sales_orders WHERE faults <> ''
"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{schema.name}' AS table_name, '{field.name}' AS column_name,
           coalesce(sum(n), 0)::BIGINT AS row_count,
           coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count, count(v) AS distinct_count,
           coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count,
           {"max(length(v))" if field.type == schemas.TEXT else "NULL"}::INT AS max_length
    FROM (SELECT {field.name} AS v, count(*) AS n FROM {schema.name} GROUP BY v)
    """ for schema in schemas.FACTS for field in schema.fields)

ORPHAN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{check_name}' AS check_name, {join_key}::VARCHAR AS key_value, count(*) AS row_count
    FROM {table} ANTI JOIN {referenced_table} USING ({join_key}) GROUP BY {join_key}
    """
    for check_name, table, join_key, referenced_table in (
        ("order_lines", "sales_orders", "order_id", "sales_items"),
        ("line_order", "sales_items", "order_id", "sales_orders"),
        ("line_product", "sales_items", "product_id", "products"),
        ("order_branch", "sales_orders", "branch_id", "branches"),
        ("branch_state", "branches", "state_id", "states"),
        ("state_country", "states", "country_id", "countries"),
    )
)

REUSED_ORDER_IDS = """
SELECT order_id, branch_count, header_rows, line_rows, header_rows * line_rows AS joined_rows,
       first_date, last_date
FROM (
    SELECT order_id, count(DISTINCT branch_id) AS branch_count, count(*) AS header_rows,
           (SELECT count(*) FROM sales_items i WHERE i.order_id = o.order_id) AS line_rows,
           min(order_date) AS first_date, max(order_date) AS last_date
    FROM sales_orders o WHERE order_id IS NOT NULL GROUP BY order_id HAVING branch_count > 1
)
"""

UID_COLLISIONS = """
SELECT concat_ws('-', order_id, line_no, order_date) AS uid, count(*) AS pair_count,
       count(DISTINCT branch_id) AS branch_count, count(DISTINCT product_id) AS product_count
FROM sales_orders JOIN sales_items USING (order_id)
GROUP BY uid HAVING pair_count > 1
"""

REVENUE_INFLATION = f"""
SELECT country, count(*) AS header_rows, count(*) FILTER (weight = 0) AS headers_lost,
       sum(total)::DECIMAL(28,2) AS header_revenue, sum(weight)::BIGINT AS mart_sales,
       sum(total * weight)::DECIMAL(28,2) AS mart_revenue,
       mart_revenue::DOUBLE / nullif(header_revenue, 0)::DOUBLE AS inflation
FROM (
    SELECT country, coalesce(order_total, 0) AS total, (
               SELECT count(*) FROM sales_items i JOIN products USING (product_id)
               WHERE i.order_id = o.order_id) AS weight
    FROM sales_orders o {GEOGRAPHY}
)
GROUP BY country
"""

CONSOLIDATION_FUNNEL = """
WITH with_lines AS (SELECT * FROM sales_orders JOIN sales_items USING (order_id)),
with_product AS (SELECT * FROM with_lines JOIN products USING (product_id)),
with_branch AS (SELECT * FROM with_product JOIN branches USING (branch_id)),
with_state AS (SELECT * FROM with_branch JOIN states USING (state_id)),
with_country AS (SELECT * FROM with_state JOIN countries USING (country_id)),
steps(step, joined, sales, amount) AS (
    SELECT 1, 'lines', count(*), sum(round(item_value, 2)) FROM with_lines
    UNION ALL SELECT 2, 'product', count(*), sum(round(item_value, 2)) FROM with_product
    UNION ALL SELECT 3, 'branch', count(*), sum(round(item_value, 2)) FROM with_branch
    UNION ALL SELECT 4, 'state', count(*), sum(round(item_value, 2)) FROM with_state
    UNION ALL SELECT 5, 'country', count(*), sum(round(item_value, 2)) FROM with_country
)
SELECT step, joined, sales, coalesce(amount, 0)::DECIMAL(28,2) AS item_revenue,
       lag(sales, 1, sales) OVER in_turn - sales AS sales_lost,
       (lag(item_revenue, 1, item_revenue) OVER in_turn - item_revenue)::DECIMAL(28,2)
           AS item_revenue_lost
FROM steps WINDOW in_turn AS (ORDER BY step)
"""

LINE_OWNERSHIP = """
WITH lines AS MATERIALIZED (SELECT *, row_number() OVER () AS line FROM sales_items)
SELECT i.order_id, line_no, product_id, quantity, i.received_at,
       first(branch_id ORDER BY abs(epoch_us(i.received_at) - epoch_us(o.received_at)), branch_id)
           AS branch_id,
       min(abs(epoch_us(i.received_at) - epoch_us(o.received_at))) // 1000000 AS gap_seconds,
       count(DISTINCT branch_id) AS candidate_branches
FROM lines i LEFT JOIN sales_orders o ON o.order_id = i.order_id AND o.branch_id IS NOT NULL
GROUP BY line, i.order_id, line_no, product_id, quantity, i.received_at
"""

TOTAL_RECONCILIATION = """
WITH tested AS (
    SELECT branch_id,
           abs(sum(item_value) + coalesce(delivery_fee, 0) - order_total) <= 0.01 AS by_line,
           abs(sum(quantity * item_value::DECIMAL(28,3)) + coalesce(delivery_fee, 0) - order_total)
               <= 0.01 AS by_unit
    FROM (SELECT * FROM sales_orders QUALIFY count(*) OVER (PARTITION BY order_id) = 1)
    JOIN sales_items USING (order_id)
    WHERE order_total IS NOT NULL
    GROUP BY order_id, branch_id, order_total, delivery_fee
    HAVING count(quantity) = count(*) AND count(item_value) = count(*)
)
SELECT branch_id, count(*) AS tested, count(*) FILTER (by_line AND by_unit) AS fits_both,
       count(*) FILTER (by_line AND NOT by_unit) AS only_line_total,
       count(*) FILTER (by_unit AND NOT by_line) AS only_unit_price,
       count(*) FILTER (NOT by_line AND NOT by_unit) AS fits_neither,
       CASE WHEN only_line_total > only_unit_price THEN 'line_total'
            WHEN only_line_total < only_unit_price THEN 'unit_price' ELSE 'undecided' END AS reading
FROM tested GROUP BY branch_id
"""

ITEM_VALUE_OUTLIERS = """
SELECT order_id, line_no, product_id, item_value, received_at, usual::DOUBLE AS usual_value
FROM (
    SELECT *, median(item_value::DECIMAL(18,4)) OVER same AS usual, count(*) OVER same AS n
    FROM sales_items WHERE quantity = 1 AND product_id IS NOT NULL AND item_value IS NOT NULL
    WINDOW same AS (PARTITION BY product_id, date_trunc('month', received_at))
)
WHERE n >= 10 AND usual > 0 AND (item_value > 3 * usual OR 3 * item_value < usual)
"""

FILE_MANIFEST = f"""
SELECT file_id, readable, records,
       (SELECT count(*) FROM {DROP_RECORDS} r WHERE r.file_id = f.file_id AND fault IS NULL)
           AS well_formed,
       if(business_date IS NULL, NULL, greatest(received_at::DATE - business_date - 1, 0))::INT
           AS days_late,
       nullif(first(file_id) OVER (
           PARTITION BY branch_id, kind, business_date, content ORDER BY received_at, file_id
       ), file_id) AS copy_of
FROM drop_files f JOIN (
    SELECT file_id, readable, count(*) FILTER (file_line > 1 AND raw_text <> '') AS records
    FROM {DROP_LINES} GROUP BY ALL
) USING (file_id)
"""

MISSING_DROPS = """
WITH calendar AS (
    SELECT unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))::DATE
        AS business_date
    FROM drop_files
), missing AS (
    SELECT *, business_date - row_number() OVER (
                  PARTITION BY branch_id, kind ORDER BY business_date)::INT AS run
    FROM (SELECT * FROM branches, calendar, (VALUES ('order'), ('item')) kinds(kind))
    ANTI JOIN drop_files USING (branch_id, kind, business_date)
)
SELECT branch_id, kind, min(business_date) AS first_day, max(business_date) AS last_day,
       count(*)::INT AS days, branch
FROM missing GROUP BY branch_id, kind, branch, run
"""

ARRIVAL_DELAYS = """
SELECT branch_id, count(*) FILTER (delay >= 0) AS orders, count(*) FILTER (delay < 0) AS misdated,
       count(*) FILTER (delay > 1) AS late_orders,
       (list(delay ORDER BY delay) FILTER (delay >= 0))[(orders * 50 + 99) // 100] AS median_days,
       (list(delay ORDER BY delay) FILTER (delay >= 0))[(orders * 95 + 99) // 100] AS p95_days,
       max(delay) FILTER (delay >= 0) AS max_days
FROM (
    SELECT branch_id, (min(received_at)::DATE - order_date)::INT AS delay FROM sales_orders
    WHERE branch_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY branch_id, order_id, order_date
)
GROUP BY branch_id
"""

ADDRESS_COUNTS = f"""
SELECT branch_id, address, count(*) AS orders FROM {ADDRESSED_ROWS}
WHERE branch_id IS NOT NULL GROUP BY ALL
"""
