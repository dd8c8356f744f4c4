"""DuckDB SQL fragments that parse and validate the nightly files, for use in test queries."""

from tillbook.schemas import ITEMS, ORDERS

# Expected header and column formats for each kind of file.
_KINDS = f"""(VALUES
    ('order', '{ORDERS.header_line}', ['id', 'id', '', 'date', '2', '', '3', '']),
    ('item', '{ITEMS.header_line}', ['id', 'count', 'id', 'count', '3', ''])
) kinds(kind, header, types)"""

DROP_LINES = rf"""(
    SELECT * EXCLUDE (lines), unnest(lines) AS raw_text,
           generate_subscripts(lines, 1)::INT AS file_line,
           coalesce(lower(lines[1]) = lower(header) AND strlen(lines[1]) = strlen(header), false)
               AS readable
    FROM (
        SELECT * EXCLUDE (content), string_split(
                   replace(regexp_replace(content, '^\x{{FEFF}}', ''), e'\r\n', e'\n'), e'\n'
               ) AS lines
        FROM drop_files
    ) LEFT JOIN {_KINDS} USING (kind)
)"""

FIELD_IS_VALID = """field IS NULL OR CASE types[n]
    WHEN '' THEN true
    WHEN 'id' THEN regexp_full_match(field, '[0-9]{1,18}')
    WHEN 'count' THEN regexp_full_match(field, '-?[0-9]{1,9}')
    WHEN '2' THEN regexp_full_match(field, '-?[0-9]{1,9}([.][0-9]{1,2})?')
    WHEN '3' THEN regexp_full_match(field, '-?[0-9]{1,9}([.][0-9]{1,3})?')
    ELSE regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         AND coalesce(try_cast(field AS DATE) >= DATE '1900-01-01', false)
END"""

DROP_RECORDS = f"""(
    SELECT *, CASE
        WHEN array_to_string(cells, '') <> raw_text || ',' OR len(cells) <> len(types) THEN 'shape'
        WHEN NOT list_bool_and(list_transform(fields, lambda field, n: {FIELD_IS_VALID}))
            THEN 'value' END AS fault
    FROM (
        SELECT *, regexp_extract_all(raw_text || ',', '("([^"]|"")*"|[^,"]*),') AS cells,
               list_transform(cells, lambda cell: nullif(
                   CASE WHEN cell[1] = '"' THEN replace(cell[2:-3], '""', '"') ELSE cell[:-2] END,
                   '')) AS fields
        FROM {DROP_LINES} WHERE readable AND file_line > 1 AND raw_text <> ''
    )
)"""

ORDER_RECORDS = f"""(
    SELECT file_id, file_line, branch_id AS sender_id, try_cast(fields[1] AS BIGINT) AS branch_id,
           try_cast(fields[2] AS BIGINT) AS order_id, fields[3] AS channel,
           try_cast(fields[4] AS DATE) AS order_date,
           try_cast(fields[5] AS DECIMAL(12,2)) AS order_total, fields[6] AS delivery_address,
           try_cast(fields[7] AS DECIMAL(12,3)) AS delivery_fee, fields[8] AS status, received_at
    FROM {DROP_RECORDS} WHERE kind = 'order' AND fault IS NULL
)"""

ITEM_RECORDS = f"""(
    SELECT file_id, file_line, branch_id AS sender_id, received_at,
           try_cast(fields[1] AS BIGINT) AS order_id, try_cast(fields[2] AS INT) AS line_no,
           try_cast(fields[3] AS BIGINT) AS product_id, try_cast(fields[4] AS INT) AS quantity,
           try_cast(fields[5] AS DECIMAL(12,3)) AS item_value, fields[6] AS note
    FROM {DROP_RECORDS} WHERE kind = 'item' AND fault IS NULL
)"""
