"""SQL building blocks shared by the DuckDB statements of the plans.

They state the cleaning rules declaratively over views named after the
feeds (crate_orders, invoice_docs, deliveries) and are used by the tests to
check the Spark plans.
"""

# Parsed order date: exactly dd.MM.yy forming a real day of year 20yy.
ORDER_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{2}}') "
    "THEN try_cast('20' || substr({c}, 7, 2) || '-' || substr({c}, 4, 2) || '-' || substr({c}, 1, 2) AS DATE) END"
)


def order_date_sql(c: str) -> str:
    return ORDER_DATE_SQL.format(c=c)


# Amount in cents: trimmed text that is an optionally signed decimal number.
AMOUNT_SQL = (
    "CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+(\\.[0-9]+)?') "
    "THEN CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DECIMAL(28,8)) END"
)


def amount_sql(c: str) -> str:
    return AMOUNT_SQL.format(c=c)


# Contact checks on every order line.
CONTACT_CHECKS_CTE = r"""
contact_repaired AS (
    SELECT *, replace(regexp_replace(contact_data, '^"|"$', '', 'g'), '""', '"') AS contact_data_2
    FROM crate_orders
),
contact_checked AS (
    SELECT *,
        CASE WHEN regexp_matches(contact_data_2, '^\[(?s:.*)\]') THEN 1 ELSE 0 END AS right_format,
        CASE WHEN contact_data_2 IS NOT NULL AND NOT regexp_matches(contact_data_2, '^\[(?s:.*)\]') THEN 'Bad format'
             WHEN contact_data_2 LIKE '%NULL%' OR contact_data_2 IS NULL THEN 'Null contact_data'
             ELSE '' END AS bad_format_reason,
        CASE WHEN regexp_matches(contact_data_2, '^\[(?s:.*)\]') AND json_valid(contact_data_2)
                  AND json_type(contact_data_2) = 'ARRAY' THEN contact_data_2 END AS contacts_json
    FROM contact_repaired
)"""

# Clean orders: one row per line and contact, placeholders for missing fields.
CLEAN_ORDERS_CTE = CONTACT_CHECKS_CTE + r""",
contact_elements AS (
    SELECT c.*, e.value AS contact
    FROM contact_checked c, json_each(c.contacts_json) e
    UNION ALL
    SELECT c.*, NULL AS contact FROM contact_checked c WHERE c.right_format = 0
),
clean_orders AS (
    SELECT order_id, date, company_id, company_name, crate_type, salesowners, contact_data_2,
        right_format, bad_format_reason,
        coalesce(json_extract_string(contact, '$.contact_name'), 'John') AS contact_name,
        coalesce(json_extract_string(contact, '$.contact_surname'), 'Doe') AS contact_surname,
        coalesce(json_extract_string(contact, '$.city'), 'Unknown') AS city,
        coalesce(json_extract_string(contact, '$.cp'), 'UNK00') AS cp,
        received_at, source_file
    FROM contact_elements
)"""

# Invoices: one row per element of data.invoices of each valid document.
INVOICES_CTE = r"""
readable_docs AS (
    SELECT doc_id, file_name, received_at, body FROM invoice_docs
    WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
),
invoice_elements AS (
    SELECT d.doc_id, d.file_name, d.received_at, CAST(e.key AS BIGINT) AS position, e.value AS inv
    FROM readable_docs d, json_each(json_extract(d.body, '$.data.invoices')) e
    WHERE json_type(json_extract(d.body, '$.data.invoices')) = 'ARRAY'
),
invoices AS (
    SELECT json_extract_string(inv, '$.id') AS id,
        json_extract_string(inv, '$.orderId') AS orderId,
        json_extract_string(inv, '$.companyId') AS companyId,
        json_extract_string(inv, '$.grossValue') AS grossValue,
        json_extract_string(inv, '$.vat') AS vat,
        doc_id, file_name, received_at, position
    FROM invoice_elements
)"""

# Owner occurrences of a relation with a salesowners column: one row per
# listed name with its 1-based position; a NULL list gives no rows.
def owners_cte(source: str, name: str = "owner_rows") -> str:
    return f"""
{name}_lists AS (
    SELECT *, string_split(salesowners, ', ') AS owner_list FROM {source} WHERE salesowners IS NOT NULL
),
{name} AS (
    SELECT l.*, CAST(u.i AS INTEGER) AS position, l.owner_list[u.i] AS salesowner,
        CAST(list_position(l.owner_list, l.owner_list[u.i]) AS INTEGER) AS rank
    FROM {name}_lists l, range(1, len(l.owner_list) + 1) AS u(i)
)"""
