"""Staged-feed, audit and per-batch classification queries stated in SQL.

Each constant is a complete DuckDB statement over the staged tables (views
named after them); most reuse the common table expressions of
:data:`martforge.plans.mart_sql.STAR_MART`.  They state what the jobs in
:mod:`martforge.jobs` return, for tests.
"""

from martforge.plans.mart_sql import STAR_MART

_ALL_BATCHES = """(SELECT batchid FROM stg_sales UNION SELECT batchid FROM stg_customers
  UNION SELECT batchid FROM stg_products UNION SELECT batchid FROM stg_employees
  UNION SELECT batchid FROM stg_cities UNION SELECT batchid FROM stg_countries
  UNION SELECT batchid FROM stg_categories)"""

_SALES_TYPED_ALL = """SELECT salesid, salespersonid, customerid, productid, quantity,
    CASE WHEN discount IS NULL OR discount = '' THEN CAST(0 AS DECIMAL(6,2))
         ELSE TRY_CAST(discount AS DECIMAL(6,2)) END AS discount,
    TRY_CAST(replace(totalprice, ',', '') AS DECIMAL(18,2)) AS totalprice,
    CASE WHEN regexp_full_match(salesdate, '[0-9]{8}') THEN CAST(TRY_STRPTIME(salesdate, '%Y%m%d') AS DATE) END AS salesdate,
    transactionnumber, batchid FROM stg_sales"""

_PRODUCTS_TYPED_ALL = r"""SELECT productid, productname, TRY_CAST(replace(price, ',', '') AS DECIMAL(18,2)) AS price,
    categoryid, class,
    CASE WHEN regexp_full_match(modifydate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
         THEN TRY_CAST(modifydate AS TIMESTAMP) END AS modifydate,
    resistant,
    CASE WHEN lower(isallergic) = 'true' THEN TRUE WHEN lower(isallergic) = 'false' THEN FALSE END AS isallergic,
    vitalitydays, batchid FROM stg_products"""

PARSE_COMPACT_DATE_SQL = """SELECT salesdate,
  CASE WHEN regexp_full_match(salesdate, '[0-9]{8}') THEN CAST(TRY_STRPTIME(salesdate, '%Y%m%d') AS DATE) END AS parsed,
  count(*) AS n_rows FROM stg_sales WHERE salesdate IS NOT NULL GROUP BY salesdate"""

DEFAULT_DISCOUNT_SQL = """SELECT discount,
  CASE WHEN discount IS NULL OR discount = '' THEN CAST(0 AS DECIMAL(6,2)) ELSE TRY_CAST(discount AS DECIMAL(6,2)) END AS value,
  count(*) AS n_rows FROM stg_sales GROUP BY discount"""

CLEAN_PRICE_SQL = """SELECT price, TRY_CAST(replace(price, ',', '') AS DECIMAL(18,2)) AS value, count(*) AS n_rows
  FROM stg_products WHERE price IS NOT NULL GROUP BY price"""

BATCH_FILTER_SQL = "SELECT * FROM stg_sales WHERE batchid = DATE '2024-02-01'"

CONFORM_TYPES_SQL = _PRODUCTS_TYPED_ALL

ONE_PER_KEY_SQL = f"""SELECT * FROM ({_SALES_TYPED_ALL}) WHERE salesid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY batchid, salesid ORDER BY
    salespersonid ASC NULLS LAST, customerid ASC NULLS LAST, productid ASC NULLS LAST, quantity ASC NULLS LAST,
    discount ASC NULLS LAST, totalprice ASC NULLS LAST, salesdate ASC NULLS LAST, transactionnumber ASC NULLS LAST) = 1"""

LATEST_PER_KEY_SQL = f"""SELECT * FROM ({_PRODUCTS_TYPED_ALL}) WHERE productid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY batchid, productid
    ORDER BY modifydate DESC NULLS FIRST, productname ASC NULLS LAST, price ASC NULLS LAST,
             categoryid ASC NULLS LAST, class ASC NULLS LAST, resistant ASC NULLS LAST,
             isallergic ASC NULLS LAST, vitalitydays ASC NULLS LAST) = 1"""

CUSTOMER_GEO_LOOKUP_SQL = STAR_MART + """SELECT c.customerid, c.firstname, c.middleinitial, c.lastname, c.address,
  c.cityid, ci.cityname, ci.zipcode, co.countryid, co.countryname, co.countrycode, c.batchid
  FROM stg_customers c
  LEFT JOIN city1 ci ON ci.batchid = c.batchid AND ci.cityid = c.cityid
  LEFT JOIN country1 co ON co.batchid = c.batchid AND co.countryid = ci.countryid
  WHERE c.customerid IS NOT NULL"""

EMPLOYEE_GEO_LOOKUP_SQL = STAR_MART + """SELECT e.employeeid, e.cityid, e.batchid, ci.cityname, ci.countryid,
  co.countryname, co.countrycode
  FROM stg_employees e
  LEFT JOIN city1 ci ON ci.batchid = e.batchid AND ci.cityid = e.cityid
  LEFT JOIN country1 co ON co.batchid = e.batchid AND co.countryid = ci.countryid
  WHERE e.employeeid IS NOT NULL"""

PRODUCT_CATEGORY_LOOKUP_SQL = STAR_MART + """SELECT p.productid, p.categoryid, p.batchid, n.categoryname
  FROM stg_products p
  LEFT JOIN (SELECT b.batchid, (SELECT max(c.batchid) FROM stg_categories c WHERE c.batchid <= b.batchid) AS cb
             FROM (SELECT DISTINCT batchid FROM stg_products) b) m ON m.batchid = p.batchid
  LEFT JOIN cat_names n ON n.batchid = m.cb AND n.categoryid = p.categoryid
  WHERE p.productid IS NOT NULL"""

_RULES = [
    ("stg_sales", "sales", "salesid", "not_null", None),
    ("stg_sales", "sales", "transactionnumber", "max_length", 255),
    ("stg_sales", "sales", "discount", "fits", None),
    ("stg_customers", "customers", "customerid", "not_null", None),
    ("stg_customers", "customers", "firstname", "max_length", 100),
    ("stg_customers", "customers", "lastname", "max_length", 100),
    ("stg_customers", "customers", "middleinitial", "max_length", 5),
    ("stg_employees", "employee", "employeeid", "not_null", None),
    ("stg_employees", "employee", "firstname", "max_length", 100),
    ("stg_employees", "employee", "lastname", "max_length", 100),
    ("stg_employees", "employee", "middleinitial", "max_length", 5),
    ("stg_employees", "employee", "gender", "max_length", 3),
    ("stg_products", "products", "productid", "not_null", None),
    ("stg_products", "products", "productname", "max_length", 50),
    ("stg_products", "products", "class", "max_length", 25),
    ("stg_products", "products", "resistant", "max_length", 25),
    ("stg_products", "products", "vitalitydays", "max_length", 10),
    ("stg_categories", "categories", "categoryid", "not_null", None),
    ("stg_categories", "categories", "categoryname", "max_length", 255),
    ("stg_cities", "cities", "cityid", "not_null", None),
    ("stg_cities", "cities", "cityname", "max_length", 100),
    ("stg_cities", "cities", "zipcode", "max_length", 10),
    ("stg_countries", "countries", "countryid", "not_null", None),
    ("stg_countries", "countries", "countryname", "max_length", 100),
    ("stg_countries", "countries", "countrycode", "max_length", 5),
]


def _rule_sql(stored, table, column, kind, limit):
    if kind == "not_null":
        cond = f"{column} IS NULL"
    elif kind == "max_length":
        cond = f"length({column}) > {limit}"
    else:
        cond = f"{column} IS NOT NULL AND {column} <> '' AND TRY_CAST({column} AS DECIMAL(6,2)) IS NULL"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS rule, "
            f"count(*) FILTER (WHERE {cond}) AS violations FROM {stored}")


CHECK_DOMAIN_SQL = "\nUNION ALL ".join(_rule_sql(*r) for r in _RULES)

DOMAIN_VIOLATIONS_BY_BATCH_SQL = "\nUNION ALL ".join(
    _rule_sql(*r).replace("SELECT ", "SELECT batchid, ", 1) + " GROUP BY batchid" for r in _RULES
)

STAGED_COUNTS_BY_BATCH_SQL = "\nUNION ALL ".join(
    f"""SELECT batchid, '{t}' AS table_name, count(*) AS rows, count(DISTINCT {k}) AS keys,
      count(*) FILTER (WHERE {k} IS NULL) AS null_keys FROM {t} GROUP BY batchid"""
    for t, k in [("stg_sales", "salesid"), ("stg_customers", "customerid"), ("stg_products", "productid"),
                 ("stg_employees", "employeeid"), ("stg_cities", "cityid"), ("stg_countries", "countryid"),
                 ("stg_categories", "categoryid")]
)

DUPLICATE_SALES_AUDIT_SQL = """SELECT s.salesid, s.n_rows, s.n_batches, v.n_versions, s.first_batch, s.last_batch
  FROM (SELECT salesid, count(*) AS n_rows, count(DISTINCT batchid) AS n_batches, min(batchid) AS first_batch,
               max(batchid) AS last_batch FROM stg_sales WHERE salesid IS NOT NULL GROUP BY salesid
        HAVING count(*) > 1) s
  JOIN (SELECT salesid, count(*) AS n_versions FROM (SELECT DISTINCT salesid, salespersonid, customerid, productid,
          quantity, discount, totalprice, salesdate, transactionnumber FROM stg_sales WHERE salesid IS NOT NULL)
        GROUP BY salesid) v USING (salesid)"""

BAD_SALES_QUARANTINE_SQL = """SELECT * FROM (
  SELECT *, concat_ws(',',
    CASE WHEN salesid IS NULL THEN 'null_salesid' END,
    CASE WHEN salesdate IS NULL OR salesdate = '' THEN 'missing_salesdate' END,
    CASE WHEN salesdate IS NOT NULL AND salesdate <> '' AND NOT (regexp_full_match(salesdate, '[0-9]{8}')
              AND TRY_STRPTIME(salesdate, '%Y%m%d') IS NOT NULL) THEN 'bad_salesdate' END,
    CASE WHEN length(transactionnumber) > 255 THEN 'long_transaction' END,
    CASE WHEN discount IS NOT NULL AND discount <> '' AND TRY_CAST(discount AS DECIMAL(6,2)) IS NULL
         THEN 'bad_discount' END) AS reasons
  FROM stg_sales) WHERE reasons <> ''"""

PRODUCT_PRICE_HISTORY_SQL = f"""SELECT productid, batchid, price,
  lag(price) OVER w AS previous_price,
  CASE WHEN lag(batchid) OVER w IS NULL THEN FALSE ELSE lag(price) OVER w IS DISTINCT FROM price END AS changed
  FROM ({LATEST_PER_KEY_SQL}) WINDOW w AS (PARTITION BY productid ORDER BY batchid)"""

_CUST_CLASSIFIED = """, classified AS (
  SELECT *, lag(batchid) OVER w IS NOT NULL AS has_current,
    CAST((lag(f1) OVER w IS DISTINCT FROM f1) AS INT) + CAST((lag(f2) OVER w IS DISTINCT FROM f2) AS INT)
    + CAST((lag(f3) OVER w IS DISTINCT FROM f3) AS INT) + CAST((lag(f4) OVER w IS DISTINCT FROM f4) AS INT)
    + CAST((lag(f5) OVER w IS DISTINCT FROM f5) AS INT) + CAST((lag(f6) OVER w IS DISTINCT FROM f6) AS INT)
    + CAST((lag(f7) OVER w IS DISTINCT FROM f7) AS INT) + CAST((lag(f8) OVER w IS DISTINCT FROM f8) AS INT)
    + CAST((lag(f9) OVER w IS DISTINCT FROM f9) AS INT) + CAST((lag(f10) OVER w IS DISTINCT FROM f10) AS INT) AS n
  FROM cust_prep WINDOW w AS (PARTITION BY customer_id ORDER BY batchid))
"""

NULL_SAFE_DIFF_SQL = STAR_MART + _CUST_CLASSIFIED + """SELECT batchid, customer_id, n > 0 AS differs,
  CAST(n AS INTEGER) AS n_changed FROM classified WHERE has_current"""

CHANGED_ROWS_SQL = STAR_MART + _CUST_CLASSIFIED + """SELECT batchid, customer_id, f1 AS customer_first_name,
  f2 AS customer_middle_initial_name, f3 AS customer_last_name, f4 AS customer_address, f5 AS customer_city_id,
  f6 AS customer_city_name, f7 AS customer_zipcode, f8 AS customer_country_id, f9 AS customer_country_name,
  f10 AS customer_country_code FROM classified WHERE has_current AND n > 0"""

NEW_OR_CHANGED_ROWS_SQL = STAR_MART + _CUST_CLASSIFIED + """SELECT batchid, customer_id,
  CASE WHEN has_current THEN 'changed' ELSE 'new' END AS kind FROM classified WHERE NOT has_current OR n > 0"""

UNSEEN_OR_CHANGED_ROWS_SQL = STAR_MART + """SELECT batchid, employee_id,
  CASE WHEN row_number() OVER (PARTITION BY employee_id ORDER BY batchid) = 1 THEN 'unseen' ELSE 'changed' END AS kind
  FROM emp_open"""

EXCLUDE_LOADED_SQL = STAR_MART + """SELECT t.batchid, t.salesid, any_value(s.batchid) AS loaded_batch,
  bool_or((t.salespersonid, t.customerid, t.productid, t.quantity, t.discount, t.totalprice, t.salesdate,
           t.transactionnumber) IS DISTINCT FROM (s.salespersonid, s.customerid, s.productid, s.quantity,
           s.discount, s.totalprice, s.salesdate, s.transactionnumber)) AS changed
  FROM sales_typed t JOIN sale1 s ON s.salesid = t.salesid
  WHERE t.batchid > s.batchid GROUP BY t.batchid, t.salesid"""

LATE_SALES_REPORT_SQL = STAR_MART + """SELECT insert_date, count(*) AS facts,
  count(*) FILTER (WHERE sale_date IS NULL) AS no_date,
  count(*) FILTER (WHERE insert_date - sale_date > 3) AS late,
  count(*) FILTER (WHERE insert_date - sale_date > 60) AS very_late,
  CAST(max(insert_date - sale_date) AS INTEGER) AS max_lag_days FROM fact_wide GROUP BY insert_date"""

UNMATCHED_SALES_KEYS_SQL = STAR_MART + """, u AS (
  SELECT f.insert_date, 'customer' AS key_name,
    CASE WHEN s.customerid IS NULL THEN 'null_in_feed' WHEN f.sk_customer IS NULL THEN 'unknown' END AS reason
    FROM fact_sales f JOIN sale1 s ON s.salesid = f.sales_id
  UNION ALL SELECT f.insert_date, 'employee',
    CASE WHEN s.salespersonid IS NULL THEN 'null_in_feed' WHEN f.sk_employee IS NULL THEN 'unknown' END
    FROM fact_sales f JOIN sale1 s ON s.salesid = f.sales_id
  UNION ALL SELECT f.insert_date, 'product',
    CASE WHEN s.productid IS NULL THEN 'null_in_feed' WHEN f.sk_product IS NULL THEN 'unknown' END
    FROM fact_sales f JOIN sale1 s ON s.salesid = f.sales_id
  UNION ALL SELECT f.insert_date, 'date',
    CASE WHEN s.salesdate IS NULL THEN 'null_in_feed' WHEN f.sk_date IS NULL THEN 'unknown' END
    FROM fact_sales f JOIN sale1 s ON s.salesid = f.sales_id)
SELECT insert_date, key_name, reason, count(*) AS n FROM u WHERE reason IS NOT NULL
GROUP BY insert_date, key_name, reason"""

SURROGATE_KEY_LOOKUP_SQL = STAR_MART + """SELECT f.sales_id, f.insert_date AS batchid, f.sk_date,
  c.start_date AS customer_start_date, e.start_date AS employee_start_date, f.sk_product IS NOT NULL AS product_found
  FROM fact_sales f LEFT JOIN dim_customer c ON c.sk_customer = f.sk_customer
  LEFT JOIN dim_employee e ON e.sk_employee = f.sk_employee"""

BATCH_RECONCILIATION_SQL = STAR_MART + """, ok AS (
  SELECT * FROM stg_sales WHERE salesid IS NOT NULL
    AND (transactionnumber IS NULL OR length(transactionnumber) <= 255)
    AND NOT (discount IS NOT NULL AND discount <> '' AND TRY_CAST(discount AS DECIMAL(6,2)) IS NULL)),
ids AS (SELECT DISTINCT batchid, salesid FROM ok),
firsts AS (SELECT salesid, min(batchid) AS fb FROM ids GROUP BY salesid),
st AS (SELECT batchid, count(*) AS staged FROM stg_sales GROUP BY batchid),
pa AS (SELECT batchid, count(*) AS passing FROM ok GROUP BY batchid),
pb AS (SELECT i.batchid, count(*) AS n_ids, count(*) FILTER (WHERE i.batchid > f.fb) AS resent
       FROM ids i JOIN firsts f USING (salesid) GROUP BY i.batchid),
ad AS (SELECT insert_date AS batchid, count(*) AS added,
       count(*) FILTER (WHERE sk_customer IS NULL) AS no_customer,
       count(*) FILTER (WHERE sk_employee IS NULL) AS no_employee,
       count(*) FILTER (WHERE sk_product IS NULL) AS no_product,
       count(*) FILTER (WHERE sk_date IS NULL) AS no_date,
       CAST(sum(total_price) AS DECIMAL(28,2)) AS net_total FROM fact_sales GROUP BY insert_date)
SELECT st.batchid, st.staged, st.staged - coalesce(pa.passing, 0) AS rejected,
  coalesce(pa.passing, 0) - coalesce(pb.n_ids, 0) AS repeats, coalesce(pb.resent, 0) AS resent,
  coalesce(ad.added, 0) AS added, coalesce(ad.no_customer, 0) AS no_customer,
  coalesce(ad.no_employee, 0) AS no_employee, coalesce(ad.no_product, 0) AS no_product,
  coalesce(ad.no_date, 0) AS no_date, ad.net_total
FROM st LEFT JOIN pa USING (batchid) LEFT JOIN pb USING (batchid) LEFT JOIN ad USING (batchid)"""

DIMENSION_PROJECTION_SQL = STAR_MART + """SELECT c.customerid AS customer_id, c.firstname AS customer_first_name,
  c.middleinitial AS customer_middle_initial_name, c.lastname AS customer_last_name, c.address AS customer_address,
  c.cityid AS customer_city_id, ci.cityname AS customer_city_name, ci.zipcode AS customer_zipcode,
  co.countryid AS customer_country_id, co.countryname AS customer_country_name,
  co.countrycode AS customer_country_code, DATE '2024-02-15' AS start_date, DATE '9999-12-31' AS end_date,
  TRUE AS is_current
  FROM stg_customers c
  LEFT JOIN city1 ci ON ci.batchid = c.batchid AND ci.cityid = c.cityid
  LEFT JOIN country1 co ON co.batchid = c.batchid AND co.countryid = ci.countryid
  WHERE c.customerid IS NOT NULL AND c.batchid = DATE '2024-02-15'"""

SCD2_INSERT_SQL = STAR_MART + _CUST_CLASSIFIED + """SELECT customer_id, f1 AS customer_first_name,
  f2 AS customer_middle_initial_name, f3 AS customer_last_name, f4 AS customer_address, f5 AS customer_city_id,
  f6 AS customer_city_name, f7 AS customer_zipcode, f8 AS customer_country_id, f9 AS customer_country_name,
  f10 AS customer_country_code, batchid AS start_date, DATE '9999-12-31' AS end_date, TRUE AS is_current
  FROM classified WHERE batchid = DATE '2024-02-15' AND (NOT has_current OR n > 0)"""

SCD1_UPSERT_SQL = STAR_MART + """, upto AS (
  SELECT * FROM prod_deliveries WHERE batchid <= DATE '2024-02-15'
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY batchid DESC) = 1)
SELECT k.sk_product, u.product_id, u.product_name, u.product_price, u.category_id, u.category_name,
  u.modify_datetime, u.batchid AS insert_date FROM upto u JOIN prod_keys k USING (product_id)"""

LOAD_WATERMARK_SQL = f"""SELECT coalesce(max(batchid), DATE '1900-01-01') AS watermark
  FROM (SELECT batchid FROM {_ALL_BATCHES} ORDER BY batchid LIMIT 60)"""

LOAD_NEXT_BATCH_SQL = STAR_MART + f"""SELECT * FROM fact_sales WHERE insert_date =
  (SELECT min(batchid) FROM {_ALL_BATCHES} WHERE batchid > DATE '2024-01-19')"""

RETRY_BATCH_LOAD_SQL = STAR_MART + "SELECT * FROM fact_sales WHERE insert_date = DATE '2024-02-15'"

CHECK_UNIQUE_SQL = STAR_MART + """SELECT 'dim_product' AS table_name, 'sk_product' AS column_name,
    CAST(sk_product AS VARCHAR) AS value, count(*) AS n FROM dim_product GROUP BY sk_product HAVING count(*) > 1
  UNION ALL SELECT 'dim_product', 'product_id', CAST(product_id AS VARCHAR), count(*) FROM dim_product
    GROUP BY product_id HAVING count(*) > 1
  UNION ALL SELECT 'dim_customer', 'sk_customer', CAST(sk_customer AS VARCHAR), count(*) FROM dim_customer
    GROUP BY sk_customer HAVING count(*) > 1
  UNION ALL SELECT 'dim_employee', 'sk_employee', CAST(sk_employee AS VARCHAR), count(*) FROM dim_employee
    GROUP BY sk_employee HAVING count(*) > 1
  UNION ALL SELECT 'fact_sales', 'sales_id', CAST(sales_id AS VARCHAR), count(*) FROM fact_sales
    GROUP BY sales_id HAVING count(*) > 1"""

CHECK_REFERENCES_SQL = STAR_MART + """SELECT 'sk_customer' AS key_name, CAST(f.sk_customer AS BIGINT) AS value,
    count(*) AS n FROM fact_sales f WHERE f.sk_customer IS NOT NULL
    AND f.sk_customer NOT IN (SELECT sk_customer FROM dim_customer) GROUP BY f.sk_customer
  UNION ALL SELECT 'sk_employee', f.sk_employee, count(*) FROM fact_sales f WHERE f.sk_employee IS NOT NULL
    AND f.sk_employee NOT IN (SELECT sk_employee FROM dim_employee) GROUP BY f.sk_employee
  UNION ALL SELECT 'sk_product', f.sk_product, count(*) FROM fact_sales f WHERE f.sk_product IS NOT NULL
    AND f.sk_product NOT IN (SELECT sk_product FROM dim_product) GROUP BY f.sk_product
  UNION ALL SELECT 'sk_date', f.sk_date, count(*) FROM fact_sales f WHERE f.sk_date IS NOT NULL
    AND f.sk_date NOT BETWEEN 1 AND 36890 GROUP BY f.sk_date"""

STAR_REPORT_SQL = STAR_MART + """SELECT customer_country_name, category_name, count(*) AS n_sales,
  CAST(sum(quantity) AS DECIMAL(28,2)) AS quantity, CAST(sum(total_price) AS DECIMAL(28,2)) AS revenue
  FROM fact_wide GROUP BY customer_country_name, category_name"""

STREAM_DEDUP_SALES_SQL = STAR_MART + """SELECT salesid, salespersonid, customerid, productid, quantity, discount,
  totalprice, salesdate, transactionnumber, batchid FROM sale1"""

STREAM_SALES_BY_DAY_SQL = STAR_MART + """SELECT salesdate, count(*) AS sales, CAST(sum(quantity) AS BIGINT) AS quantity
  FROM sale1 GROUP BY salesdate"""

STREAM_CUSTOMER_UPSERTS_SQL = STAR_MART + """SELECT customerid, firstname, middleinitial, lastname, cityid, address,
  batchid FROM cust1 QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY batchid DESC) = 1"""

NET_LINE_TOTAL_SQL = STAR_MART + f"""SELECT DISTINCT s.quantity, p.product_price AS price, s.discount,
  CAST(CAST(s.quantity AS DECIMAL(10,0)) * (p.product_price - p.product_price * s.discount) AS DECIMAL(18,2)) AS net_total
  FROM ({_SALES_TYPED_ALL}) s
  JOIN prod_deliveries p ON p.product_id = s.productid AND p.batchid <= s.batchid
       AND (p.valid_until IS NULL OR s.batchid < p.valid_until)
  WHERE s.quantity IS NOT NULL AND p.product_price IS NOT NULL AND s.discount IS NOT NULL"""
