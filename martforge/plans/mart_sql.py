"""The star mart stated in plain SQL, for checking the Spark jobs.

``STAR_MART`` is a WITH clause over the staged tables (registered as views
under their own names) that states, row by row, what loading every batch in
order produces: typed and domain-checked feeds, the three dimensions and the
fact table.  The constants below append one final SELECT each.  The SQL is
written for DuckDB and casts outputs to the column types the jobs return.
"""

# Typed, domain-checked staged rows; one row per (batch, key); lookups; dimensions; facts.
STAR_MART = r"""
WITH
sales_typed AS (
  SELECT salesid, salespersonid, customerid, productid, quantity,
    CASE WHEN discount IS NULL OR discount = '' THEN CAST(0 AS DECIMAL(6,2))
         ELSE TRY_CAST(discount AS DECIMAL(6,2)) END AS discount,
    TRY_CAST(replace(totalprice, ',', '') AS DECIMAL(18,2)) AS totalprice,
    CASE WHEN regexp_full_match(salesdate, '[0-9]{8}') THEN CAST(TRY_STRPTIME(salesdate, '%Y%m%d') AS DATE) END AS salesdate,
    transactionnumber, batchid
  FROM stg_sales
  WHERE salesid IS NOT NULL
    AND (transactionnumber IS NULL OR length(transactionnumber) <= 255)
    AND NOT (discount IS NOT NULL AND discount <> '' AND TRY_CAST(discount AS DECIMAL(6,2)) IS NULL)
),
city1 AS (
  SELECT batchid, cityid, cityname, zipcode, countryid FROM (
    SELECT *, row_number() OVER (PARTITION BY batchid, cityid
      ORDER BY cityname ASC NULLS LAST, zipcode ASC NULLS LAST, countryid ASC NULLS LAST) AS rn
    FROM stg_cities WHERE cityid IS NOT NULL) WHERE rn = 1
),
country1 AS (
  SELECT batchid, countryid, countryname, countrycode FROM (
    SELECT *, row_number() OVER (PARTITION BY batchid, countryid
      ORDER BY countryname ASC NULLS LAST, countrycode ASC NULLS LAST) AS rn
    FROM stg_countries WHERE countryid IS NOT NULL) WHERE rn = 1
),
cust1 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batchid, customerid
      ORDER BY firstname ASC NULLS LAST, middleinitial ASC NULLS LAST, lastname ASC NULLS LAST,
               cityid ASC NULLS LAST, address ASC NULLS LAST) AS rn
    FROM stg_customers
    WHERE customerid IS NOT NULL AND coalesce(length(firstname), 0) <= 100
      AND coalesce(length(lastname), 0) <= 100 AND coalesce(length(middleinitial), 0) <= 5) WHERE rn = 1
),
cust_prep AS (
  SELECT c.batchid, c.customerid AS customer_id, c.firstname AS f1, c.middleinitial AS f2, c.lastname AS f3,
         c.address AS f4, c.cityid AS f5, ci.cityname AS f6, ci.zipcode AS f7, co.countryid AS f8,
         co.countryname AS f9, co.countrycode AS f10
  FROM cust1 c
  LEFT JOIN city1 ci ON ci.batchid = c.batchid AND ci.cityid = c.cityid
  LEFT JOIN country1 co ON co.batchid = c.batchid AND co.countryid = ci.countryid
),
cust_open AS (
  SELECT * FROM (
    SELECT *, row_number() OVER w = 1
      OR (lag(f1) OVER w IS DISTINCT FROM f1) OR (lag(f2) OVER w IS DISTINCT FROM f2)
      OR (lag(f3) OVER w IS DISTINCT FROM f3) OR (lag(f4) OVER w IS DISTINCT FROM f4)
      OR (lag(f5) OVER w IS DISTINCT FROM f5) OR (lag(f6) OVER w IS DISTINCT FROM f6)
      OR (lag(f7) OVER w IS DISTINCT FROM f7) OR (lag(f8) OVER w IS DISTINCT FROM f8)
      OR (lag(f9) OVER w IS DISTINCT FROM f9) OR (lag(f10) OVER w IS DISTINCT FROM f10) AS opens
    FROM cust_prep WINDOW w AS (PARTITION BY customer_id ORDER BY batchid)) WHERE opens
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY batchid, customer_id) AS BIGINT) AS sk_customer,
    customer_id, f1 AS customer_first_name, f2 AS customer_middle_initial_name, f3 AS customer_last_name,
    f4 AS customer_address, f5 AS customer_city_id, f6 AS customer_city_name, f7 AS customer_zipcode,
    f8 AS customer_country_id, f9 AS customer_country_name, f10 AS customer_country_code,
    batchid AS start_date,
    coalesce(lead(batchid) OVER (PARTITION BY customer_id ORDER BY batchid), DATE '9999-12-31') AS end_date,
    lead(batchid) OVER (PARTITION BY customer_id ORDER BY batchid) IS NULL AS is_current
  FROM cust_open
),
emp1 AS (
  SELECT * FROM (
    SELECT employeeid, firstname, middleinitial, lastname,
      TRY_CAST(regexp_extract(birthdate, '^([0-9]{4}-[0-9]{2}-[0-9]{2})( .*)?$', 1) AS DATE) AS birthdate,
      gender, cityid,
      CASE WHEN regexp_full_match(hiredate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
           THEN TRY_CAST(hiredate AS TIMESTAMP) END AS hiredate,
      batchid
    FROM stg_employees
    WHERE employeeid IS NOT NULL AND coalesce(length(firstname), 0) <= 100
      AND coalesce(length(lastname), 0) <= 100 AND coalesce(length(middleinitial), 0) <= 5
      AND coalesce(length(gender), 0) <= 3)
  QUALIFY row_number() OVER (PARTITION BY batchid, employeeid
      ORDER BY firstname ASC NULLS LAST, middleinitial ASC NULLS LAST, lastname ASC NULLS LAST,
               birthdate ASC NULLS LAST, gender ASC NULLS LAST, cityid ASC NULLS LAST, hiredate ASC NULLS LAST) = 1
),
emp_prep AS (
  SELECT e.batchid, e.employeeid AS employee_id, e.firstname AS f1, e.middleinitial AS f2, e.lastname AS f3,
         e.birthdate AS f4, e.gender AS f5, e.cityid AS f6, ci.cityname AS f7, ci.countryid AS f8,
         co.countrycode AS f9, co.countryname AS f10, e.hiredate AS f11
  FROM emp1 e
  LEFT JOIN city1 ci ON ci.batchid = e.batchid AND ci.cityid = e.cityid
  LEFT JOIN country1 co ON co.batchid = e.batchid AND co.countryid = ci.countryid
),
emp_open AS (
  SELECT * FROM (
    SELECT *, row_number() OVER w = 1
      OR (lag(f1) OVER w IS DISTINCT FROM f1) OR (lag(f2) OVER w IS DISTINCT FROM f2)
      OR (lag(f3) OVER w IS DISTINCT FROM f3) OR (lag(f4) OVER w IS DISTINCT FROM f4)
      OR (lag(f5) OVER w IS DISTINCT FROM f5) OR (lag(f6) OVER w IS DISTINCT FROM f6)
      OR (lag(f7) OVER w IS DISTINCT FROM f7) OR (lag(f8) OVER w IS DISTINCT FROM f8)
      OR (lag(f9) OVER w IS DISTINCT FROM f9) OR (lag(f10) OVER w IS DISTINCT FROM f10)
      OR (lag(f11) OVER w IS DISTINCT FROM f11) AS opens
    FROM emp_prep WINDOW w AS (PARTITION BY employee_id ORDER BY batchid)) WHERE opens
),
dim_employee AS (
  SELECT CAST(row_number() OVER (ORDER BY batchid, employee_id) AS BIGINT) AS sk_employee,
    employee_id, f1 AS employee_first_name, f2 AS employee_middle_initial, f3 AS employee_last_name,
    f4 AS employee_birth_date, f5 AS employee_gender, f6 AS employee_city_id, f7 AS employee_city_name,
    f8 AS employee_country_id, f9 AS employee_country_code, f10 AS employee_country_name,
    f11 AS employee_hire_date, batchid AS start_date,
    coalesce(CAST(lead(batchid) OVER (PARTITION BY employee_id ORDER BY batchid) - INTERVAL 1 DAY AS DATE),
             DATE '9999-12-31') AS end_date,
    lead(batchid) OVER (PARTITION BY employee_id ORDER BY batchid) IS NULL AS is_current
  FROM emp_open
),
prod_typed AS (
  SELECT productid, productname, TRY_CAST(replace(price, ',', '') AS DECIMAL(18,2)) AS price, categoryid, class,
    CASE WHEN regexp_full_match(modifydate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
         THEN TRY_CAST(modifydate AS TIMESTAMP) END AS modifydate,
    resistant,
    CASE WHEN lower(isallergic) = 'true' THEN TRUE WHEN lower(isallergic) = 'false' THEN FALSE END AS isallergic,
    vitalitydays, batchid
  FROM stg_products
  WHERE productid IS NOT NULL AND coalesce(length(productname), 0) <= 50 AND coalesce(length(class), 0) <= 25
    AND coalesce(length(resistant), 0) <= 25 AND coalesce(length(vitalitydays), 0) <= 10
),
prod1 AS (
  SELECT * FROM prod_typed
  QUALIFY row_number() OVER (PARTITION BY batchid, productid
    ORDER BY modifydate DESC NULLS FIRST, productname ASC NULLS LAST, price ASC NULLS LAST,
             categoryid ASC NULLS LAST, class ASC NULLS LAST, resistant ASC NULLS LAST,
             isallergic ASC NULLS LAST, vitalitydays ASC NULLS LAST) = 1
),
cat_names AS (
  SELECT batchid, categoryid, min(categoryname) AS categoryname
  FROM stg_categories WHERE categoryid IS NOT NULL GROUP BY batchid, categoryid
),
cat_batch AS (
  SELECT b.batchid, (SELECT max(c.batchid) FROM stg_categories c WHERE c.batchid <= b.batchid) AS category_batch
  FROM (SELECT DISTINCT batchid FROM prod1) b
),
prod_deliveries AS (
  SELECT p.batchid, p.productid AS product_id, p.productname AS product_name, p.price AS product_price,
    p.categoryid AS category_id, n.categoryname AS category_name, p.modifydate AS modify_datetime,
    lead(p.batchid) OVER (PARTITION BY p.productid ORDER BY p.batchid) AS valid_until
  FROM prod1 p
  JOIN cat_batch cb ON cb.batchid = p.batchid
  LEFT JOIN cat_names n ON n.batchid = cb.category_batch AND n.categoryid = p.categoryid
),
prod_keys AS (
  SELECT product_id, first_batch, CAST(row_number() OVER (ORDER BY first_batch, product_id) AS BIGINT) AS sk_product
  FROM (SELECT product_id, min(batchid) AS first_batch FROM prod_deliveries GROUP BY product_id)
),
dim_product AS (
  SELECT k.sk_product, d.product_id, d.product_name, d.product_price, d.category_id, d.category_name,
         d.modify_datetime, d.batchid AS insert_date
  FROM prod_deliveries d JOIN prod_keys k USING (product_id) WHERE d.valid_until IS NULL
),
sale1 AS (
  SELECT * FROM sales_typed
  QUALIFY row_number() OVER (PARTITION BY salesid ORDER BY batchid,
    salespersonid ASC NULLS LAST, customerid ASC NULLS LAST, productid ASC NULLS LAST, quantity ASC NULLS LAST,
    discount ASC NULLS LAST, totalprice ASC NULLS LAST, salesdate ASC NULLS LAST, transactionnumber ASC NULLS LAST) = 1
),
fact_sales AS (
  SELECT
    CASE WHEN s.salesdate BETWEEN DATE '2000-01-01' AND DATE '2100-12-31'
         THEN CAST(s.salesdate - DATE '2000-01-01' + 1 AS INTEGER) END AS sk_date,
    c.sk_customer, e.sk_employee, k.sk_product,
    s.salesid AS sales_id, s.transactionnumber AS transaction_no,
    CAST(s.quantity AS DECIMAL(18,2)) AS quantity, CAST(s.discount AS DECIMAL(6,2)) AS discount,
    CAST(CAST(s.quantity AS DECIMAL(10,0)) * (p.product_price - p.product_price * s.discount) AS DECIMAL(18,2)) AS total_price,
    s.batchid AS insert_date
  FROM sale1 s
  LEFT JOIN dim_customer c ON c.customer_id = s.customerid AND c.start_date <= s.batchid AND s.batchid < c.end_date
  LEFT JOIN dim_employee e ON e.employee_id = s.salespersonid AND e.start_date <= s.batchid AND s.batchid <= e.end_date
  LEFT JOIN prod_deliveries p ON p.product_id = s.productid AND p.batchid <= s.batchid
       AND (p.valid_until IS NULL OR s.batchid < p.valid_until)
  LEFT JOIN prod_keys k ON k.product_id = p.product_id
),
fact_wide AS (
  SELECT f.sales_id, CAST(DATE '2000-01-01' + (f.sk_date - 1) AS DATE) AS sale_date, c.customer_id,
    c.customer_country_name, c.customer_city_name, e.employee_id, p.product_id, p.product_name, p.category_name,
    f.quantity, f.discount, f.total_price, f.insert_date, f.transaction_no
  FROM fact_sales f
  LEFT JOIN dim_customer c ON c.sk_customer = f.sk_customer
  LEFT JOIN dim_employee e ON e.sk_employee = f.sk_employee
  LEFT JOIN dim_product p ON p.sk_product = f.sk_product
)
"""

DIM_CUSTOMER_SQL = STAR_MART + "SELECT * FROM dim_customer"
DIM_EMPLOYEE_SQL = STAR_MART + "SELECT * FROM dim_employee"
DIM_PRODUCT_SQL = STAR_MART + "SELECT * FROM dim_product"
FACT_SALES_SQL = STAR_MART + "SELECT * FROM fact_sales"
FACT_SALES_WIDE_SQL = STAR_MART + """SELECT sales_id, sale_date, customer_id, customer_country_name, employee_id,
  product_id, product_name, category_name, quantity, discount, total_price, insert_date FROM fact_wide"""

_MEASURES = """count(*) AS n_sales, CAST(sum(quantity) AS DECIMAL(28,2)) AS quantity,
  CAST(sum(total_price) AS DECIMAL(28,2)) AS revenue"""

REVENUE_BY_CATEGORY_SQL = STAR_MART + f"SELECT category_name, {_MEASURES} FROM fact_wide GROUP BY category_name"
REVENUE_BY_MONTH_SQL = STAR_MART + f"""SELECT CAST(year(sale_date) AS INTEGER) AS year,
  CAST(month(sale_date) AS INTEGER) AS month_id, {_MEASURES}, count(DISTINCT customer_id) AS customers
  FROM fact_wide GROUP BY 1, 2"""
REVENUE_BY_CUSTOMER_COUNTRY_SQL = STAR_MART + f"""SELECT customer_country_name, {_MEASURES}
  FROM fact_wide GROUP BY customer_country_name"""
REVENUE_BY_EMPLOYEE_SQL = STAR_MART + f"""SELECT employee_id, {_MEASURES},
  count(DISTINCT transaction_no) AS transactions FROM fact_wide GROUP BY employee_id"""
TOP_PRODUCTS_BY_REVENUE_SQL = STAR_MART + """SELECT CAST(rank AS INTEGER) AS rank, product_id, product_name, revenue, n_sales FROM (
  SELECT row_number() OVER (ORDER BY revenue DESC, product_id) AS rank, * FROM (
    SELECT product_id, any_value(product_name) AS product_name,
      CAST(sum(total_price) AS DECIMAL(28,2)) AS revenue, count(*) AS n_sales
    FROM fact_wide WHERE product_id IS NOT NULL GROUP BY product_id) WHERE revenue IS NOT NULL)
  WHERE rank <= 10"""
TOP_CUSTOMERS_BY_REVENUE_SQL = STAR_MART + """SELECT CAST(rank AS INTEGER) AS rank, customer_id, revenue, n_sales FROM (
  SELECT row_number() OVER (ORDER BY revenue DESC, customer_id) AS rank, * FROM (
    SELECT customer_id, CAST(sum(total_price) AS DECIMAL(28,2)) AS revenue, count(*) AS n_sales
    FROM fact_wide WHERE customer_id IS NOT NULL GROUP BY customer_id) WHERE revenue IS NOT NULL)
  WHERE rank <= 10"""
REVENUE_ROLLUP_GEO_SQL = STAR_MART + f"""SELECT 'city' AS level, customer_country_name, customer_city_name, {_MEASURES}
  FROM fact_wide GROUP BY customer_country_name, customer_city_name
  UNION ALL SELECT 'country', customer_country_name, NULL, {_MEASURES} FROM fact_wide GROUP BY customer_country_name
  UNION ALL SELECT 'total', NULL, NULL, {_MEASURES} FROM fact_wide"""
CURRENT_ROWS_SQL = STAR_MART + "SELECT * FROM dim_customer WHERE is_current"
CUSTOMER_SNAPSHOT_AS_OF_SQL = STAR_MART + """SELECT * FROM dim_customer
  WHERE start_date <= DATE '2024-02-20' AND DATE '2024-02-20' < end_date"""
EMPLOYEE_SNAPSHOT_AS_OF_SQL = STAR_MART + """SELECT * FROM dim_employee
  WHERE start_date <= DATE '2024-02-20' AND DATE '2024-02-20' <= end_date"""
CUSTOMER_CHANGE_COUNTS_SQL = STAR_MART + """SELECT customer_id, count(*) AS versions, min(start_date) AS first_start,
  max(start_date) AS last_start, bool_or(is_current) AS current_open FROM dim_customer GROUP BY customer_id"""
SCD2_EXPIRE_SQL = STAR_MART + "SELECT customer_id, start_date, end_date FROM dim_customer WHERE NOT is_current"
ASSIGN_SURROGATE_KEYS_SQL = STAR_MART + "SELECT product_id, sk_product, first_batch FROM prod_keys"
