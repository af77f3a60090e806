-- Violations of the dimension primary keys and the fact foreign keys.
SELECT 'pk_customer' AS constraint_name, 'primary' AS kind, 'dim_customer' AS table_name, 'customer_unique_id' AS column_name,
       CAST(count(*) FILTER (WHERE customer_unique_id IS NULL) + count(*) - count(DISTINCT customer_unique_id) AS BIGINT) AS violations FROM dim_customer
UNION ALL SELECT 'pk_seller', 'primary', 'dim_seller', 'seller_id',
       CAST(count(*) FILTER (WHERE seller_id IS NULL) + count(*) - count(DISTINCT seller_id) AS BIGINT) FROM dim_seller
UNION ALL SELECT 'pk_product', 'primary', 'dim_product', 'product_id',
       CAST(count(*) FILTER (WHERE product_id IS NULL) + count(*) - count(DISTINCT product_id) AS BIGINT) FROM dim_product
UNION ALL SELECT 'pk_date', 'primary', 'dim_date', 'date_key',
       CAST(count(*) FILTER (WHERE date_key IS NULL) + count(*) - count(DISTINCT date_key) AS BIGINT) FROM dim_date
UNION ALL SELECT 'fk_sales_customer', 'foreign', 'fact_sales', 'customer_unique_id', CAST(count(*) AS BIGINT)
       FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_unique_id = f.customer_unique_id)
UNION ALL SELECT 'fk_sales_seller', 'foreign', 'fact_sales', 'seller_id', CAST(count(*) AS BIGINT)
       FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_seller d WHERE d.seller_id = f.seller_id)
UNION ALL SELECT 'fk_sales_product', 'foreign', 'fact_sales', 'product_id', CAST(count(*) AS BIGINT)
       FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = f.product_id)
UNION ALL SELECT 'fk_sales_date', 'foreign', 'fact_sales', 'date_key', CAST(count(*) AS BIGINT)
       FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key)
UNION ALL SELECT 'fk_orders_customer', 'foreign', 'fact_orders', 'customer_unique_id', CAST(count(*) AS BIGINT)
       FROM fact_orders f WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_unique_id = f.customer_unique_id)
UNION ALL SELECT 'fk_orders_date', 'foreign', 'fact_orders', 'date_key', CAST(count(*) AS BIGINT)
       FROM fact_orders f WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key)
