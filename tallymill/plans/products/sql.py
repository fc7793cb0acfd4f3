"""DuckDB reference queries over the raw tables, used by tests to verify the product reports."""

from tallymill.functions.sql import PARSE_DOUBLE_SQL


def cleaned_sql(source: str) -> str:
    """Build SQL that cleans the raw product records in a table or parenthesised subquery."""
    return f"""
    SELECT *,
           CASE WHEN stock IS NULL OR isnan(price) THEN price * stock
                ELSE round(price::varchar::decimal(26, 10) * stock, 2)::varchar::double
           END AS inventory_value,
           coalesce(availability IN ('in_stock', 'pre_order'), false) AS is_available
    FROM (
        SELECT * REPLACE (
            trim(nullif(name, ''), ' ') AS name,
            upper(replace(trim(nullif(brand, ''), ' '), 'ß', 'ss')) AS brand,
            upper(replace(trim(nullif(category, ''), ' '), 'ß', 'ss')) AS category,
            {PARSE_DOUBLE_SQL.format(text="coalesce(nullif(price, ''), '0')")} AS price,
            try_cast(trunc({PARSE_DOUBLE_SQL.format(text="coalesce(nullif(stock, ''), '0')")})
                     AS int) AS stock,
            nullif(availability, '') AS availability)
        FROM {source})"""


def _rounded_mean_sql(column: str) -> str:
    scaled_sum = (
        f"sum((try_cast({column}::varchar AS decimal(28, 8)) * 100000000)::hugeint)"
    )
    cents = f"(2 * abs({scaled_sum}) + count({column}) * 1000000) // (count({column}) * 2000000)"
    return f"if(bool_or(isnan({column})), 'NaN'::double, (sign({scaled_sum}) * ({cents}))::double / 100)"


def category_means_sql(source: str) -> str:
    """Build SQL for the count and three means per category, given a query of cleaned products."""
    return f"""
    SELECT category, count(*) AS total_products, {_rounded_mean_sql("price")} AS avg_price,
           {_rounded_mean_sql("stock")} AS avg_stock, {_rounded_mean_sql("inventory_value")} AS avg_inventory_value
    FROM ({source}) GROUP BY category"""


def category_summary_sql(source: str) -> str:
    """Extend `category_means_sql` with each category's rank by product count."""
    return f"""
    SELECT *, (rank() OVER (ORDER BY total_products DESC))::int AS size_rank
    FROM ({category_means_sql(source)})"""


CLEAN_PRODUCTS_SQL = cleaned_sql("products")

CATEGORY_SUMMARY_SQL = category_summary_sql(CLEAN_PRODUCTS_SQL)

INVENTORY_ROLLUP_SQL = f"""
    SELECT ['brand', 'category', NULL, 'total'][grouping(category, brand) + 1] AS grain,
           category, brand, count(*) AS product_count,
           count(*) FILTER (is_available) AS available_count,
           coalesce(sum(stock), 0)::bigint AS total_stock,
           coalesce(sum(amount), 0)::double AS total_value,
           coalesce(sum(amount) FILTER (is_available), 0)::double AS available_value
    FROM (SELECT *, try_cast(inventory_value::varchar AS decimal(28, 2)) AS amount
          FROM ({CLEAN_PRODUCTS_SQL}))
    GROUP BY ROLLUP (category, brand) HAVING count(*) > 0"""

TOP_INVENTORY_SQL = f"""
    SELECT product_id, category,
           (row_number() OVER (PARTITION BY category
                               ORDER BY inventory_value DESC, product_id))::int AS value_rank,
           name, brand, inventory_value, is_available
    FROM ({CLEAN_PRODUCTS_SQL}) WHERE NOT isnan(inventory_value) QUALIFY value_rank <= 10"""

SPELLING_VARIANTS_SQL = f"""
    WITH clean AS ({CLEAN_PRODUCTS_SQL}),
    cells AS (
        SELECT 'brand' AS column_name, clean.brand AS clean_value, raw.brand AS spelling
        FROM clean JOIN products raw USING (product_id)
        UNION ALL
        SELECT 'category', clean.category, raw.category
        FROM clean JOIN products raw USING (product_id)),
    spellings AS (SELECT *, count(*) AS uses FROM cells WHERE clean_value IS NOT NULL GROUP BY ALL)
    SELECT column_name, clean_value, sum(uses)::bigint AS product_count, count(*) AS spelling_count,
           first(spelling ORDER BY uses DESC, spelling) AS top_spelling,
           max(uses) AS top_spelling_count
    FROM spellings GROUP BY ALL"""

REPAIR_AUDIT_SQL = f"""
    WITH cells AS (
        SELECT product_id,
               unnest(['name', 'brand', 'category', 'price', 'stock', 'availability'])
                   AS column_name,
               unnest([r.name, r.brand, r.category, r.price, r.stock, r.availability]) AS raw_text,
               unnest([
                   if(c.name = r.name, 'kept', 'changed'),
                   if(c.brand = r.brand, 'kept', 'changed'),
                   if(c.category = r.category, 'kept', 'changed'),
                   if(c.price IS NULL OR isnan(c.price), 'unreadable', 'kept'),
                   CASE WHEN c.stock IS NULL THEN 'unreadable'
                        WHEN c.stock = try_cast(r.stock AS double) THEN 'kept' ELSE 'changed' END,
                   if(NOT c.is_available AND replace(lower(trim(r.availability, ' ')), ' ', '_')
                          IN ('in_stock', 'pre_order'), 'near_miss', 'kept')]) AS if_filled
        FROM ({CLEAN_PRODUCTS_SQL}) c JOIN products r USING (product_id))
    SELECT column_name, if(raw_text <> '', if_filled, 'missing') AS outcome,
           count(*) AS row_count, min(product_id) AS first_product_id
    FROM cells GROUP BY ALL"""

STOCK_SHORTFALL_SQL = f"""
    SELECT product_id, category, count(DISTINCT l_orderkey) AS open_orders,
           sum(l_quantity) AS open_quantity,
           any_value(if(is_available AND stock > 0, stock, 0)) AS usable_stock,
           open_quantity - usable_stock AS shortfall
    FROM (SELECT DISTINCT * FROM order_lines) JOIN ({CLEAN_PRODUCTS_SQL}) ON l_partkey = product_id
    WHERE l_linestatus = 'O' AND l_quantity > 0 AND NOT isnan(l_quantity)
    GROUP BY product_id, category HAVING shortfall > 0"""

DUPLICATE_LISTINGS_SQL = f"""
    SELECT product_id, min(product_id) OVER listing AS first_product_id,
           count(*) OVER listing AS listing_count, name, brand, category, inventory_value
    FROM ({CLEAN_PRODUCTS_SQL}) WHERE name <> ''
    WINDOW listing AS (PARTITION BY name, brand, category, price, stock, availability)
    QUALIFY product_id > first_product_id"""

MERGED_CATALOG_SQL = f"""
    WITH deciding AS (
        SELECT * FROM product_updates
        QUALIFY row_number() OVER (
            PARTITION BY product_id ORDER BY changed_at DESC, update_id DESC) = 1),
    merged AS (
        SELECT * FROM products ANTI JOIN deciding USING (product_id)
        UNION ALL BY NAME
        SELECT * EXCLUDE (changed_at, withdrawn) FROM deciding WHERE NOT withdrawn)
    SELECT * EXCLUDE (update_id), update_id FROM ({cleaned_sql("merged")})"""

_PRODUCT_STATES = """(
    SELECT *, false AS withdrawn FROM products
    UNION ALL BY NAME
    SELECT * FROM product_updates
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY update_id DESC) = 1)"""

VERSION_HISTORY_SQL = f"""
    WITH states AS (
        SELECT *, if(withdrawn, NULL, (name, brand, category, price, stock, availability)) AS cells
        FROM ({cleaned_sql(_PRODUCT_STATES)})),
    changes AS (
        FROM states QUALIFY cells IS DISTINCT FROM
            lag(cells) OVER (PARTITION BY product_id ORDER BY changed_at NULLS FIRST))
    SELECT product_id, (count(*) FILTER (NOT withdrawn) OVER in_time)::int AS version_no,
           changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to, update_id,
           name, brand, category, price, stock, availability, inventory_value, is_available
    FROM changes
    WINDOW in_time AS (PARTITION BY product_id ORDER BY changed_at NULLS FIRST)
    QUALIFY NOT withdrawn"""
