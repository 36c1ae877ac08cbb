"""Named jobs: each reads the raw feed tables from a folder and returns one result DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds ``raw_orders.parquet``,
``raw_customers.parquet``, ``raw_order_items.parquet``, ``raw_products.parquet`` and
``product_category_name_translation.parquet``.  Jobs that write tables take an optional
``warehouse_dir``; by default they write to a fresh folder under the shared checkpoint folder.
"""
