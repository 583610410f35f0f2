"""spokewise: retail sales, stock and customer analytics for a multi-store bicycle retailer, on Spark.

The library reads nine relational tables (brands, categories, stores, staffs, products, stocks,
customers, order_headers, order_lines), computes data-quality audits, revenue and discount
reports, staff rankings, shipping and stock analyses, customer lifetime value, k-means customer
segments and dashboard extracts, and writes them as tables or delimited files. Every function is
a lazy DataFrame transformation; money stays exact decimal throughout.
"""

from spokewise.tables import Tables, read_tables

__all__ = ["Tables", "read_tables"]
