"""tillflow: retail sales and inventory processing on Apache Spark.

The library turns ordered logs of checkout, product, restock and customer
requests into priced sales, updated stock and reasoned rejects, checks the
integrity of the store tables, and builds the sales reports and product
search over them. Every job is a DataFrame plan; see README.md.
"""

__all__ = ["schema", "session"]
