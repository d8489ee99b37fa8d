"""churnlake: a Spark subscription-churn warehouse.

Raw customer and subscription deliveries are keyed in file order, cleaned into
silver tables, shaped into a star schema (one customer dimension, one
subscription fact) and summarised into churn marts, all as DataFrame plans
that Spark distributes.
"""

__version__ = "0.1.0"
