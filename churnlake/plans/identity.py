"""Identity resolution: customer rows that are the same customer.

Files are delivered again and people sign up twice, so one customer can have several rows. Rows are the
same customer when they come from the same place of a delivered file or share a valid e-mail address, and
such links chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.operators.components import connected_components, links_by_value, settled
from churnlake.operators.keys import file_order
from churnlake.plans import models


def resolve_customers(raw: DataFrame) -> DataFrame:
    """``customer_id``, ``resolved_customer_id`` (the least id of the same customer) and ``customer_rows``.

    E-mail addresses are compared trimmed and in lower case; texts without ``@`` link nothing.
    """
    file, _, line = file_order(raw)
    keyed = models.customer_keys(raw, keep=("email",))
    rows = settled(models.clean_customers(keyed, ("customer_id", file, line, "email")))
    valid = rows.where(F.contains("email", F.lit("@")))
    links = links_by_value(rows, "customer_id", (file, line)).unionByName(links_by_value(valid, "customer_id", ("email",)))
    found = connected_components(links).withColumnRenamed("node", "customer_id")
    resolved = rows.select("customer_id").join(found, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("resolved_customer_id")
    )
    sizes = resolved.groupBy("resolved_customer_id").agg(F.count("*").alias("customer_rows"))
    return resolved.join(sizes, "resolved_customer_id").select("customer_id", "resolved_customer_id", "customer_rows")
