"""What goes with churn and with spend: one comparable figure per attribute.

Both jobs reduce the records to a small table in one pass: counts per attribute and value for churn,
fifteen sums for spend.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.functions import normalize_text, parse_flag
from churnlake.plans.models import clean_customers

PLAN_ATTRIBUTES = ("intl_plan", "vmail_plan")
CHURN_ATTRIBUTES = (
    "account_length",
    *PLAN_ATTRIBUTES,
    "vmail_message",
    "day_mins",
    "day_calls",
    "eve_mins",
    "night_mins",
    "intl_mins",
    "intl_calls",
    "custserv_calls",
)
SPEND = "yearly_amount_spent_usd"
SPEND_MEASURES = ("avg_session_length_min", "time_on_app_min", "time_on_website_min", "length_of_membership_years")


def _as_number(name: str) -> F.Column:
    """An attribute as a double; plans count 1 for yes and 0 for no, and NaN is NULL."""
    if name in PLAN_ATTRIBUTES:
        plan = normalize_text(name)
        return F.when(plan == "yes", 1.0).when(plan == "no", 0.0)
    value = F.col(name).cast("double")
    return F.when(~F.isnan(value), value)


def churn_drivers(raw: DataFrame) -> DataFrame:
    """Per attribute, how often a churned subscription has the higher value than a retained one.

    ``churned_higher`` is taken over all pairs of a churned and a retained row, a tie counting half, so
    0.5 means no relation. The pairs are counted from running totals over the distinct values.
    """
    attributes = F.array(*[F.struct(F.lit(a).alias("attribute"), _as_number(a).alias("value")) for a in CHURN_ATTRIBUTES])
    values = raw.select(parse_flag("churn").alias("is_churned"), F.inline(attributes)).where(F.col("value").isNotNull())
    counted = values.groupBy("attribute", "value").agg(
        F.count_if(F.col("is_churned")).alias("churned"), F.count_if(~F.col("is_churned")).alias("retained")
    )
    up_to = Window.partitionBy("attribute").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lower = F.sum("retained").over(up_to) - F.col("retained") / 2
    totals = (
        counted.withColumn("higher", F.col("churned") * lower)
        .groupBy("attribute")
        .agg(F.sum("churned").alias("churned_rows"), F.sum("retained").alias("retained_rows"), F.sum("higher").alias("higher"))
    )
    pairs = F.col("churned_rows").cast("double") * F.col("retained_rows")
    names = raw.sparkSession.createDataFrame([(a,) for a in CHURN_ATTRIBUTES], "attribute string")
    return (
        names.join(totals, "attribute", "left")
        .select(
            "attribute",
            F.coalesce("churned_rows", F.lit(0)).cast("bigint").alias("churned_rows"),
            F.coalesce("retained_rows", F.lit(0)).cast("bigint").alias("retained_rows"),
            F.when(pairs > 0, F.col("higher") / pairs).alias("churned_higher"),
        )
        .orderBy(F.abs(F.col("churned_higher") - 0.5).desc_nulls_last(), "attribute")
    )


def solve(matrix: list[list[int]], right: list[int]) -> list[Fraction] | None:
    """The only solution of a square system of whole numbers, or None where there is none or more than one."""
    rows = [[Fraction(x) for x in (*row, value)] for row, value in zip(matrix, right)]
    for at in range(len(rows)):
        pivot = next((r for r in range(at, len(rows)) if rows[r][at]), None)
        if pivot is None:
            return None
        rows[at], rows[pivot] = rows[pivot], rows[at]
        rows[at] = [x / rows[at][at] for x in rows[at]]
        for r in range(len(rows)):
            if r != at and rows[r][at]:
                rows[r] = [x - rows[r][at] * y for x, y in zip(rows[r], rows[at])]
    return [row[-1] for row in rows]


def spend_drivers(raw: DataFrame) -> DataFrame:
    """Least-squares effect of each measure on yearly spend, the others held equal.

    The measures have two decimals, so the sums of their products are exact and a fit that is not unique
    is recognised for certain; all coefficients are NULL then.
    """
    cents = [(F.col(c) * 100).cast("decimal(18,0)").alias(c) for c in (*SPEND_MEASURES, SPEND)]
    known = clean_customers(raw, (*SPEND_MEASURES, SPEND)).dropna().select(F.lit(100).cast("decimal(18,0)").alias("intercept"), *cents)
    terms = ("intercept", *SPEND_MEASURES)
    wanted = [(a, b) for i, a in enumerate(terms) for b in (*terms[i:], SPEND)]
    sums = known.agg(F.count("*").alias("rows"), *[F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in wanted]).first()
    product = {frozenset(pair): int(sums["*".join(pair)] or 0) for pair in wanted}
    fit = solve([[product[frozenset((a, b))] for b in terms] for a in terms], [product[frozenset((a, SPEND))] for a in terms])
    rows = [(term, None if fit is None else float(fit[i]), sums["rows"]) for i, term in enumerate(terms)]
    return raw.sparkSession.createDataFrame(rows, "term string, coefficient double, rows_used bigint")
