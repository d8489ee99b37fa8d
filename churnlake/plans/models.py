"""Silver and gold models: key, clean and project the raw records.

``stg_subscriptions`` and ``stg_customers`` number the raw rows in file order
(``source_file``, ``delivery_id``, ``source_line``) and clean them row by row.
No row is dropped or added: repeated raw records stay, because the warehouse
keys records by position, not by content.

Two behaviours are kept on purpose because the marts depend on them:

* A subscription's customer is assigned round-robin from its position,
  ``(subscription_id - 1) mod modulus + 1``; no attribute is matched. With
  more subscriptions than ``modulus`` a customer's spend is counted once per
  subscription, and customers past ``modulus`` get no subscription.
* A churn label counts as churned only when its trimmed, lower-cased text
  starts with ``true``; a missing or unrecognised label counts as retained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions import flatten_lines, normalize_text, parse_flag, to_int, to_money, trim_text
from churnlake.operators.keys import file_order, first_rows, leading_deliveries, number_rows, round_robin_key

DEFAULT_MODULUS = 500

# Raw subscription columns that the silver model keeps.
SUBSCRIPTION_INPUTS = (
    "state",
    "account_length",
    "area_code",
    "intl_plan",
    "vmail_plan",
    "vmail_message",
    "custserv_calls",
    "churn",
)

# Raw customer columns that the silver model keeps (all of them).
CUSTOMER_INPUTS = (
    "email",
    "address",
    "avatar",
    "avg_session_length",
    "time_on_app",
    "time_on_website",
    "length_of_membership",
    "yearly_amount_spent",
)

STG_SUBSCRIPTION_COLUMNS = (
    "subscription_id",
    "customer_id",
    "state_code",
    "account_length_months",
    "area_code",
    "has_international_plan",
    "has_vmail_plan",
    "vmail_messages_count",
    "customer_service_calls",
    "is_churned",
)

STG_CUSTOMER_COLUMNS = (
    "customer_id",
    "email",
    "address",
    "avatar",
    "avg_session_length_min",
    "time_on_app_min",
    "time_on_website_min",
    "length_of_membership_years",
    "yearly_amount_spent_usd",
)

DIM_CUSTOMER_COLUMNS = (
    "customer_id",
    "email",
    "address",
    "length_of_membership_years",
    "yearly_amount_spent_usd",
)

FACT_SUBSCRIPTION_COLUMNS = (
    "subscription_id",
    "customer_id",
    "state_code",
    "account_length_months",
    "has_international_plan",
    "has_vmail_plan",
    "customer_service_calls",
    "is_churned",
)


def subscription_keys(
    raw: DataFrame, modulus: int = DEFAULT_MODULUS, partitions: int | None = None, keep=()
) -> DataFrame:
    """Lineage, ``subscription_id`` (file position) and round-robin ``customer_id``.

    ``keep`` names further raw columns to carry along with the keys.
    """
    order = file_order(raw)
    numbered = number_rows(raw.select(*order, *keep), order, "subscription_id", partitions)
    return numbered.select(
        *order,
        "subscription_id",
        round_robin_key("subscription_id", modulus).alias("customer_id"),
        *keep,
    )


def customer_keys(raw: DataFrame, partitions: int | None = None, keep=()) -> DataFrame:
    """Lineage and ``customer_id``, the record's position 1..N in file order."""
    order = file_order(raw)
    numbered = number_rows(raw.select(*order, *keep), order, "customer_id", partitions)
    return numbered.select(*order, "customer_id", *keep)


# Silver subscription columns computed from raw columns: (raw input, expression).
_SUBSCRIPTION_EXPRESSIONS = {
    "state_code": ("state", lambda: trim_text("state")),
    "account_length_months": ("account_length", lambda: to_int("account_length")),
    "area_code": ("area_code", lambda: to_int("area_code")),
    "has_international_plan": ("intl_plan", lambda: F.col("intl_plan").cast("string")),
    "has_vmail_plan": ("vmail_plan", lambda: F.col("vmail_plan").cast("string")),
    "vmail_messages_count": ("vmail_message", lambda: to_int("vmail_message")),
    "customer_service_calls": ("custserv_calls", lambda: to_int("custserv_calls")),
    "is_churned": ("churn", lambda: parse_flag("churn")),
}

# Silver customer columns computed from raw columns: (raw input, expression).
_CUSTOMER_EXPRESSIONS = {
    "email": ("email", lambda: normalize_text("email")),
    "address": ("address", lambda: flatten_lines("address")),
    "avatar": ("avatar", lambda: normalize_text("avatar")),
    "avg_session_length_min": ("avg_session_length", lambda: to_money("avg_session_length")),
    "time_on_app_min": ("time_on_app", lambda: to_money("time_on_app")),
    "time_on_website_min": ("time_on_website", lambda: to_money("time_on_website")),
    "length_of_membership_years": ("length_of_membership", lambda: to_money("length_of_membership")),
    "yearly_amount_spent_usd": ("yearly_amount_spent", lambda: to_money("yearly_amount_spent")),
}


def require_columns(df: DataFrame, columns) -> None:
    """Stop with a clear message when a raw input column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"raw input lacks columns {missing}")


def _inputs(expressions: dict, columns) -> list[str]:
    return [expressions[c][0] for c in columns if c in expressions]


def _cleaned(keyed: DataFrame, expressions: dict, columns) -> DataFrame:
    return keyed.select(
        *[(expressions[c][1]() if c in expressions else F.col(c)).alias(c) for c in columns]
    )


def clean_subscriptions(keyed: DataFrame, columns=STG_SUBSCRIPTION_COLUMNS) -> DataFrame:
    """Row-wise silver cleaning of keyed raw subscriptions."""
    return _cleaned(keyed, _SUBSCRIPTION_EXPRESSIONS, columns)


def clean_customers(keyed: DataFrame, columns=STG_CUSTOMER_COLUMNS) -> DataFrame:
    """Row-wise silver cleaning of keyed raw customers."""
    return _cleaned(keyed, _CUSTOMER_EXPRESSIONS, columns)


def stg_subscriptions(
    raw: DataFrame,
    modulus: int = DEFAULT_MODULUS,
    partitions: int | None = None,
    columns=STG_SUBSCRIPTION_COLUMNS,
) -> DataFrame:
    """Silver subscriptions: keyed in file order, customer assigned round-robin.

    ``columns`` selects which silver columns to produce; only their raw inputs
    travel through the keying shuffle. Without a key column among them the rows
    are not numbered at all.
    """
    require_columns(raw, (*file_order(raw), *SUBSCRIPTION_INPUTS))
    if not {"subscription_id", "customer_id", *file_order(raw)} & set(columns):
        return clean_subscriptions(raw, columns)
    keyed = subscription_keys(raw, modulus, partitions, keep=_inputs(_SUBSCRIPTION_EXPRESSIONS, columns))
    return clean_subscriptions(keyed, columns)


def stg_customers(raw: DataFrame, partitions: int | None = None, columns=STG_CUSTOMER_COLUMNS) -> DataFrame:
    """Silver customers: keyed in file order, e-mail, avatar, address and measures cleaned."""
    require_columns(raw, (*file_order(raw), *CUSTOMER_INPUTS))
    keyed = customer_keys(raw, partitions, keep=_inputs(_CUSTOMER_EXPRESSIONS, columns))
    return clean_customers(keyed, columns)


def leading_customers(raw: DataFrame, k: int, columns=STG_CUSTOMER_COLUMNS) -> DataFrame:
    """The silver rows of the first ``k`` customers in file order.

    Subscriptions only ever point at customers 1..modulus, so the marts need
    no more of the dimension than this. The deliveries that hold these
    customers are found from row counts, and only their rows are sorted.
    """
    require_columns(raw, (*file_order(raw), *CUSTOMER_INPUTS))
    keep = _inputs(_CUSTOMER_EXPRESSIONS, columns)
    order = file_order(raw)
    keyed = first_rows(leading_deliveries(raw.select(*order, *keep), k), order, "customer_id", k)
    return clean_customers(keyed, columns)


def reachable_customers(raw: DataFrame, modulus: int = DEFAULT_MODULUS, columns=DIM_CUSTOMER_COLUMNS):
    """Silver customer rows a subscription can point at, and the bound on their keys.

    Round-robin assignment only produces customer ids 1..modulus, so these are
    the first ``modulus`` customers in file order.
    """
    return leading_customers(raw, modulus, columns=columns), modulus


def dim_customers(stg: DataFrame) -> DataFrame:
    """Gold customer dimension: five of the nine silver columns."""
    return stg.select(*DIM_CUSTOMER_COLUMNS)


def fact_subscriptions(stg: DataFrame) -> DataFrame:
    """Gold subscription fact: eight of the ten silver columns."""
    return stg.select(*FACT_SUBSCRIPTION_COLUMNS)
