"""Declared schemas of every input table.

Readers always pass these schemas, so a file with drifting types fails at read
time instead of silently changing results.  Times are ``TIMESTAMP_NTZ``: the
SAM platform stores local +08:00 wall-clock times, everything else is UTC, and
the audit converts explicitly rather than through the session time zone.
"""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SAM_ACCOUNT = _schema(
    ("accountid", LongType()),
    ("country_code", StringType()),
    ("createdbyyamato", IntegerType()),
    ("mphone", StringType()),
    ("status", StringType()),
    ("createdate", TimestampNTZType()),
    ("updatedate", TimestampNTZType()),
    ("servicegroup", StringType()),
    ("moperator", StringType()),
    ("serviceid", LongType()),
    ("shortcode", StringType()),
)

SAM_SERVICE = _schema(
    ("serviceid", LongType()),
    ("country_code", StringType()),
    ("smskeyword", StringType()),
    ("shortcode", StringType()),
)

SAM_SUB_SCHEDULE = _schema(
    ("scheduleid", LongType()),
    ("country_code", StringType()),
    ("servicegroup", StringType()),
    ("shortcode", StringType()),
    ("serviceid", LongType()),
    ("price", MONEY),
    ("frequency", StringType()),
    ("status", StringType()),
    ("telco", StringType()),
    ("updatedate", TimestampNTZType()),
)

MCB_SUBSCRIPTION = _schema(
    ("subscription_id", LongType()),
    ("msisdn", StringType()),
    ("status", StringType()),
    ("create_date_time", TimestampNTZType()),
    ("update_date_time", TimestampNTZType()),
    ("gateway_id", LongType()),
    ("operator_id", LongType()),
    ("scenario_service_id", LongType()),
    ("product_distribution_id", LongType()),
    ("rockman_id", StringType()),
)

MCB_GATEWAY = _schema(("id", LongType()), ("code", StringType()))
MCB_OPERATOR = _schema(("id", LongType()), ("fqn", StringType()), ("country_id", LongType()))
MCB_COUNTRY = _schema(("id", LongType()), ("code", StringType()))
MCB_SCENARIO_SERVICE = _schema(("id", LongType()), ("service_id", LongType()))
MCB_SERVICE = _schema(("id", LongType()), ("name", StringType()))
MCB_PRODUCT_DISTRIBUTION = _schema(
    ("id", LongType()),
    ("product_id", LongType()),
    ("product_identifier_1", StringType()),
    ("product_identifier_2", StringType()),
)

CHARGE_ATTEMPTS = _schema(
    ("trx_id", LongType()),
    ("country_code", StringType()),
    ("rockman_id", StringType()),
    ("msisdn", StringType()),
    ("gateway", StringType()),
    ("operator_code", StringType()),
    ("service_identifier1", StringType()),
    ("service_identifier2", StringType()),
    ("platform", StringType()),
    ("dnstatus", StringType()),
    ("timestamp", TimestampNTZType()),
    ("tariff", MONEY),
    ("received_at", TimestampNTZType()),
)

BROADCAST_CONFIG = _schema(
    ("rule_order", LongType()),
    ("country_code", StringType()),
    ("gateway", StringType()),
    ("operator_code", StringType()),
    ("service_identifier1", StringType()),
    ("service_identifier2", StringType()),
    ("handled_by", StringType()),
    ("minimum_expected_transactions", StringType()),
    ("maximum_expected_transactions", StringType()),
    ("notes", StringType()),
)

INPUT_SCHEMAS: dict[str, StructType] = {
    "sam_account": SAM_ACCOUNT,
    "sam_service": SAM_SERVICE,
    "sam_sub_schedule": SAM_SUB_SCHEDULE,
    "mcb_subscription": MCB_SUBSCRIPTION,
    "mcb_gateway": MCB_GATEWAY,
    "mcb_operator": MCB_OPERATOR,
    "mcb_country": MCB_COUNTRY,
    "mcb_scenario_service": MCB_SCENARIO_SERVICE,
    "mcb_service": MCB_SERVICE,
    "mcb_product_distribution": MCB_PRODUCT_DISTRIBUTION,
    "charge_attempts": CHARGE_ATTEMPTS,
    "broadcast_config": BROADCAST_CONFIG,
}

SUBSCRIPTION_CHANGE = _schema(
    ("change_id", LongType()),
    ("country_code", StringType()),
    ("platform", StringType()),
    ("accountid", StringType()),
    ("changed_at", TimestampNTZType()),
    ("operation", StringType()),
    ("status", StringType()),
    ("operator_code", StringType()),
)

# Lines of delivered attempt files: the file, then the attempt's columns as sent, all text.
ATTEMPT_LANDING = _schema(
    ("line_id", LongType()),
    ("file_name", StringType()),
    ("landed_at", TimestampNTZType()),
    *[(field.name, StringType()) for field in CHARGE_ATTEMPTS if field.name != "received_at"],
)

# Feeds beside the audit's inputs.
FEED_SCHEMAS: dict[str, StructType] = {"subscription_change": SUBSCRIPTION_CHANGE, "attempt_landing": ATTEMPT_LANDING}

# Columns of a normalized subscription, common to both platforms.
SUBSCRIPTION_COLUMNS = [
    "country_code",
    "accountid",
    "platform",
    "msisdn",
    "status",
    "createdate",
    "updatedate",
    "gateway",
    "operator_code",
    "serviceid",
    "service_identifier1",
    "service_identifier2",
    "rockman_id",
]

# Columns added when a subscription takes its billing schedule.
ACTIVE_COLUMNS = SUBSCRIPTION_COLUMNS + ["tariff", "billing_days", "frequency"]

# Keys a usage row is counted under, as the warehouse records the service.
USAGE_KEYS = [
    "country_code",
    "rockman_id",
    "msisdn",
    "gateway",
    "operator_code",
    "service_identifier1",
    "service_identifier2",
    "platform",
]

USAGE_COLUMNS = USAGE_KEYS + ["total_transactions", "delivered_transactions"]

# The service key: one report line per value.
SERVICE_KEY = [
    "country_code",
    "platform",
    "gateway",
    "operator_code",
    "service_identifier1",
    "service_identifier2",
    "frequency",
]

# Match keys of a review rule, weighted 1, 2, 4 and 8 in this order.
RULE_MATCH_KEYS = ["gateway", "operator_code", "service_identifier1", "service_identifier2"]

LINKED_COLUMNS = ACTIVE_COLUMNS + ["total_transactions", "delivered_transactions", "users"]
