"""Schema definitions for messages, payloads and stored tables."""

# Wire format: JSON field names and types used by producers and rate providers.
DONATION_PAYLOAD_SCHEMA = "donation_id STRING, campaign_id STRING, amount_ars DOUBLE, donor_type STRING, timestamp DOUBLE"
QUOTE_PAYLOAD_SCHEMA = (
    "timestamp DOUBLE, provider STRING, rates STRUCT<blue: DOUBLE, mep: DOUBLE>"
)
RESPONSE_BODY_SCHEMA = (
    "blue STRUCT<ask: DOUBLE>, mep STRUCT<al30: STRUCT<`24hs`: STRUCT<price: DOUBLE>>>"
)
DONOR_TYPES = ("individual", "corporate", "anonymous")

# Topic and table names that external systems depend on.
DONATION_TOPIC = "raw_donations"
QUOTE_TOPIC = "raw_currency"
CONVERTED_TABLE = "actual_donations_usd"

MESSAGE_SCHEMA = (
    "message_id BIGINT, topic_partition INT, topic_offset BIGINT, received_at TIMESTAMP, "
    "message_key BINARY, message_value BINARY"
)
CONVERTED_SCHEMA = (
    "timestamp TIMESTAMP, donation_id STRING, campaign_id STRING, amount_ars DOUBLE, blue DOUBLE, "
    "amount_usd DOUBLE"
)
RATE_RESPONSES_SCHEMA = "response_id BIGINT, provider STRING, fetched_at DOUBLE, http_status INT, body STRING"
DONATION_HISTORY_SCHEMA = (
    "record_id BIGINT, donation_id STRING, campaign_id STRING, amount_ars DOUBLE, "
    "donor_type STRING, event_time TIMESTAMP, received_at TIMESTAMP"
)
QUOTE_HISTORY_SCHEMA = (
    "quote_id BIGINT, event_time TIMESTAMP, provider STRING, blue DOUBLE, mep DOUBLE, "
    "received_at TIMESTAMP"
)
MARKET_QUOTES_SCHEMA = (
    "quote_id BIGINT, event_time TIMESTAMP, provider STRING, "
    "rates STRUCT<blue: DOUBLE, mep: DOUBLE>, received_at TIMESTAMP"
)
CAMPAIGNS_SCHEMA = (
    "campaign_id STRING, title STRING, cause STRING, goal_usd DOUBLE, opens_at TIMESTAMP, "
    "closes_at TIMESTAMP"
)

# Tables in a data directory, each stored as NAME.parquet.
TABLE_SCHEMAS = {
    DONATION_TOPIC: MESSAGE_SCHEMA,
    QUOTE_TOPIC: MESSAGE_SCHEMA,
    "rate_responses": RATE_RESPONSES_SCHEMA,
    "donation_history": DONATION_HISTORY_SCHEMA,
    "quote_history": QUOTE_HISTORY_SCHEMA,
    "market_quotes": MARKET_QUOTES_SCHEMA,
    "campaigns": CAMPAIGNS_SCHEMA,
}

# ID columns that distinguish deliveries, even when their payloads are identical.
DELIVERY_ID_COLUMNS = ("record_id", "message_id", "quote_id", "quote_message_id")
