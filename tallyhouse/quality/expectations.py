"""Data quality checks for each layer. Error-severity failures stop a refresh; warnings are only recorded."""

MINIMUM_ROWS = 1000

# Bronze checks validate ingestion of the source files, not business rules.
BRONZE_RESEARCH = (
    {"type": "not_null", "columns": ["record_id"], "severity": "error"},
    {"type": "unique", "columns": ["record_id"], "severity": "error"},
    {"type": "row_count_min", "value": MINIMUM_ROWS, "severity": "error"},
)
BRONZE_GENERAL = (
    *BRONZE_RESEARCH,
    {
        "type": "not_null",
        "columns": ["program_year", "total_amount_of_payment_usdollars"],
        "severity": "warn",
    },
)

# Silver must have one row per payment, with non-null keys and values in range.
SILVER_PAYMENTS = (
    {"type": "unique", "columns": ["payment_id"], "severity": "error"},
    {
        "type": "not_null",
        "columns": ["payment_id", "recipient_key", "manufacturer_name_norm"],
        "severity": "error",
    },
    {"type": "non_negative", "columns": ["amount_usd"], "severity": "warn"},
    {
        "type": "accepted_values",
        "columns": ["payment_category"],
        "values": ["GENERAL", "RESEARCH"],
        "severity": "error",
    },
    {"type": "not_null", "columns": ["payment_date"], "severity": "warn"},
    {"type": "row_count_min", "value": MINIMUM_ROWS, "severity": "error"},
)

# The fact table must keep the same grain and have non-null foreign keys.
GOLD_FACT = (
    {
        "type": "not_null",
        "columns": ["payment_id", "recipient_sk", "manufacturer_sk", "date_sk"],
        "severity": "error",
    },
    {"type": "unique", "columns": ["payment_id"], "severity": "error"},
    {"type": "row_count_min", "value": MINIMUM_ROWS, "severity": "error"},
)

GATES = {
    "gate_bronze_general": BRONZE_GENERAL,
    "gate_bronze_research": BRONZE_RESEARCH,
    "gate_silver_payments": SILVER_PAYMENTS,
    "gate_gold_fact": GOLD_FACT,
}
