"""The names of the customer job's tables within a namespace."""

BRONZE = "bronze_customers"
SILVER = "silver_customers"
GOLD_SUMMARY = "gold_customer_summary"
GOLD_QUALITY = "gold_quality_metrics"
VALIDATION_LOG = "dq_validation_log"

LAYERS = (BRONZE, SILVER, GOLD_SUMMARY, GOLD_QUALITY)
