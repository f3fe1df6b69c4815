"""Explicit schemas and keys for all input tables. Schema inference is never used."""

TIME = "observation_timestamp"
TIME_MS = "observation_timestamp_ms"
CHUNK_MS = "chunk_timestamp_ms"

# An endpoint is identified by its source system, series, market zone and resolution.
ENDPOINT = ("source_system", "source_series_id", "region", "resolution")
CHUNK_KEY = (*ENDPOINT, CHUNK_MS)
# The timestamp comes first because Spark sorts fastest on a high-cardinality leading column.
MEASUREMENT_KEY = (TIME_MS, *ENDPOINT)
HOLIDAY_KEY = ("holiday_date", "region", "holiday_name")

SERIES_LABELS = (
    "source_system",
    "source_series_id",
    "series_name",
    "region",
    "resolution",
    "unit",
)
MEASUREMENT_COLUMNS = ("id", "raw_import_id", *SERIES_LABELS, TIME_MS, TIME, "value")
# For lineage, the store also records each measurement's source document and request, if any.
# The chunk stream copies the document ID into an extra column that batch loads leave null.
STREAMED_FETCH = "streamed_fetch_id"
ORIGIN_COLUMNS = ("fetch_id", "request_id", STREAMED_FETCH)

VALUE_TYPE = "decimal(18,6)"
SUM_TYPE = "decimal(28,6)"

ENDPOINT_FIELDS = ", ".join(f"{name} string" for name in ENDPOINT)
_LABEL_FIELDS = ", ".join(f"{name} string" for name in SERIES_LABELS)

SCHEMAS = {
    "measurements": (
        f"id bigint, raw_import_id bigint, {_LABEL_FIELDS}, {TIME_MS} bigint, {TIME} timestamp, "
        f"value {VALUE_TYPE}"
    ),
    "raw_imports": (
        f"id bigint, {_LABEL_FIELDS}, {CHUNK_MS} bigint, chunk_timestamp timestamp, "
        "fetched_at timestamp, source_url string, raw_payload string"
    ),
    "holidays": (
        "id bigint, holiday_date date, holiday_name string, region string, "
        "is_nationwide boolean, source string"
    ),
    "chunk_indexes": f"index_id bigint, {ENDPOINT_FIELDS}, fetched_at timestamp, body string",
    "chunk_documents": (
        f"fetch_id bigint, {ENDPOINT_FIELDS}, {CHUNK_MS} bigint, fetched_at timestamp, "
        "http_status int, body string"
    ),
    "measurement_feed": (
        f"arrival_id bigint, raw_import_id bigint, {_LABEL_FIELDS}, {TIME_MS} bigint, "
        f"{TIME} timestamp, value double, received_at timestamp"
    ),
    "holiday_files": "file_id bigint, file_name string, body string",
    "load_requests": f"request_id bigint, {ENDPOINT_FIELDS}, start_time string, end_time string",
    "import_retractions": "raw_import_id bigint, requested_at timestamp, reason string",
    "series_catalog": (
        "source_series_id string, series_name string, display_name string, category string, "
        "unit string, is_active boolean"
    ),
    "market_zones": (
        "region string, time_zone string, holiday_regions array<string>, neighbours array<string>"
    ),
    "holiday_rules": (
        "rule_id bigint, region string, holiday_name string, rule_month int, rule_day int, "
        "easter_offset int, first_year int, last_year int"
    ),
}
