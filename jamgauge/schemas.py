"""Explicit schemas. The library never uses schema inference."""

from __future__ import annotations

# Message fields, in CSV column order.
FIELD_TYPES = {
    "location": "string",
    "vehicles": "int",
    "congestion_level": "string",
    "current_speed": "double",
    "freeflow_speed": "double",
    "ratio": "double",
    "confidence": "double",
    "timestamp": "string",
}
FIELDS = tuple(FIELD_TYPES)
MEASURES = FIELDS[1:-1]
DOUBLE_FIELDS = tuple(name for name, dtype in FIELD_TYPES.items() if dtype == "double")

MESSAGE = ", ".join(f"{name} {dtype}" for name, dtype in FIELD_TYPES.items())

READINGS = (
    "reading_id bigint, location string, vehicles int, congestion_level string, "
    "current_speed double, freeflow_speed double, ratio double, confidence double, "
    "event_ts timestamp_ntz"
)
TOPIC_MESSAGES = (
    "message_id bigint, topic_partition int, topic_offset bigint, arrived_at timestamp_ntz, "
    "value binary"
)
FLOW_RESPONSES = (
    "response_id bigint, location string, timestamp string, fetched_at timestamp_ntz, "
    "http_status int, body string"
)
CSV_FILES = "file_name string, modified_at timestamp_ntz, content string"
LOCATIONS = "location string, lat double, lon double"
INCIDENTS = "incident_id bigint, location string, start_ts timestamp_ntz, end_ts timestamp_ntz, kind string"
