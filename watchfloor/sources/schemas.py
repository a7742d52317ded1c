"""Explicit schemas for the input tables and JSON payloads. Schema inference is never used."""

_MESSAGE_METADATA_FIELDS = "msg_offset bigint, msg_partition int, received_at timestamp"
_CLIENT_FIELDS = (
    "nom string, prenom string, email string, telephone string, adresse string, date_naissance date, "
    "numero_client string"
)

WEB_REQUEST = "ip string, ts string, method string, path string, status int, bytes bigint, ua string"
AUDIT_EVENT = (
    "user_db string, ip_source string, query_text string, query_type string, scenario string, rows_returned bigint, "
    "duration_ms bigint, ts string"
)

TABLE_SCHEMAS = {
    "web_requests": f"{_MESSAGE_METADATA_FIELDS}, {WEB_REQUEST}",
    "shop_messages": f"{_MESSAGE_METADATA_FIELDS}, msg_key binary, msg_value binary",
    "sql_audit": f"{_MESSAGE_METADATA_FIELDS}, {AUDIT_EVENT}",
    "host_alerts": (
        f"{_MESSAGE_METADATA_FIELDS}, timestamp string, "
        "rule struct<id: string, description: string, level: int, groups: array<string>>, "
        "agent struct<id: string, name: string, ip: string>, manager struct<name: string>, location string, "
        "data map<string, string>"
    ),
    "siem_messages": f"{_MESSAGE_METADATA_FIELDS}, topic string, msg_key binary, msg_value binary",
    "access_log": "log_file string, line_no bigint, line string",
    "metric_samples": "ts timestamp, metric string, labels map<string, string>, value double",
    "client_accounts": f"id bigint, {_CLIENT_FIELDS}, created_at timestamp_ntz",
    "client_intake": f"intake_id bigint, {_CLIENT_FIELDS}",
    "paiements": (
        "id bigint, client_id bigint, numero_carte string, montant decimal(10,2), devise string, statut string, "
        "iban string, created_at timestamp_ntz"
    ),
    "contrats": (
        "id bigint, client_id bigint, reference string, type_contrat string, valeur decimal(12,2), date_debut date, "
        "date_fin date, contenu string, created_at timestamp_ntz"
    ),
    "employes": (
        "id bigint, nom string, prenom string, email_pro string, poste string, salaire decimal(10,2), "
        "numero_secu string, departement string, date_embauche date, created_at timestamp_ntz"
    ),
}
TABLE_SCHEMAS["sign_in_alerts"] = TABLE_SCHEMAS["host_alerts"]

# Broker topic names.
CLICKS_TOPIC = "events"
CLICK_STATS_TOPIC = "events-stats"
WEB_REQUESTS_TOPIC = "web-logs"
WEB_STATS_TOPIC = "log-stats"
WEB_ALERTS_TOPIC = "security-alerts"
SQL_AUDIT_TOPIC = "db-queries"
DB_ALERTS_TOPIC = "db-alerts"
HOST_ALERTS_TOPIC = "wazuh-alerts"
INCIDENTS_TOPIC = "corr-alerts"
NOTIFICATIONS_TOPIC = "notifications"

# Upstream payloads. Only the fields in use are declared, and timestamps remain strings until validated.
CLICK_PAYLOAD = "event_id string, session_id string, page string, action string, price double, ts string"
_ALERT_PAYLOAD_FIELDS = (
    "severity string, rule string, description string, window_start string"
)
WEB_ALERT_PAYLOAD = f"{_ALERT_PAYLOAD_FIELDS}, ip string"
DB_ALERT_PAYLOAD = f"{_ALERT_PAYLOAD_FIELDS}, user_db string, tables array<string>"
WEB_REQUEST_PAYLOAD = "ip string, ts string, method string, path string, status bigint"
HOST_ALERT_PAYLOAD = (
    "timestamp string, rule struct<id: string, description: string, level: bigint, groups: array<string>>, "
    "agent struct<name: string, ip: string>, data struct<srcip: string, dstuser: string>"
)

# Records published by these jobs.
# Counts are arrays rather than JSON objects because their keys are producer-controlled and JSON key length is limited.
COUNTS_TYPE = "array<struct<key: string, value: bigint>>"
WINDOW_FIELDS = "window_start timestamp, window_end timestamp"
_ALERT_FIELDS = f"{WINDOW_FIELDS}, rule string, severity string, description string"
CLICK_STATS = f"{WINDOW_FIELDS}, events_total bigint, unique_users bigint, revenue decimal(18,2), by_action {COUNTS_TYPE}"
WEB_STATS = (
    f"{WINDOW_FIELDS}, requests_total bigint, unique_ips bigint, bytes_total bigint, status_classes {COUNTS_TYPE}, "
    f"methods {COUNTS_TYPE}, top_paths {COUNTS_TYPE}, suspicious_ips array<string>"
)
WEB_ALERT = (
    f"{_ALERT_FIELDS}, ip string, hits bigint, rate double, matches array<string>"
)
DB_ALERT = f"{_ALERT_FIELDS}, user_db string, tables array<string>, query_head string, statements bigint, rows_returned bigint"
INCIDENT_HEADER = (
    "tick timestamp, rule string, ip string, severity string, event_count bigint"
)

# Processing outcomes for security messages, and the event store's two record schemas.
STORED = "stored"
SKIPPED = "skipped"
FAILED = "failed"
EVENT = (
    "event_time timestamp, source_type string, severity string, rule string, description string, ip_source string, "
    "user_name string, host string, tags array<string>, raw string, received_at timestamp"
)
EVENT_COLUMNS = tuple(column.split()[0] for column in EVENT.split(", "))
DEAD_LETTER = f"{TABLE_SCHEMAS['siem_messages']}, reason string"
