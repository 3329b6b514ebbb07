"""Declared schemas of the campaign tables (Spark DDL)."""

from __future__ import annotations

from pyspark.sql.types import StructType

COMPANIES = (
    "id BIGINT, company_name STRING, hr_email STRING, website STRING, location STRING, "
    "industry STRING, company_size STRING, founded_year INT, email_sent INT, "
    "sent_timestamp TIMESTAMP, status STRING, error_message STRING, position STRING"
)
RAW_CONTACTS = (
    "src_file STRING, src_row BIGINT, company_name STRING, hr_email STRING, website STRING, "
    "location STRING, industry STRING, company_size STRING, founded_year STRING, position STRING"
)
ATTEMPTS = (
    "id BIGINT, campaign_id BIGINT, company_id BIGINT, company_name STRING, hr_email STRING, "
    "template_used STRING, sent_date TIMESTAMP, status STRING, error_message STRING, "
    "is_followup BOOLEAN"
)
OUTCOMES = (
    "seq BIGINT, ts TIMESTAMP, company_id BIGINT, sender_email STRING, success BOOLEAN, "
    "raw_error STRING"
)
SEND_LOG = (
    "line_no BIGINT, sender_email STRING, recipient_email STRING, date_sent STRING, "
    "status STRING, company_name STRING"
)
AUDIT_LINES = "log_name STRING, line_no BIGINT, line STRING"
CAMPAIGNS = (
    "id BIGINT, name STRING, template_used STRING, start_date TIMESTAMP, end_date TIMESTAMP, "
    "total_companies BIGINT, total_sent BIGINT, total_failed BIGINT, success_rate DOUBLE, "
    "status STRING"
)
TEMPLATES = "name STRING, subject STRING, body STRING, is_html BOOLEAN, attachments ARRAY<STRING>"
SENDER_ACCOUNTS = (
    "pos INT, id STRING, smtp_server STRING, smtp_port INT, sender_email STRING, use_tls BOOLEAN, "
    "daily_limit_range ARRAY<INT>, batch_delay INT, max_retries INT, enabled BOOLEAN"
)
ATTACHMENT_FILES = "path STRING, length BIGINT"
SCHEDULE_REQUESTS = "request_id BIGINT, requested_at TIMESTAMP, config_json STRING"
# Output of register_schedules.
SCHEDULED_CAMPAIGNS = (
    "id BIGINT, name STRING, template_used STRING, scheduled_time TIMESTAMP, config_json STRING, "
    "created_date TIMESTAMP, status STRING"
)

TABLES = {
    "companies": COMPANIES,
    "raw_contacts": RAW_CONTACTS,
    "sent_emails": ATTEMPTS,
    "ledger": ATTEMPTS,
    "outcomes": OUTCOMES,
    "send_log": SEND_LOG,
    "audit_lines": AUDIT_LINES,
    "campaigns": CAMPAIGNS,
    "templates": TEMPLATES,
    "sender_accounts": SENDER_ACCOUNTS,
    "attachment_files": ATTACHMENT_FILES,
    "schedule_requests": SCHEDULE_REQUESTS,
}

COMPANY_COLUMNS = [f.split()[0] for f in COMPANIES.split(", ")]
ATTEMPT_COLUMNS = [f.split()[0] for f in ATTEMPTS.split(", ")]
CAMPAIGN_COLUMNS = [f.split()[0] for f in CAMPAIGNS.split(", ")]


def struct(ddl: str) -> StructType:
    """StructType of a DDL string."""
    return StructType.fromDDL(ddl)
