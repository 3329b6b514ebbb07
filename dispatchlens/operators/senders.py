"""Sender accounts: effective settings and provider caps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.text import address_domain, provider_daily_cap

# Global defaults used when an account leaves a setting empty.
SENDER_DEFAULTS = {
    "smtp_server": "smtp.gmail.com",
    "smtp_port": 587,
    "use_tls": True,
    "batch_delay": 20,
    "max_retries": 2,
}


def enabled_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts whose ``enabled`` flag is true or absent."""
    return accounts.where(F.coalesce(F.col("enabled"), F.lit(True)))


def sender_roster(accounts: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Enabled accounts in rotation order with each setting resolved; no secrets."""
    d = {**SENDER_DEFAULTS, **(defaults or {})}
    return enabled_accounts(accounts).select(
        "pos", "id", "sender_email",
        F.coalesce("smtp_server", F.lit(d["smtp_server"])).alias("smtp_server"),
        F.coalesce("smtp_port", F.lit(d["smtp_port"])).cast("int").alias("smtp_port"),
        F.coalesce("use_tls", F.lit(d["use_tls"])).alias("use_tls"),
        F.coalesce("batch_delay", F.lit(d["batch_delay"])).cast("int").alias("batch_delay"),
        F.coalesce("max_retries", F.lit(d["max_retries"])).cast("int").alias("max_retries"),
    ).orderBy("pos")


SENDER_ROSTER_SQL = """
SELECT pos, id, sender_email, coalesce(smtp_server, 'smtp.gmail.com') AS smtp_server,
       coalesce(smtp_port, 587) AS smtp_port, coalesce(use_tls, true) AS use_tls,
       coalesce(batch_delay, 20) AS batch_delay, coalesce(max_retries, 2) AS max_retries
FROM sender_accounts WHERE coalesce(enabled, true) ORDER BY pos
"""


def sender_daily_caps(accounts: DataFrame) -> DataFrame:
    """Daily cap of every account by the provider of its address."""
    dom = address_domain("sender_email")
    return accounts.select("pos", "sender_email", dom.alias("domain"), provider_daily_cap(dom).alias("daily_cap"))


SENDER_DAILY_CAPS_SQL = """
WITH d AS (SELECT pos, sender_email,
                  CASE WHEN contains(sender_email, '@') THEN lower(split_part(sender_email, '@', -1)) END AS domain
           FROM sender_accounts)
SELECT pos, sender_email, domain,
       CAST(CASE WHEN domain = 'gmail.com' THEN 500 WHEN domain IN ('outlook.com', 'hotmail.com') THEN 300 ELSE 100 END
            AS INTEGER) AS daily_cap
FROM d
"""
