"""Scheduler audit logs: parsing run and login lines, run reconstruction and tails.

Log lines carry wall-clock times of the scheduler host's zone (Asia/Kolkata by
default); parsed times are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.functions.time import parse_wall_time, whole_seconds_between
from dispatchlens.operators.ordering import running_aggregate

LOG_ZONE = "Asia/Kolkata"
RUN_LOG_SUFFIX = "scheduler_audit.log"
LOGIN_LOG_SUFFIX = "login_audit.log"


def _one_row_per_line(lines: DataFrame) -> DataFrame:
    """Copies of a (log_name, line_no) are identical; keep one."""
    return lines.dropDuplicates(["log_name", "line_no"])


def _after_time(line: Column) -> tuple[Column, Column]:
    """(time text, rest of the line) when the line starts with a time and ' - '."""
    head = F.substring(line, 1, 19)
    rest = F.when(F.substring(line, 20, 3) == " - ", F.expr("substring(line, 23)"))
    return head, rest


def _run_fields(lines: DataFrame, zone: str) -> DataFrame:
    head, rest = _after_time(F.col("line"))
    event = (
        F.when(rest == "Campaign STARTED", F.lit("STARTED"))
        .when(rest == "Campaign ENDED", F.lit("ENDED"))
        .when(rest.startswith("Campaign ERROR: "), F.lit("ERROR"))
    )
    detail = F.when(event == "ERROR", F.expr("substring(substring(line, 23), 17)"))
    ts = F.when(event.isNotNull(), parse_wall_time(head, zone))
    return lines.where(F.col("log_name").endswith(RUN_LOG_SUFFIX)).select(
        "log_name", "line_no", "line", ts.alias("ts"), event.alias("event"), detail.alias("detail")
    )


def parse_run_log(lines: DataFrame, zone: str = LOG_ZONE) -> DataFrame:
    """Run-log lines parsed into (ts, event, detail); unparseable lines are left out."""
    parsed = _run_fields(_one_row_per_line(lines), zone)
    return parsed.where(F.col("ts").isNotNull()).select("log_name", "line_no", "ts", "event", "detail")


def run_log_rejects(lines: DataFrame, zone: str = LOG_ZONE) -> DataFrame:
    """Run-log lines that do not parse, for quarantine."""
    parsed = _run_fields(_one_row_per_line(lines), zone)
    return parsed.where(F.col("ts").isNull()).select("log_name", "line_no", "line")


PARSE_RUN_LOG_SQL = """
WITH l AS (SELECT DISTINCT log_name, line_no, line FROM audit_lines WHERE suffix(log_name, 'scheduler_audit.log')),
m AS (SELECT log_name, line_no,
             regexp_extract(line, '(?s)^(\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}) - Campaign (STARTED|ENDED|ERROR: (.*))$', 1) AS t,
             regexp_extract(line, '(?s)^(\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}) - Campaign (STARTED|ENDED|ERROR: (.*))$', 2) AS body,
             regexp_extract(line, '(?s)^(\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}) - Campaign (STARTED|ENDED|ERROR: (.*))$', 3) AS det
      FROM l)
SELECT log_name, line_no, timezone('UTC', timezone('Asia/Kolkata', try_strptime(t, '%Y-%m-%d %H:%M:%S'))) AS ts,
       CASE WHEN starts_with(body, 'ERROR: ') THEN 'ERROR' ELSE body END AS event,
       CASE WHEN starts_with(body, 'ERROR: ') THEN det END AS detail
FROM m WHERE t <> '' AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""


def _login_fields(lines: DataFrame, zone: str) -> DataFrame:
    head, rest = _after_time(F.col("line"))
    result = F.when(rest.endswith(" - SUCCESS"), F.lit("SUCCESS")).when(rest.endswith(" - FAIL"), F.lit("FAIL"))
    user = F.expr("substring(substring(line, 23), 1, length(line) - 22 - length(_result) - 3)")
    ts = F.when(result.isNotNull(), parse_wall_time(head, zone))
    fields = lines.where(F.col("log_name").endswith(LOGIN_LOG_SUFFIX)).withColumn("_result", result)
    return fields.select(
        "log_name", "line_no", "line", ts.alias("ts"),
        user.alias("user"), (F.col("_result") == "SUCCESS").alias("success"),
    )


def parse_login_log(lines: DataFrame, zone: str = LOG_ZONE) -> DataFrame:
    """Login lines parsed into (ts, user, success); unparseable lines are left out."""
    parsed = _login_fields(_one_row_per_line(lines), zone)
    return parsed.where(F.col("ts").isNotNull()).select("log_name", "line_no", "ts", "user", "success")


def login_log_rejects(lines: DataFrame, zone: str = LOG_ZONE) -> DataFrame:
    parsed = _login_fields(_one_row_per_line(lines), zone)
    return parsed.where(F.col("ts").isNull()).select("log_name", "line_no", "line")


PARSE_LOGIN_LOG_SQL = """
WITH l AS (SELECT DISTINCT log_name, line_no, line FROM audit_lines WHERE suffix(log_name, 'login_audit.log')),
m AS (SELECT log_name, line_no,
             regexp_extract(line, '(?s)^(\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}) - (.*) - (SUCCESS|FAIL)$', 1) AS t,
             regexp_extract(line, '(?s)^(\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}) - (.*) - (SUCCESS|FAIL)$', 2) AS u,
             regexp_extract(line, '(?s)^(\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}) - (.*) - (SUCCESS|FAIL)$', 3) AS r
      FROM l)
SELECT log_name, line_no, timezone('UTC', timezone('Asia/Kolkata', try_strptime(t, '%Y-%m-%d %H:%M:%S'))) AS ts,
       u AS "user", r = 'SUCCESS' AS success
FROM m WHERE t <> '' AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""


def run_history(lines: DataFrame, zone: str = LOG_ZONE) -> DataFrame:
    """One row per scheduler run: start, first end, first error and duration.

    A run is a STARTED line and the lines up to the next STARTED of the same log.
    Run numbers are a running count of STARTED lines per log, computed in line_no
    blocks so a long log is not ordered in a single task; the per-run aggregates
    (``min_by`` on line_no) are partial-aggregatable.
    """
    parsed = parse_run_log(lines, zone)
    numbered = running_aggregate(
        parsed, ["log_name"], "line_no", (F.col("event") == "STARTED").cast("long"), "sum", "_run"
    ).where(F.col("_run") > 0)
    runs = numbered.groupBy("log_name", "_run").agg(
        F.min_by(F.struct("line_no", "ts"), F.when(F.col("event") == "STARTED", F.col("line_no"))).alias("_start"),
        F.min_by("ts", F.when(F.col("event") == "ENDED", F.col("line_no"))).alias("end_ts"),
        F.min_by("detail", F.when(F.col("event") == "ERROR", F.col("line_no"))).alias("error"),
    )
    return runs.select(
        "log_name",
        F.col("_start.line_no").alias("start_line_no"),
        F.col("_start.ts").alias("start_ts"),
        "end_ts", "error",
        whole_seconds_between(F.col("end_ts"), F.col("_start.ts")).alias("duration_seconds"),
    )


RUN_HISTORY_SQL = f"""
WITH p AS ({PARSE_RUN_LOG_SQL}),
r AS (SELECT *, sum(CASE WHEN event = 'STARTED' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY log_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS run FROM p),
g AS (SELECT log_name, run,
             min(line_no) FILTER (WHERE event = 'STARTED') AS start_line_no,
             arg_min(ts, line_no) FILTER (WHERE event = 'STARTED') AS start_ts,
             arg_min(ts, line_no) FILTER (WHERE event = 'ENDED') AS end_ts,
             arg_min(detail, line_no) FILTER (WHERE event = 'ERROR') AS error
      FROM r WHERE run > 0 GROUP BY log_name, run)
SELECT log_name, start_line_no, start_ts, end_ts, error,
       CAST(trunc((epoch_us(end_ts) - epoch_us(start_ts)) / 1000000.0) AS BIGINT) AS duration_seconds
FROM g
"""


def tail_run_log(lines: DataFrame, n: int = 10) -> DataFrame:
    """The last ``n`` lines of every log, oldest first.

    ``dense_rank() <= n`` over each log lets Spark keep only the top lines of each
    partition before the shuffle (a window group limit), so a long log never moves.
    """
    w = Window.partitionBy("log_name").orderBy(F.col("line_no").desc())
    top = lines.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= n)
    return top.dropDuplicates(["log_name", "line_no"]).select("log_name", "line_no", "line").orderBy(
        "log_name", "line_no"
    )


TAIL_RUN_LOG_SQL = """
WITH d AS (SELECT DISTINCT log_name, line_no, line FROM audit_lines),
r AS (SELECT *, row_number() OVER (PARTITION BY log_name ORDER BY line_no DESC) AS rn FROM d)
SELECT log_name, line_no, line FROM r WHERE rn <= 10 ORDER BY log_name, line_no
"""
