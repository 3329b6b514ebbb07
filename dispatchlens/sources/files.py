"""Side files of a sending setup: the CSV send log, account and exhausted-sender JSON,
and plain-text audit logs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.operators.ordering import assign_dense_ids

SEND_LOG_HEADER = ["sender_email", "recipient_email", "date_sent", "status", "company_name"]
SEND_LOG_CSV_SCHEMA = ", ".join(f"{c} STRING" for c in SEND_LOG_HEADER)

# Options that make text survive a CSV round trip exactly: RFC 4180 quote doubling,
# embedded line breaks, and outer spaces left alone.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# NULL is written as an unquoted empty field and '' as a quoted one (""). On reading,
# only the unquoted empty field may become NULL, so the NULL marker is a character
# that never occurs in text.
READ_NULL_MARKER = "\u0000"


def write_send_log_csv(lines: DataFrame, path: str, mode: str = "append") -> None:
    """Write send-log lines as CSV files with the send-log header."""
    lines.select(*SEND_LOG_HEADER).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_send_log_csv(spark: SparkSession, paths: str | list[str], numbered: bool = False) -> DataFrame:
    """Read send-log CSV files by header with a declared all-text schema.

    With ``numbered``, adds ``line_no``: the record's number in file order (files by
    name, then read position), the header being 1, so the first record is 2. A record
    whose text holds line breaks counts once.
    """
    lines = (
        spark.read.schema(SEND_LOG_CSV_SCHEMA).options(**CSV_OPTIONS)
        .option("nullValue", READ_NULL_MARKER).option("emptyValue", "").csv(paths)
    )
    if not numbered:
        return lines
    return number_in_file_order(lines, "line_no", first=2).select("line_no", *SEND_LOG_HEADER)


def number_in_file_order(df: DataFrame, col: str, first: int = 1) -> DataFrame:
    """Add ``col`` numbering rows of each input file in read order, from ``first``.

    Rows are tagged with their file and read position, numbered densely across
    partitions, and rebased per file; no step gathers a file into one task.
    """
    tagged = df.select("*", F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_pos"))
    numbered = assign_dense_ids(tagged, ["_file", "_pos"], "_n")
    starts = numbered.groupBy("_file").agg(F.min("_n").alias("_first"))
    return numbered.join(starts, "_file").withColumn(
        col, F.col("_n") - F.col("_first") + F.lit(first)
    ).drop("_file", "_pos", "_n", "_first")


ACCOUNTS_FILE_SCHEMA = (
    "email_accounts ARRAY<STRUCT<id: STRING, smtp_server: STRING, smtp_port: INT, sender_email: STRING, "
    "use_tls: BOOLEAN, daily_limit_range: ARRAY<INT>, batch_delay: INT, max_retries: INT, enabled: BOOLEAN>>"
)


def read_sender_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Sender accounts from the JSON account file, keeping list position as ``pos``.

    The schema leaves out every secret field, so passwords are never read.
    """
    raw = spark.read.schema(ACCOUNTS_FILE_SCHEMA).option("multiLine", "true").json(path)
    return raw.select(F.posexplode("email_accounts").alias("pos", "a")).select(
        F.col("pos").cast("int").alias("pos"), "a.id", "a.smtp_server", "a.smtp_port", "a.sender_email", "a.use_tls",
        "a.daily_limit_range", "a.batch_delay", "a.max_retries", "a.enabled",
    )


def read_exhausted_senders(spark: SparkSession, path: str) -> DataFrame:
    """The exhausted-sender file (a JSON array of addresses) as a distinct set.

    A missing, empty or corrupt file gives no rows. Any other failure to read is raised.
    """
    try:
        text = spark.read.text(path, wholetext=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # A missing file means that nobody is exhausted.
        return spark.createDataFrame([], "sender_email STRING")
    arr = F.from_json(F.col("value"), "ARRAY<STRING>")
    return text.select(F.explode(arr).alias("sender_email")).where(F.col("sender_email").isNotNull()).distinct()


def read_text_log(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text log files as (log_name, line_no, line), line_no from 1 per file.

    Files are split across tasks; line numbers come from dense numbering in
    (file, read position) order rather than from one task per file.
    """
    lines = spark.read.text(paths).select(F.input_file_name().alias("log_name"), F.col("value").alias("line"))
    return number_in_file_order(lines, "line_no").select("log_name", "line_no", "line")
