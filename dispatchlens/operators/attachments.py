"""Attachment checks and file-name hygiene over the file manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.text import ALLOWED_SUFFIXES, file_suffix, format_size, sanitize_filename

MB = 1024 * 1024


def validate_attachments(templates: DataFrame, files: DataFrame, max_mb: float = 5) -> DataFrame:
    """Each distinct (template, attachment path): missing, too large, or disallowed type."""
    pairs = templates.select(F.col("name").alias("template"), F.explode("attachments").alias("path")).distinct()
    joined = pairs.join(files.select("path", "length"), "path", "left")
    length = F.col("length")
    suffix = file_suffix("path")
    error = (
        F.when(length.isNull(), F.lit("missing"))
        .when(length > F.lit(max_mb * MB), F.lit("too_large"))
        .when(~F.coalesce(suffix.isin(*ALLOWED_SUFFIXES), F.lit(False)), F.lit("bad_type"))
    )
    return joined.select(
        "template", "path", error.isNull().alias("valid"), error.alias("error"),
        length.alias("size"), format_size(length).alias("size_formatted"),
    )


SIZE_LABEL_SQL = """CASE WHEN {n} IS NULL THEN NULL WHEN {n} = 0 THEN '0 B'
  WHEN {n} < 1024 THEN printf('%.1f B', {n}::DOUBLE)
  WHEN {n} < 1048576 THEN printf('%.1f KB', {n} / 1024.0)
  WHEN {n} < 1073741824 THEN printf('%.1f MB', {n} / 1048576.0)
  ELSE printf('%.1f GB', {n} / 1073741824.0) END"""

VALIDATE_ATTACHMENTS_SQL = f"""
WITH p AS (SELECT DISTINCT name AS template, unnest(attachments) AS path FROM templates),
j AS (SELECT p.template, p.path, f.length,
             CASE WHEN contains(split_part(p.path, '/', -1), '.') THEN lower(split_part(split_part(p.path, '/', -1), '.', -1)) END AS sfx
      FROM p LEFT JOIN attachment_files f ON f.path = p.path),
e AS (SELECT *, CASE WHEN length IS NULL THEN 'missing' WHEN length > 5 * 1048576 THEN 'too_large'
                     WHEN sfx IS NULL OR sfx NOT IN ('pdf', 'doc', 'docx', 'txt', 'jpg', 'png') THEN 'bad_type' END AS error
      FROM j)
SELECT template, path, error IS NULL AS valid, error, length AS size, {SIZE_LABEL_SQL.format(n='length')} AS size_formatted
FROM e
"""


def format_sizes(files: DataFrame) -> DataFrame:
    """Human-readable size label of every file in the manifest."""
    return files.select("path", "length", format_size("length").alias("label"))


FORMAT_SIZES_SQL = f"""
SELECT path, length, {SIZE_LABEL_SQL.format(n='length')} AS label FROM attachment_files
"""


def sanitize_filenames(files: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Safe file names for every attachment path and every campaign report name."""
    f = files.select(F.lit("file").alias("source"), F.col("path").alias("original"))
    c = campaigns.select(F.lit("campaign").alias("source"), F.col("name").alias("original"))
    return f.unionByName(c).withColumn("safe", sanitize_filename("original"))


SANITIZE_FILENAMES_SQL = """
WITH u AS (SELECT 'file' AS source, path AS original FROM attachment_files
           UNION ALL SELECT 'campaign', name FROM campaigns),
t AS (SELECT *, trim(translate(original, '<>:"/\\|?*', '_________'), ' .') AS s FROM u)
SELECT source, original, CASE WHEN s = '' THEN 'untitled' ELSE s END AS safe FROM t
"""
