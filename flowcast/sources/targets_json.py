"""Request targets from the JSON catalogs that users edit.

A catalog is a folder ``catalog_id=<id>`` with two documents: ``{"http_sites": [...]}`` and
``{"ftp_files": [{"base_url", "file_path", "format"}, ...]}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "http_sites array<string>, ftp_files array<struct<base_url: string, file_path: string, format: string>>"


def read_targets(spark: SparkSession, path: str) -> DataFrame:
    """One row per document, as ``target_catalog`` takes them.

    Fails on a malformed document and on a catalog that lacks one of the two.
    """
    reader = spark.read.schema(f"{SCHEMA}, catalog_id string").option("multiLine", True).option("mode", "FAILFAST")
    documents = reader.json(path).select("catalog_id", "http_sites", "ftp_files")
    found = documents.groupBy("catalog_id").agg(F.count("http_sites").alias("sites"), F.count("ftp_files").alias("files"))
    lacking = found.where("sites = 0 or files = 0").first()
    if lacking or documents.isEmpty():
        raise ValueError(f"{path}: a target document is missing" + (f" in catalog {lacking.catalog_id}" if lacking else ""))
    return documents
