"""Audit the contents of downloaded archives before ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastelens.operators.lookup import lookup_join
from wastelens.sources.archives import unpack_archives
from wastelens.sources.sheets import HEADER_LINE


def audit_archives(archives: DataFrame) -> DataFrame:
    """Report whether each archive is readable, with counts of its sheets, records and rejected members.

    Ingestion does not deduplicate archives that were downloaded twice. ``copy_of`` holds the id of the first
    byte-identical archive, so that duplicates can be filtered out.
    """
    readable = F.every(F.isnotnull("member_name"))
    is_record = F.zip_with(
        "line_numbers",
        "lines",
        lambda line_no, line: (line_no != HEADER_LINE) & (line != ""),
    )
    metrics = {
        "sheets": F.count_if(F.col("line_numbers")[0] == HEADER_LINE),
        "records": F.sum(F.array_size(F.array_remove(is_record, False))),
        "refused_members": F.count("problem"),
    }
    archive_stats = (
        unpack_archives(archives)
        .groupBy("archive_id")
        .agg(
            readable.alias("readable"),
            *(F.when(readable, metric).alias(name) for name, metric in metrics.items())
        )
    )
    digests = archives.select(
        "archive_id", "archive_name", F.sha2("zip_bytes", 256).alias("digest")
    )
    originals = (
        digests.groupBy("digest")
        .agg(F.when(F.count("*") > 1, F.min("archive_id")).alias("copy_of"))
        .dropna()
    )
    return (
        lookup_join(digests, originals, ["digest"])
        .select(
            "archive_id",
            "archive_name",
            F.nullif("copy_of", "archive_id").alias("copy_of"),
        )
        .join(archive_stats, "archive_id", "left")
        .fillna({"readable": True, "sheets": 0, "records": 0, "refused_members": 0})
    )
