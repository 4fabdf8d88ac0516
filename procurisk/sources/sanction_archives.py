"""The federal sanction lists from their archives to the sanctions table.

Each download is a ZIP file named by its day, in a folder named by its list:
``CEIS/20240131_CEIS.zip``.  The table is partitioned by list and day of
collection.  Loading a collection again replaces its partition, so a repeated or
restarted run adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurisk import schemas
from procurisk.session import work_path
from procurisk.sources.raw_lines import archive_lines, listed, named_records
from procurisk.sources.register_loads import SANCTION_COLUMNS, SANCTION_LAYOUTS, sanctions


def load_sanction_archives(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Append every archive under ``landing`` to the sanctions at ``table``; return the table.

    Columns are found by name in each file, whatever their order; dates are
    day/month/year, and text that isn't a date gives null.
    """
    lines = archive_lines(listed(spark, f"{landing.rstrip('/')}/*/*.zip"), work_path(spark, "sanction-lines"))
    lists = {}
    for origin, (rename, _) in SANCTION_LAYOUTS.items():
        rows = named_records(lines.where(F.col("arquivo").rlike(f"/{origin}/[^/]+$")), list(rename))
        day = F.regexp_replace("arquivo", r"^.*/(\d{4})(\d{2})(\d{2})[^/]*$", "$1-$2-$3")
        lists[origin] = rows.withColumn("_collected", day)
    (
        sanctions(lists, collected="_collected")
        .repartition("base_origem", "data_coleta")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("base_origem", "data_coleta")
        .parquet(table)
    )
    return spark.read.schema(schemas.TABLES["punicao"]).parquet(table).select(*SANCTION_COLUMNS)
