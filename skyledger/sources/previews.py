"""Versioned CSV previews of the rows dry runs would load, stored as ``<folder>/edition=N/run_id=R/*.csv``.

A run's current preview comes from the latest committed version (``edition``) that includes the run. Rewriting a
run therefore replaces its preview, while a partial write replaces nothing. Runs that are included in a version
but have no rows are listed in ``<folder>/blank/edition=N``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from skyledger import folders
from skyledger.schemas import OBSERVATION_SCHEMA, OBSERVATION_COLUMNS, schema_of

_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}
_LOSSLESS_CSV_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_previews(
    observations: DataFrame,
    folder: str,
    per: str = "run_id",
    blank: DataFrame | None = None,
) -> str:
    """Write previews partitioned by the ID column ``per``, and return the new version's directory.

    IDs listed in ``blank`` get an empty preview.
    """
    spark = observations.sparkSession
    version = folders.get_next_version(spark, folder)
    version_dir = folders.version_path(folder, version)
    folders.make_dirs(spark, version_dir)
    if blank is not None:
        blank.select(per).write.parquet(
            folders.version_path(f"{folder}/blank", version)
        )
    rebalanced = observations.select(per, *OBSERVATION_COLUMNS).hint("rebalance", per)
    rebalanced.write.partitionBy(per).options(
        **_CSV_DIALECT, **_LOSSLESS_CSV_OPTIONS, **folders.SUCCESS_MARKER_OPTIONS
    ).csv(version_dir, "append")
    return version_dir


def _latest_versions(
    spark: SparkSession, folder: str, versions: list[int], per: str
) -> DataFrame:
    version_dirs = [folders.version_path(folder, version) for version in versions]
    preview_versions = spark.createDataFrame(
        [], schema_of(edition="int", **{per: "bigint"})
    )
    if (
        per
        in (
            files := spark.read.load(version_dirs, "binaryFile", basePath=folder)
        ).columns
    ):
        preview_versions = files.select(*preview_versions.columns)
    if folders.exists(spark, f"{folder}/blank"):
        empty_previews = spark.read.schema(f"edition int, {per} bigint").parquet(
            f"{folder}/blank"
        )
        preview_versions = preview_versions.unionByName(
            empty_previews.filter(col("edition").isin(versions))
        )
    return preview_versions.groupBy(per).agg(expr("max(edition) AS edition"))


def read_previews(spark: SparkSession, folder: str, per: str = "run_id") -> DataFrame:
    """Read the latest committed version of each preview, with the ID column ``per`` first."""
    versions = folders.list_committed_versions(spark, folder)
    version_dirs = [folders.version_path(folder, version) for version in versions]
    partition_schema = schema_of(edition="int", **{per: "bigint"})
    # A custom null marker preserves a quoted "" as an empty string, while an empty field is still read as null.
    previews = (
        spark.read.schema(StructType([*OBSERVATION_SCHEMA, *partition_schema]))
        .options(
            **_CSV_DIALECT,
            multiLine=True,
            nullValue="\0",
            **({"basePath": folder} if version_dirs else {}),
        )
        .csv(version_dirs)
    )
    if len(version_dirs) > 1:
        previews = previews.join(
            _latest_versions(spark, folder, versions, per),
            [per, "edition"],
            "left_semi",
        )
    return previews.select(per, *OBSERVATION_COLUMNS)
