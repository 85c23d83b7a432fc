"""Line-based reader for text files of any size. Large files are split across tasks."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class TextFiles(NamedTuple):
    """A recursive scan of the files under a folder whose names match a glob."""

    scan: DataFrame

    @classmethod
    def below(cls, spark: SparkSession, folder: str, glob: str) -> "TextFiles":
        return cls(
            spark.read.text(
                folder, lineSep="\n", pathGlobFilter=glob, recursiveFileLookup=True
            )
        )

    def lines(self) -> DataFrame:
        """Return `path`, `block_start` and `line`, in file order within each block, with line endings stripped."""
        return self.scan.select(
            _normalize_path(F.col("_metadata.file_path")).alias("path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )

    def paths(self) -> DataFrame:
        """Return the `path` of every input file, including empty files, which produce no rows in the scan.

        Reuses Spark's existing file listing for the scan, which stays in the JVM and never passes through Python.
        """
        spark = self.scan.sparkSession
        input_files = Column(
            getattr(spark._jvm, "org.apache.spark.sql.functions").lit(
                self.scan._jdf.inputFiles()
            )
        )
        paths_df = spark.range(1, numPartitions=1).select(
            F.explode(input_files).alias("path")
        )
        return paths_df.select(_normalize_path(F.col("path")).alias("path"))


def _normalize_path(path: Column) -> Column:
    return F.replace(path, F.lit(":///"), F.lit(":/"))
