"""Records of CSV files whose headers differ, read together whatever their width.

A record is its list of cells beside the header of its file. That allows one read for all files of a
folder: column names, types and samples are then ordinary aggregates over cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.runtime import stage
from ledgerline.sources.files import (
    CSV_OPTIONS, CSV_SPLIT, decoded_path, file_listing, first_lines, header_fields, null_tokens, relative_path,
)

WHOLE = r"^\s*[+-]?\d+\s*$"
NUMBER = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))\s*$"
BOOLEANS = ["true", "True", "TRUE", "false", "False", "FALSE"]


def csv_headers(spark: SparkSession, root: str) -> DataFrame:
    """(path, header) of every CSV file below a folder; an empty file has an empty header."""
    heads = first_lines(spark, root).select(decoded_path(F.col("file_path")).alias("path"), header_fields(F.col("first_line")).alias("header"))
    files = file_listing(spark, root, "*.csv").select("path")
    return files.join(heads, "path", "left").withColumn("header", F.coalesce("header", F.array().cast("array<string>")))


def csv_records(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(headers, records) of the CSV files below a folder.

    A record has path, header, cells (as many as the header, null where missing or a null token), its
    place in the file as `at`, and `short` if cells are missing. Records with more cells than
    the header are left out. Each file is parsed once, into the shared scratch folder.
    """
    headers = stage(csv_headers(spark, root), spark, "csv-headers")
    width = headers.agg(F.max(F.size("header"))).first()[0] or 1
    columns = [f"c{i}" for i in range(width)]
    raw = (spark.read.schema(", ".join(f"{c} string" for c in [*columns, "line"])).options(**CSV_OPTIONS)
           .option("header", "true").option("columnNameOfCorruptRecord", "line")
           .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").csv(root))
    # Only a record of another width than the widest header keeps its line.
    count = F.when(F.col("line").isNull(), width).otherwise(F.size(F.split("line", CSV_SPLIT)))
    parsed = stage(raw.select(decoded_path(F.col("_metadata.file_path")).alias("path"), F.array(*columns).alias("cells"),
                              count.alias("count"), F.monotonically_increasing_id().alias("at")), spark, "csv-records")
    cells = F.transform(F.slice("cells", 1, F.size("header")), lambda cell: null_tokens(cell))
    return headers, parsed.join(headers, "path").where(F.col("count") <= F.size("header")).select(
        "path", "header", cells.alias("cells"), "at", (F.col("count") < F.size("header")).alias("short"))


def cell_counts(cell: Column) -> list[Column]:
    """Aggregates of a column's cells from which its type follows; they merge in any order."""
    count = lambda test, name: F.count_if(test).alias(name)
    return [F.count(F.lit(1)).alias("n_cells"), count(cell.isNull(), "null_cells"), count(cell.rlike(NUMBER), "n_numbers"),
            count(cell.rlike(WHOLE) & F.trim(cell).try_cast("bigint").isNotNull(), "n_whole"), count(cell.isin(BOOLEANS), "n_booleans")]


def column_type() -> Column:
    """The narrowest type that holds every cell: bigint, double (also with gaps), boolean or string."""
    n = F.col("n_cells")
    return (F.when(F.coalesce(n, F.lit(0)) == 0, "string").when(F.col("n_whole") == n, "bigint")
            .when(F.col("n_numbers") == n - F.col("null_cells"), "double").when(F.col("n_booleans") == n, "boolean").otherwise("string"))


def csv_column_types(spark: SparkSession, root: str, n_sample: int = 5) -> DataFrame:
    """One row per file and header field: path, position, column_name, data_type, null_cells, sample.

    The type comes from all cells. The sample holds the first records' cells in file order, as
    text, nulls kept. Empty files have no row.
    """
    headers, records = csv_records(spark, root)
    spread = F.posexplode("cells").alias("position", "cell")
    types = records.select("path", spread).groupBy("path", "position").agg(*cell_counts(F.col("cell")))
    place = F.row_number().over(Window.partitionBy("path").orderBy("at"))
    first = records.withColumn("place", place).where(F.col("place") <= n_sample).select("path", "place", spread)
    samples = first.groupBy("path", "position").agg(F.sort_array(F.collect_list(F.struct("place", "cell")))["cell"].alias("sample"))
    fields = headers.select("path", F.posexplode("header").alias("position", "column_name"))
    return fields.join(types, ["path", "position"], "left").join(samples, ["path", "position"], "left").select(
        relative_path(F.col("path"), root).alias("path"), (F.col("position") + 1).alias("position"), "column_name",
        column_type().alias("data_type"), F.coalesce("null_cells", F.lit(0)).alias("null_cells"),
        F.coalesce("sample", F.array().cast("array<string>")).alias("sample"))
