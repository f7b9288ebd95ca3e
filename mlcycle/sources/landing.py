"""Landed CSV event files: parse with the declared schema, never inferred.

Two entry points share one parser.  ``read_landed_csv`` reads files from
storage; ``parse_landed_lines`` parses a table holding the files' physical
lines (file name, line number, text), which is how landed files arrive when a
loader copies them into a table first.  A file's header says where each declared
field stands.  The cells are put into the declared order as text and then go
through Spark's CSV parser (``from_csv``), so any number of header variants costs
one projection.  A cell that does not parse as its type is NULL and the row is
kept; quoted cells may hold commas; cells are not trimmed; an empty cell is NULL;
times without a zone are UTC and a zone is honoured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The declared event schema of landed files.
EVENT_FIELDS = {
    "customer_id": "string",
    "event_ts": "timestamp",
    "amount": "double",
    "region": "string",
    "label": "int",
    "channel": "string",
}
EVENT_DDL = ", ".join(f"{name} {kind}" for name, kind in EVENT_FIELDS.items())
CSV_OPTIONS = {"mode": "PERMISSIVE", "timeZone": "UTC", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
# A cell after its comma: quoted, where doubled quotes stand for one, or plain.
CELL = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'


def _text(line: str) -> Column:
    return F.regexp_replace(line, "[\r\n]+$", "")


def _header_names(header: Column) -> Column:
    return F.transform(F.split(header, ","), lambda name: F.trim(name))


def _parsed(text: Column, header: Column) -> Column:
    """The declared fields of a data line, as a struct."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(CELL), F.lit(1))
    ordered = [F.coalesce(F.try_element_at(cells, F.nullif(F.array_position(_header_names(header), name), F.lit(0)).cast("int")),
                          F.lit("")) for name in EVENT_FIELDS]
    return F.from_csv(F.concat_ws(",", *ordered), F.lit(EVENT_DDL), CSV_OPTIONS)


def read_landed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files, matching columns by header name; fields that a file
    lacks read NULL.  A line equal to its file's header is never data."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_at"), _text("value").alias("_line"))
    headers = (lines.filter(F.col("_start") == 0).groupBy("_file")
               .agg(F.min_by("_line", "_at").alias("_header")))
    data = lines.join(headers, "_file").filter((F.trim("_line") != "") & (F.col("_line") != F.col("_header")))
    return data.select(_parsed(F.col("_line"), F.col("_header")).alias("_r")).select("_r.*")


def carried_fields(lines: DataFrame, line_no_col: str = "line_no", line_col: str = "line") -> list[str]:
    """The declared fields that at least one file's header names."""
    names = _header_names(_text(line_col))
    found = lines.filter(F.col(line_no_col) == 1).agg(
        *[F.bool_or(F.array_contains(names, name)).alias(name) for name in EVENT_FIELDS]).first()
    return [name for name in EVENT_FIELDS if found[name]]


def parse_landed_lines(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no",
                       line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse landed files held as lines: line 1 of each file is its header and
    fields map to the declared schema by header name.  One row per data line
    that isn't blank, with the columns of ``lines`` named in ``keep``."""
    headers = lines.filter(F.col(line_no_col) == 1).select(file_col, _text(line_col).alias("_header"))
    data = lines.filter((F.col(line_no_col) > 1) & (F.trim(_text(line_col)) != "")).join(headers, file_col)
    return data.select(*keep, _parsed(_text(line_col), F.col("_header")).alias("_r")).select(*keep, "_r.*")


def landed_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """CSV files as they land anywhere below ``folder``, as a stream of parsed rows.

    Rows carry the micro-batch's time as ``ingest_ts`` and their file's address as
    ``source_file``.  A file's header may stand in any order, so one task reads the
    file whole: loaders should cut files below some hundred megabytes.  Larger ones
    are for ``read_landed_csv``, which splits them."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.text(folder, wholetext=True, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("source_file"), F.split("value", "\r\n|\r|\n").alias("_lines"))
    data = (files.select("source_file", F.col("_lines")[0].alias("_header"), F.posexplode("_lines").alias("_at", "_line"))
            .filter((F.col("_at") > 0) & (F.trim("_line") != "")))
    return (data.select(_parsed(F.col("_line"), F.col("_header")).alias("_r"), "source_file")
            .select("_r.*", F.current_timestamp().alias("ingest_ts"), "source_file"))
