"""Raw-file readers for the landing folder.

Each reader returns the landing table the plans expect, with the file path
relative to the landing root, so the same plans run over freshly landed
files and over stored landing tables.

Row order inside a file carries meaning (sections, headers), and Spark's
line readers expose no row number, so text files are read whole
(``wholetext``) and split with ``posexplode``: a file is one task, which
daily report files allow.  Archives and documents are decoded on executors
with ``mapInPandas``, in parallel over files; a file that fails to decode
becomes one error row instead of stopping the job.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FLOW_FIELDS = [
    "client_type", "sec_code", "sector_name", "market_type", "buy_volume", "buy_value",
    "sell_volume", "sell_value", "net_volume", "net_value", "usd",
]
HISTORY_SCHEMA = "symbol string, trade_date string, open double, high double, low double, close double, volume bigint"
SUMMARY_SCHEMA = "archive string, member string, line_no int, line string, landed_at timestamp_ntz"
GRID_SCHEMA = (
    "doc_id string, sheet_or_page int, table_no int, is_main boolean, row_no int, cells array<string>"
)
PAGES_SCHEMA = "doc_id string, page_no int, text string, created string"

# Keep text exactly as delivered: no trimming, only empty fields are null.
CSV_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": ""}


def qualified_root(spark: SparkSession, root: str) -> str:
    """The landing root as the fully qualified URI Spark reports in file paths."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/")


def _relative(spark: SparkSession, root: str, df: DataFrame, column: str = "file_path") -> DataFrame:
    prefix = qualified_root(spark, root) + "/"
    decoded = F.url_decode(F.col(column))
    return df.withColumn(
        "path", F.when(decoded.startswith(prefix), F.substring(decoded, len(prefix) + 1, 1 << 30)).otherwise(decoded)
    )


def _text_lines(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """Every line of every matching file below ``root``: (path, line_no from 1, line, landed_at)."""
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .text(root, wholetext=True)
        .select(
            "value",
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        )
    )
    files = _relative(spark, root, files)
    lines = files.select(
        "path", "landed_at", F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n")).alias("pos", "line")
    )
    return lines.select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "landed_at")


def read_flow_reports(spark: SparkSession, root: str) -> DataFrame:
    """Investor-flow report CSVs below ``root`` as ``flow_report_rows``.

    Every field is read as text with a fixed schema (no inference); the
    header line is skipped and data rows are numbered from 1.  Files in the
    wrong folder are kept here and left out by the cleaning job.
    """
    lines = _text_lines(spark, root, "*.csv").where(F.col("line_no") > 1)
    schema = ", ".join(f"{c} string" for c in FLOW_FIELDS)
    parsed = lines.where(F.col("line") != "").select(
        "path", (F.col("line_no") - 1).cast("int").alias("line_no"),
        F.from_csv("line", schema, CSV_OPTIONS).alias("r"), "landed_at",
    )
    return parsed.select("path", "line_no", *[F.col(f"r.{c}").alias(c) for c in FLOW_FIELDS], "landed_at")


def read_price_histories(spark: SparkSession, root: str) -> DataFrame:
    """Price-history CSVs below ``root`` as ``price_history_rows`` (fixed schema, header skipped)."""
    lines = _text_lines(spark, root, "*.csv").where((F.col("line_no") > 1) & (F.col("line") != ""))
    parsed = lines.select(
        "path", (F.col("line_no") - 1).cast("int").alias("line_no"),
        F.from_csv("line", HISTORY_SCHEMA, CSV_OPTIONS).alias("r"),
    )
    return parsed.select("path", "line_no", *[F.col(f"r.{c}").alias(c) for c in
                                             ("symbol", "trade_date", "open", "high", "low", "close", "volume")])


def read_off_market_reports(spark: SparkSession, root: str, glob: str = "omts*.csv") -> DataFrame:
    """Off-market deal reports below ``root`` as ``off_market_lines`` (every physical line)."""
    return _text_lines(spark, root, glob)


def _binary_files(spark: SparkSession, root: str, glob: str, with_content: bool = True) -> DataFrame:
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    cols = [F.col("path").alias("file_path"), F.col("length").alias("size_bytes"),
            F.col("modificationTime").cast("timestamp_ntz").alias("landed_at")]
    if with_content:
        cols.append("content")
    return _relative(spark, root, df.select(*cols)).drop("file_path")


def text_lines(text: str) -> list[str]:
    """Lines ended by CR, LF or both; other control characters are part of a line."""
    lines = re.split(r"\r\n|\r|\n", text)
    return lines[:-1] if lines[-1] == "" else lines


def unzip_members(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines of every member of each ZIP archive; an unreadable archive is one null row."""
    for batch in batches:
        for path, content, landed in zip(batch["path"], batch["content"], batch["landed_at"]):
            out = []
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for member in archive.namelist():
                        text = archive.read(member).decode("latin-1")
                        for i, line in enumerate(text_lines(text), start=1):
                            out.append((path, member, i, line, landed))
            except (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, RuntimeError):
                # RuntimeError covers encrypted members and unknown compression methods.
                out = [(path, None, None, None, landed)]
            yield pd.DataFrame(out, columns=["archive", "member", "line_no", "line", "landed_at"])


def read_summary_archives(spark: SparkSession, root: str, glob: str = "*.Z") -> DataFrame:
    """Market-summary archives (ZIP) below ``root`` as ``summary_lines``, unpacked in memory."""
    files = _binary_files(spark, root, glob).select("path", "content", "landed_at")
    return files.mapInPandas(unzip_members, SUMMARY_SCHEMA)


Decoder = Callable[[str, bytes], Iterable[tuple]]


def decode_documents(
    spark: SparkSession, root: str, glob: str, decoder: Decoder, output: str = "grid"
) -> DataFrame:
    """Decode workbooks or PDFs below ``root`` with a caller-supplied ``decoder``.

    ``decoder(path, content)`` yields grid rows ``(sheet_or_page, table_no,
    is_main, row_no, cells)`` (``output='grid'``) or page rows ``(page_no,
    text, created)`` (``output='pages'``).  A document whose decoder raises
    becomes one grid row with ``sheet_or_page`` 0 and null cells, or one page
    row with ``page_no`` 0 and null text; none of its other rows are kept.
    """
    schema = GRID_SCHEMA if output == "grid" else PAGES_SCHEMA
    columns = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    out = [(path, *row) for row in decoder(path, bytes(content))]
                except Exception:  # whatever the caller's decoder raises costs its own document only
                    out = [(path, 0, 0, True, 0, None) if output == "grid" else (path, 0, None, None)]
                yield pd.DataFrame(out, columns=columns)

    files = _binary_files(spark, root, glob).select("path", "content")
    return files.mapInPandas(run, schema)


def catalog_landing(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Every file below ``root`` as ``landed_files`` (content is never read)."""
    return _binary_files(spark, root, glob, with_content=False).select("path", "size_bytes", "landed_at")
