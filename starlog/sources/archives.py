"""Text lines from a folder of zip archives.

Deliveries often arrive zipped.  ``read_archive_lines`` reads every
``*.zip`` under a folder with the binary-file source and expands each
archive's members into lines on the executors (``mapInPandas``), so archives
are read in parallel, one task per archive, and no content passes through the
driver.  One archive must fit in a task's memory (the binary source loads a
file whole; keep archives well under 2 GB).

Lines keep their text exactly: members are decoded as UTF-8 and split on
'\\n' only, so a byte-order mark, a trailing '\\r' or blank lines stay in
the line for the parsers to judge.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_CHARS = 4_000_000
LINE_SCHEMA = "archive string, member string, line_no bigint, line string"


def archive_members_to_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(path, content) rows of zip files -> one row per line of each member.

    Members are decompressed as a stream and handed on in batches of about
    ``BATCH_CHARS`` characters, so only the compressed archive is held whole.
    """
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            archive = path.rsplit("/", 1)[-1]
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    with io.TextIOWrapper(zf.open(info), encoding="utf-8", errors="replace", newline="\n") as member:
                        first = 1
                        while lines := member.readlines(BATCH_CHARS):
                            yield pd.DataFrame({
                                "archive": archive,
                                "member": info.filename,
                                "line_no": range(first, first + len(lines)),
                                "line": [line.removesuffix("\n") for line in lines],
                            })
                            first += len(lines)


def read_archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """archive, member, line_no (1-based within the member), line for every
    member of every zip archive under ``folder``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
             .option("recursiveFileLookup", "true").load(folder))
    return files.select("path", "content").mapInPandas(archive_members_to_lines, LINE_SCHEMA)


def delivery_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """file_name, line_no, line of the members whose name starts with ``prefix``,
    the shape of the delivered-lines tables."""
    return lines.filter(F.col("member").startswith(prefix)).select(
        F.col("member").alias("file_name"), "line_no", "line")
