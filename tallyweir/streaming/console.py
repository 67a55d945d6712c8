"""Console sink that prints every row of a batch, untruncated, from the executors.

Output goes to executor stdout: the terminal in local mode, or the executor logs on a cluster. Set
``spark.tallyweir.console`` to append to a file or device on each executor instead.
"""

from __future__ import annotations

import fcntl
import sys
from collections.abc import Iterable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, replace

CONSOLE = "spark.tallyweir.console"
PREVIEW_WIDTH = 60

# Escape characters that would act as field delimiters, line breaks or terminal control codes.
ESCAPES = {"\\": r"\\", "|": r"\|", "\n": r"\n", "\r": r"\r", "\x1b": r"\e"}


def print_rows(df: DataFrame, title: str) -> None:
    """Print each row as a pipe-delimited line prefixed with ``title``."""
    path = df.sparkSession.conf.get(CONSOLE, None)

    # Nested so that it is pickled by value and executors do not need this package installed.
    def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with open(path or sys.stdout.fileno(), "ab", closefd=bool(path)) as console:
                # Lock the file so that tasks on the same host do not interleave their output.
                with suppress(OSError):
                    fcntl.lockf(console, fcntl.LOCK_EX)
                console.write(b"".join(batch["line"].to_numpy(zero_copy_only=False)))
                console.flush()
                with suppress(OSError):
                    fcntl.lockf(console, fcntl.LOCK_UN)
        return iter(())

    line = concat_ws("|", lit(f"{title} "), *map(_format_field, df.columns), lit("\n"))
    lines_df = df.select(line.cast("binary").alias("line"))
    lines_df.mapInArrow(write_batches, lines_df.schema).write.format("noop").mode(
        "append"
    ).save()


def preview_rows(df: DataFrame, title: str, limit: int) -> None:
    """Print the row count and up to ``limit`` rows on the driver, truncating long values."""
    row_count = df.count()
    print(f"{title}: {min(limit, row_count)} of {row_count} rows")
    df.show(limit, truncate=PREVIEW_WIDTH)


def _format_field(name: str) -> Column:
    text = col(name).cast("string")
    for character, escape in ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    return coalesce(text, lit("NULL"))
