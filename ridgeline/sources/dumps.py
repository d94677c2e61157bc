"""Raw dump lines: one product or review record per line.

Records arrive as JSON, as Python 3 dict literals, or in Python 2 style
(``u'..'`` strings, ``\\xe9`` escapes); ``None`` and ``null`` both mean null.
Lines are never evaluated as code: JSON lines are parsed in the JVM, and
only the remaining lines go through a vectorised pandas UDF that reads them
with Python's literal parser. Every parsed record becomes canonical JSON
text, so everything downstream is ordinary Spark JSON handling.

Dump files are read with ``spark.read.text`` (the codec comes from the ``.gz``
suffix); :func:`number_lines` attaches 1-based line positions right after the scan.
"""

from __future__ import annotations

import ast
import io
import json
import sys
import tokenize

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType
from pyspark import cloudpickle

from ridgeline.functions.json import with_whole_json
from ridgeline.functions.trades import is_object
from ridgeline.operators.joins import bounded_broadcast
from ridgeline.session import scratch_path
from ridgeline.sources.tables import materialize

# JSON spellings of constants, mapped to Python's (same length, so the line can
# be patched in place at the tokenizer's positions).
JSON_CONSTANTS = {"null": "None", "true": "True", "false": "False"}


def _python_literal(text: str):
    lines = text.splitlines(keepends=True) or [text]
    patched = [list(line) for line in lines]
    try:
        for tok in tokenize.generate_tokens(io.StringIO(text).readline):
            if tok.type == tokenize.NAME and tok.string in JSON_CONSTANTS:
                row, col = tok.start
                patched[row - 1][col:col + len(tok.string)] = JSON_CONSTANTS[tok.string]
        return ast.literal_eval("".join("".join(p) for p in patched))
    except Exception:
        return None


def literal_record(line: str | None) -> str | None:
    """Canonical JSON text of a line holding one dict literal, else None.

    Tries strict JSON first, then Python literal syntax. Values JSON cannot
    hold (bytes, sets, complex numbers, infinities) make the line a
    non-record.
    """
    if line is None:
        return None
    text = line.strip()
    if not text.startswith("{"):
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        obj = _python_literal(text)
    if not isinstance(obj, dict):
        return None
    try:
        text = json.dumps(obj, ensure_ascii=False, allow_nan=False)
        # Python 2 wrote characters beyond U+FFFF as two escapes; a lone half becomes U+FFFD.
        return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
    except (TypeError, ValueError):
        return None


# Ship the parser with the UDF itself, so Python workers need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(StringType())
def literal_record_udf(lines: pd.Series) -> pd.Series:
    return lines.map(literal_record)


def parse_dump_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``parsed`` (the line is one dict literal) and ``record`` (it as JSON text).

    Lines that are valid JSON objects are handled in the JVM; the pandas UDF
    receives only the other lines' text (nulls for the rest), in Arrow
    batches.
    """
    d = with_whole_json(lines, line, "__v").withColumn("__jvm", F.coalesce(is_object(F.col("__v")), F.lit(False)))
    py = literal_record_udf(F.when(~F.col("__jvm"), F.col(line)))
    d = d.withColumn("__py", py)
    record = F.when(F.col("__jvm"), F.to_json("__v")).otherwise(F.col("__py"))
    d = d.withColumn("record", record).drop("__v", "__jvm", "__py")
    return d.withColumn("parsed", F.col("record").isNotNull())


def record_map(record: Column | str) -> Column:
    """The record as map<string,string>: text values as text, nested values as
    JSON text, JSON null as null."""
    col = F.col(record) if isinstance(record, str) else record
    return F.from_json(col, "map<string,string>")


def field(m: Column, name: str) -> Column:
    """Value of key ``name`` compared case-insensitively (last one wins)."""
    return F.try_element_at(F.map_values(F.map_filter(m, lambda k, v: F.lower(k) == name)), F.lit(-1))


def number_lines(text_lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Attach ``file_name`` and 1-based ``line_no`` to a ``spark.read.text`` scan.

    A gzip file is read by one task, a large plain file by several, each from its
    own offset. Ids taken straight after the scan rise within such a split; a
    line's number is its place there plus the lines of the file's earlier splits.
    """
    split = ["path", "split_start"]
    # Spark gives the name as in a URL, where a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    lines = text_lines.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split_start"),
        name.alias(file_col), F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    counts = lines.groupBy(*split).agg(F.min("id").alias("first_id"), F.count("*").alias("lines"))
    earlier = F.sum("lines").over(Window.partitionBy("path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1))
    shifts = counts.select(*split, (F.coalesce(earlier, F.lit(0)) + 1 - F.col("first_id")).alias("shift"))
    spark = text_lines.sparkSession
    shifts = materialize(shifts, scratch_path(spark, "line-numbers"))
    return lines.join(bounded_broadcast(shifts), split).select(file_col, (F.col("id") + F.col("shift")).alias("line_no"), "line")


def read_dump_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Raw lines of gzip (or plain) dump files with file name and line number."""
    return number_lines(spark.read.text(paths))
