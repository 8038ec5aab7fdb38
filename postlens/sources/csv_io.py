"""CSV interchange: raw hashtag exports, the headerless clean-table CSV and
tab-separated count files.

CSV settings that matter for fidelity:
- ``escape='"'``: a quote inside a quoted field is doubled, as in RFC 4180;
  Spark's default backslash escape would corrupt such fields.
- ``ignoreLeadingWhiteSpace`` / ``ignoreTrailingWhiteSpace`` off when
  writing, so values such as ``" Postwave Web"`` keep their spaces.
- ``multiLine`` when texts hold newlines; such files are read one task per
  file, which also keeps the line order of each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.columns import to_post_id
from postlens.functions.text import decode_tokens, encode_tokens
from postlens.schema import CLEAN_COLUMNS, EXPORT_COLUMNS, COLUMN_TYPES
from postlens.session import broadcast_if_small, path_exists

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Readers treat only an unquoted empty field as null; a quoted empty field
# ("") stays the empty string, as the writers print it.  The sentinel is a
# character that never occurs in a field.
_READ_NULL = "\u0000"

_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "lineSep": "\n",
}


def _convert(name: str):
    """Expression turning a text field into its declared type."""
    c = F.col(name)
    t = COLUMN_TYPES[name].simpleString()
    if name in ("tweet_id", "user_id"):
        return to_post_id(c).alias(name)
    if t.startswith("array"):
        return decode_tokens(c).alias(name)
    if t == "string":
        return c.alias(name)
    return c.try_cast(t).alias(name)


def _string_schema(columns: list[str]) -> str:
    return ", ".join(f"`{c}` string" for c in columns)


def read_raw_posts(spark: SparkSession, paths: str | list[str],
                   rename: dict[str, str] | None = None) -> DataFrame:
    """Read headered CSV exports, binding columns by header name.

    Every field is read as text and converted to its declared type; header
    lines repeated inside merged files are dropped.  Each line gets the
    export file it came from (``file_path``) and its position in that file
    (``line_no``, 2 for the first data line), because multi-line files are
    read whole by one task in file order.  ``raw_id`` is the post id as printed,
    which tells posts apart even where ``tweet_id`` cannot be read as a number.
    """
    df = (spark.read.options(header=True, multiLine=True, escape='"', mode="PERMISSIVE",
                              nullValue=_READ_NULL)
          .option("enforceSchema", False).csv(paths))
    for old, new in (rename or {}).items():
        df = df.withColumnRenamed(old, new)
    missing = [c for c in EXPORT_COLUMNS if c not in df.columns]
    for c in missing:
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.select(*EXPORT_COLUMNS, F.col("_metadata.file_path").alias("file_path"),
                   F.monotonically_increasing_id().alias("_pos"))
    # A multi-line file is read whole, in order, by one task, so its records
    # carry consecutive ids; a record's line is its distance from the file's
    # first id (the header is line 1).  Numbering happens before repeated
    # headers are dropped, so every record keeps its position in the file.
    first = broadcast_if_small(df.groupBy("file_path").agg(F.min("_pos").alias("_first")))
    df = df.join(first, "file_path").withColumn(
        "line_no", (F.col("_pos") - F.col("_first") + 2).cast("long"))
    df = df.where(F.col("tweet_id").isNull() | (F.col("tweet_id") != F.lit("tweet_id")))
    return df.select(*[_convert(c) for c in EXPORT_COLUMNS], "file_path", "line_no",
                     F.nullif("tweet_id", F.lit("")).alias("raw_id"))


def write_raw_posts(raw: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write merged export lines as headered CSV; ``mode='append'`` adds to an
    existing merged file, the default fails if it exists."""
    raw.write.mode(mode).options(header=True, **_WRITE_OPTIONS).csv(path)


def write_merged_posts(raw: DataFrame, path: str, append: bool = False) -> None:
    """Write export lines as one merged CSV with a single header: the part files,
    joined in order of name, are a valid CSV file.

    An existing merged CSV is added to if ``append`` is set, else the call fails.
    """
    exists = path_exists(raw.sparkSession, path)
    if exists and not append:
        raise FileExistsError(f"{path} exists; pass append=True to add to it")
    # The header is the first partition and so the first part file; when adding
    # lines that partition is empty, which keeps them behind the header.
    first = raw.sparkSession.range(1, numPartitions=1).where(F.col("id") < (0 if exists else 1))
    header = first.select(*[F.lit(c).alias(c) for c in raw.columns])
    lines = raw.select(*[
        (F.date_format(c, TIMESTAMP_FORMAT) if t.startswith("timestamp") else F.col(c).cast("string")).alias(c)
        for c, t in raw.dtypes])
    header.unionByName(lines).write.mode("append").options(header=False, **_WRITE_OPTIONS).csv(path)


def encode_clean_posts(posts: DataFrame) -> DataFrame:
    """The clean table with token lists in their printed ``['a', 'b']`` form."""
    cols = [encode_tokens(c).alias(c) if c.endswith("_tokenize") else F.col(c)
            for c in CLEAN_COLUMNS]
    return posts.select(*cols)


def write_clean_posts(posts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the clean table as headerless 18-field CSV (quotes doubled,
    timestamps as ``yyyy-MM-dd HH:mm:ss``)."""
    encode_clean_posts(posts).write.mode(mode).options(header=False, **_WRITE_OPTIONS).csv(path)


def read_clean_posts(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read the headerless 18-field clean CSV with its declared schema; commas
    inside quoted fields do not split, printed token lists become arrays."""
    raw = (spark.read.schema(_string_schema(CLEAN_COLUMNS))
           .options(header=False, escape='"', multiLine=multi_line, lineSep="\n", mode="PERMISSIVE",
                    nullValue=_READ_NULL)
           .csv(path))
    return raw.select(*[_convert(c) for c in CLEAN_COLUMNS])


def write_counts(df: DataFrame, key: str, value: str, path: str,
                 mode: str = "errorifexists") -> None:
    """Write ``key<TAB>count`` lines for a later job."""
    (df.select(F.col(key), F.col(value).cast("long"))
     .write.mode(mode).options(sep="\t", header=False, quoteAll=False, **_WRITE_OPTIONS)
     .csv(path))


def read_counts(spark: SparkSession, path: str, key: str = "key", value: str = "n") -> DataFrame:
    """Read ``key<TAB>count`` lines; a key read back as null or empty is ''."""
    df = (spark.read.schema(f"`{key}` string, `{value}` bigint")
          .options(sep="\t", header=False, escape='"', multiLine=True, lineSep="\n", mode="FAILFAST",
                   nullValue=_READ_NULL)
          .csv(path))
    return df.select(F.coalesce(F.col(key), F.lit("")).alias(key), F.col(value))


def read_exports(spark: SparkSession, exports_dir: str, feeds: DataFrame) -> DataFrame:
    """Export lines of every file listed in ``feeds`` (``file_path`` relative
    to ``exports_dir``), tagged with its ``feed_id``.

    Each export is read on its own, so its header binds its columns by name
    even when exports order their columns differently; the reads are then
    concatenated, keeping every line.  The export list is brought to the
    driver: it holds one row per file.
    """
    parts = []
    for row in feeds.select("feed_id", "file_path").collect():
        part = read_raw_posts(spark, f"{exports_dir.rstrip('/')}/{row.file_path}")
        parts.append(part.drop("file_path").withColumn("feed_id", F.lit(row.feed_id).cast("int")))
    if not parts:
        raise ValueError("the export list is empty")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*EXPORT_COLUMNS, "feed_id", "line_no", "raw_id")


def write_exports(lines: DataFrame, feeds: DataFrame, exports_dir: str) -> None:
    """Write export lines back out in the export layout that
    :func:`read_exports` reads: per export file, one headered CSV file with
    its lines in line order.  An export is a single file by nature, so each
    is written by one task (the sorted ranges are concatenated in order)."""
    for row in feeds.select("feed_id", "file_path").collect():
        part = (lines.where(F.col("feed_id") == row.feed_id).orderBy("line_no")
                .select(*EXPORT_COLUMNS).coalesce(1))
        write_raw_posts(part, f"{exports_dir.rstrip('/')}/{row.file_path}")
