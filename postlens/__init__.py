"""postlens: Spark-native analytics for campaign-season social-media posts.

The package cleans raw hashtag exports into a post table, tokenizes post texts
and author bios, and computes daily activity, engagement, regional, client,
geographic and vocabulary reports as DataFrames, plus chart-ready JSON exports.

Layout:
    functions/  column expressions (dates, counts, tokenizer, token-list codec)
    operators/  DataFrame -> DataFrame transformations (reports, rankings, cleaning)
    sources/    readers and writers (Parquet tables, CSV interchange, JSON exports)
    plans/      runnable jobs taking (spark, tables_dir) that read, compute and write
    streaming/  Structured Streaming versions of the cleaning and reporting jobs
"""

__version__ = "0.1.0"
