"""Runnable jobs.  Each takes (spark, tables_dir), reads the stored tables,
computes one report, writes its outputs under the shared folder and returns
the report as a DataFrame."""
