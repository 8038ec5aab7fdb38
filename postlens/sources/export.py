"""Chart-ready JSON exports: JSON Lines for series, name/value pairs and heat
maps, and a single ordered JSON array for small ranked reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def series_json(df: DataFrame, key: str, value: str) -> DataFrame:
    """``{"value":[key, n]}`` per row; key and value keep their own JSON types."""
    pair = F.array(F.col(key).cast("variant"), F.col(value).cast("variant"))
    return df.select(F.to_json(F.struct(pair.alias("value"))).alias("value"))


def name_value_json(df: DataFrame, name: str, value: str) -> DataFrame:
    """``{"name":key,"value":n}`` per row."""
    return df.select(F.to_json(F.struct(F.col(name).alias("name"),
                                        F.col(value).alias("value"))).alias("value"))


def heatmap_json(df: DataFrame, lat: str = "lat", lng: str = "lng",
                 count: str = "n_posts") -> DataFrame:
    """``{"lat":y,"lng":x,"count":n}`` per row."""
    return df.select(F.to_json(F.struct(F.col(lat).alias("lat"), F.col(lng).alias("lng"),
                                        F.col(count).alias("count"))).alias("value"))


def json_array(df: DataFrame, order_by: str, fields: list[str]) -> DataFrame:
    """One row holding a JSON array of ``fields`` objects in ``order_by`` order.

    For small ranked reports only (a top-k list): the rows are gathered into
    one array.
    """
    records = df.select(F.struct(F.col(order_by).alias("o"),
                                 F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("j")).alias("r"))
    gathered = records.agg(F.sort_array(F.collect_list("r")).alias("rs"))
    return gathered.select(F.concat(F.lit("["), F.array_join(F.transform("rs", lambda r: r["j"]), ","),
                                    F.lit("]")).alias("value"))


def write_lines(json_df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON document per line, in the DataFrame's order."""
    json_df.write.mode(mode).text(path)


def export_series(df: DataFrame, key: str, value: str, path: str) -> None:
    write_lines(series_json(df, key, value), path)


def export_name_value(df: DataFrame, name: str, value: str, path: str) -> None:
    write_lines(name_value_json(df, name, value), path)


def export_heatmap(df: DataFrame, path: str) -> None:
    write_lines(heatmap_json(df), path)


def export_json_array(df: DataFrame, order_by: str, fields: list[str], path: str) -> None:
    write_lines(json_array(df, order_by, fields).coalesce(1), path)
