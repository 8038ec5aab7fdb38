"""End-to-end run and the hot-spot summary."""

import json
import os

from postlens.operators import reports as R
from postlens.operators.geo import geo_hotspot_clusters
from postlens.plans.suite import report_suite_job
from postlens.session import local_path
from postlens.sources.tables import read_posts


def test_report_suite_writes_all_reports(spark, sf_small):
    out = {r.report: r for r in report_suite_job(spark, sf_small).collect()}
    assert len(out) == 12
    clean = spark.read.parquet(os.path.join(os.path.dirname(out["daily_likes"].path), "clean", "posts"))
    exp = sorted(map(tuple, R.daily_likes(clean).collect()))
    got = sorted(map(tuple, spark.read.parquet(out["daily_likes"].path + "/report").collect()))
    assert got == exp
    for name in ("daily_posts", "geo_heatmap", "top_liked_posts"):
        folder = local_path(out[name].path + "/json")
        for f in os.listdir(folder):
            if f.startswith("part-"):
                for line in open(os.path.join(folder, f), encoding="utf-8"):
                    json.loads(line)


def test_hotspots_cover_every_located_post(spark, sf_small):
    posts = read_posts(spark, sf_small)
    hot = geo_hotspot_clusters(posts, k=5).collect()
    located = R.with_coordinates(posts).count()
    assert sum(r.n_posts for r in hot) == located
    assert len(hot) <= 5


def test_report_suite_from_csv_exports(spark, odd_dir, scratch):
    from postlens.sources.csv_io import write_exports
    from postlens.sources.tables import read_feed_posts, read_feeds

    exports = os.path.join(scratch, "exports")
    write_exports(read_feed_posts(spark, odd_dir), read_feeds(spark, odd_dir), exports)
    from_csv = {r.report: r.n_rows for r in report_suite_job(spark, odd_dir, exports).collect()}
    from_table = {r.report: r.n_rows for r in report_suite_job(spark, odd_dir).collect()}
    assert from_csv == from_table
