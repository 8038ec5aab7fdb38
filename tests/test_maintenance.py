"""Stored-table jobs: resumable preparation, upserts and reruns."""

import pytest

from postlens.operators.prepare import prepare_posts
from postlens.plans import maintenance
from postlens.schema import CLEAN_COLUMNS
from postlens.sources.tables import read_feed_posts, read_feeds, read_stop_words
from postlens.sources.runs import finished, write_once
from tests.oracle import same_rows


def _same(a, b):
    return same_rows(a.select(*CLEAN_COLUMNS), b.select(*CLEAN_COLUMNS))


def test_resume_after_stop_equals_one_full_run(spark, odd_dir, scratch):
    table = f"{scratch}/posts"
    first = maintenance.prepare_by_export(spark, odd_dir, table, stop_after=1)
    assert first is not None
    maintenance.prepare_by_export(spark, odd_dir, table, stop_after=1)
    final = maintenance.prepare_by_export(spark, odd_dir, table)
    full = prepare_posts(read_feed_posts(spark, odd_dir), read_feeds(spark, odd_dir),
                         read_stop_words(spark, odd_dir))
    assert _same(final, full)
    again = maintenance.prepare_by_export(spark, odd_dir, table)
    assert _same(again, full)


def test_upsert_rerun_changes_nothing(spark, sf_small, scratch):
    once = maintenance.upsert_clean_posts_job(spark, sf_small, out_dir=f"{scratch}/once")
    twice = maintenance.upsert_clean_posts_job(spark, sf_small, f"{scratch}/once", f"{scratch}/twice")
    assert _same(once, twice)
    assert once.groupBy("tweet_id").count().where("count > 1").count() == 0


def test_refresh_rerun_changes_nothing(spark, sf_small, scratch):
    once = maintenance.refresh_engagement_job(spark, sf_small, out_dir=f"{scratch}/once")
    twice = maintenance.refresh_engagement_job(spark, sf_small, f"{scratch}/once", f"{scratch}/twice")
    assert sorted(map(tuple, once.select("tweet_id", "likes", "retweet_count").collect())) == \
        sorted(map(tuple, twice.select("tweet_id", "likes", "retweet_count").collect()))


def test_prepare_refuses_existing_output_unless_overwrite(spark, sf_small, scratch):
    import pytest

    from postlens.plans.cleaning import prepare_posts_to

    out = f"{scratch}/prepared"
    first = prepare_posts_to(spark, sf_small, out).count()
    with pytest.raises(FileExistsError):
        prepare_posts_to(spark, sf_small, out)
    assert prepare_posts_to(spark, sf_small, out, overwrite=True).count() == first


def test_quarantine_and_passed_lines_partition_the_input(spark, odd_dir):
    from postlens.operators.quality import split_valid, validate_feed_rows

    lines = read_feed_posts(spark, odd_dir)
    passed, failed = split_valid(lines)
    assert passed.count() + failed.count() == lines.count()
    assert set(passed.columns) == set(lines.columns)
    failing_keys = {(r.feed_id, r.line_no) for r in validate_feed_rows(lines).collect()}
    assert failing_keys == {(r.feed_id, r.line_no) for r in failed.collect()}
    assert not failing_keys & {(r.feed_id, r.line_no) for r in passed.collect()}


def test_resume_ignores_a_half_written_file(spark, odd_dir, scratch):
    table = f"{scratch}/posts"
    maintenance.prepare_by_export(spark, odd_dir, table, stop_after=1)
    # A stop in the middle of each other export leaves files without the mark behind.
    leftover = read_feed_posts(spark, odd_dir).limit(5).select("tweet_id")
    for step in ("feed=1", "feed=2", "feed=3", "unlisted"):
        leftover.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
            f"{table}/posts/{step}/0-interrupted")
    final = maintenance.prepare_by_export(spark, odd_dir, table)
    full = prepare_posts(read_feed_posts(spark, odd_dir), read_feeds(spark, odd_dir),
                         read_stop_words(spark, odd_dir))
    assert _same(final, full)


def test_a_finished_step_is_not_written_again(spark, scratch):
    first = write_once(spark.range(3), f"{scratch}/step")
    assert write_once(spark.range(5), f"{scratch}/step") == first == finished(spark, f"{scratch}/step")
    assert spark.read.parquet(first).count() == 3


def test_a_failed_run_leaves_the_stored_table_as_it_was(spark, sf_small, scratch):
    once = maintenance.author_profiles_latest_job(spark, sf_small, out_dir=f"{scratch}/once")
    with pytest.raises(Exception):
        maintenance.author_profiles_latest_job(spark, sf_small, f"{scratch}/once", f"{scratch}/once")
    again = maintenance.author_profiles_latest_job(spark, sf_small, f"{scratch}/once", f"{scratch}/twice")
    assert same_rows(spark.read.parquet(f"{scratch}/once"), again) and once.count() == again.count()
