from postlens.__main__ import available_jobs, main


def test_every_batch_job_is_listed(capsys):
    jobs = available_jobs()
    assert {"daily_likes", "prepare_posts", "top_liked_posts", "mention_rank", "report_suite"} <= set(jobs)
    main(["list"])
    assert "daily_likes" in capsys.readouterr().out.split()


def test_runs_a_job(spark, sf_small, capsys):
    main(["daily_posts", sf_small, "--show", "2"])
    assert "n_posts" in capsys.readouterr().out
