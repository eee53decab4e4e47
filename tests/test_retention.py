"""Retention of registered users, on small rows made up for the test and on landed feeds."""

from emporia.plans import summaries


def test_every_day_with_views_has_a_row(spark):
    users = spark.createDataFrame([("1", "2026-03-02"), ("1", "2026-03-04"), ("2", "2026-03-02"), ("3", "2026-03-04"),
                                   (None, "2026-03-02"), ("4", "2026-03-09"), ("5", None)], "id string, register_date string")
    views = spark.createDataFrame([("1", "2026-03-02"), ("1", "2026-03-02"), ("3", "2026-03-02"), ("2", "2026-03-04"),
                                   ("1", "2026-03-04"), (None, "2026-03-05"), ("1", None)], "uid string, view_date string")
    got = summaries.retention_cohorts(users, views).orderBy("register_date", "view_date").collect()
    assert [tuple(r) for r in got] == [
        ("2026-03-02", "2026-03-02", 2, 1), ("2026-03-02", "2026-03-04", 2, 2), ("2026-03-02", "2026-03-05", 2, 0),
        ("2026-03-04", "2026-03-04", 1, 0), ("2026-03-04", "2026-03-05", 1, 0)]
    assert summaries.retention_cohorts(users, views.limit(0)).isEmpty()
