"""The job catalog behind ``python -m reachkit``."""

from reachkit.jobs import catalog


def test_run_a_job(spark, data_root):
    out = catalog()["record_count"](spark, f"{data_root}/sf0.001")
    assert out.columns == ["batch_hour", "records"] and out.count() > 0


def test_parameters_from_the_command_line():
    from reachkit.__main__ import parse_param

    assert parse_param("k=5") == ("k", 5)
    assert parse_param("segments=male,age_18_34") == ("segments", ["male", "age_18_34"])
    assert parse_param("start_day=2026-03-05") == ("start_day", "2026-03-05")
