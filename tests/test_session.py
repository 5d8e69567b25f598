"""Job-scoped settings and the command line's error path."""

from __future__ import annotations

import pytest
from hackney.session import sql_conf


def test_job_settings_are_restored_even_on_failure(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(key, "12345")
    try:
        with pytest.raises(RuntimeError):
            with sql_conf(spark, {key: "-1", "spark.sql.shuffle.partitions": "3"}):
                assert spark.conf.get(key) == "-1"
                raise RuntimeError("job failed")
        assert spark.conf.get(key) == "12345"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    finally:
        spark.conf.unset(key)
