"""The shared work folder comes from the session, or a local fallback."""

from blotter.session import broadcast_if_small, run_dir, shared_dir


class _Unset:
    def __init__(self, spark):
        self.sparkContext = spark.sparkContext

        class Conf:
            def get(self, key, default=None):
                return None

        self.conf = Conf()


def test_configured_folder_is_used(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark))


def test_local_session_without_setting_gets_one_folder(spark):
    first = shared_dir(_Unset(spark))
    assert first == shared_dir(_Unset(spark))


def test_broadcast_only_when_small(spark):
    small = spark.range(10)
    big = spark.range(50)
    plan_small = small.join(broadcast_if_small(small, 20), "id")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan_small
    assert broadcast_if_small(big, 20) is big
