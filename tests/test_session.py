"""The shared working folder and the size-checked broadcast."""

import os

from panelcast import session


def test_shared_dir_uses_the_setting(spark):
    base = session._configured_base(spark)
    assert base and session.shared_dir(spark) == base
    assert session.shared_dir(spark, "a", "b") == os.path.join(base.rstrip("/"), "a", "b")
    one, two = session.new_run_dir(spark, "job"), session.new_run_dir(spark, "job")
    assert one != two and one.startswith(os.path.join(base.rstrip("/"), "panelcast", "job"))


def test_shared_dir_made_when_unset_in_local_mode(spark, monkeypatch):
    made = []

    def unset(_spark):
        return made[0] if made else None

    monkeypatch.setattr(session, "_configured_base", unset)
    monkeypatch.setattr(session.tempfile, "mkdtemp", lambda prefix: made.append(f"/tmp/{prefix}x") or made[0])
    base = session.shared_dir(spark)
    assert base == made[0] and spark.conf.get(session.FALLBACK_KEY) == base
    assert session.shared_dir(spark) == base
    spark.conf.unset(session.FALLBACK_KEY)


def test_broadcast_only_when_small(spark):
    small = spark.range(10)
    big = spark.range(1000)
    joined_small = spark.range(5).join(session.broadcast_if_small(small, 100), "id")
    joined_big = spark.range(5).join(session.broadcast_if_small(big, 100), "id")
    assert "broadcast" in joined_small._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in joined_big._jdf.queryExecution().analyzed().toString().lower()
