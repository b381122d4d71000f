"""Alerts and acknowledgements as streams: any order of arrival, restarts, expiry. All rows are made up for the tests."""

import datetime as dt
import random
import time

from ledgerflow.operators.alerts import ALERT_SCHEMA
from ledgerflow.streaming import alert_states

START = dt.datetime(2025, 1, 1)


def write(spark, path, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def run(spark, root, days, **options):
    alert_states.run(spark, f"{root}/alerts", f"{root}/acks", f"{root}/out", f"{root}/checkpoint", days, **options).awaitTermination()
    return spark.read.parquet(f"{root}/out/updates")


def alert(name, user, day, closed=False, title="t"):
    return name, user, "budget", "warning", title, "m", START + dt.timedelta(days=day), None, closed, False


def plain_states(alerts, acks, as_of, days):
    """The rules read one by one."""
    alerts = {a for a in alerts if a[6] <= as_of}
    reached = {}
    for _, user, name, at in acks:
        hit = [a for a in alerts if at <= as_of and a[1] == user and not a[8] and a[6] <= at <= a[6] + dt.timedelta(days=days)]
        if name is not None:
            hit = [a for a in hit if a[0] == name]
            hit = [a for a in hit if a[6] == min(b[6] for b in hit)]
        for a in hit:
            reached[a] = min(reached.get(a, at), at)
    for a in alerts:
        end = a[6] + dt.timedelta(days=days)
        state = (("closed", None) if a[8] else ("acknowledged", reached[a]) if a in reached
                 else ("expired", end) if end < as_of else ("active", None))
        yield a[0], a[1], a[6], *state


def test_any_order_of_arrival_gives_the_same_states(spark, tmp_path):
    draw = random.Random(5)
    alerts = [alert(draw.choice("abc"), draw.randrange(3), draw.randrange(60), draw.random() < 0.1, draw.choice("xy")) for _ in range(150)]
    acks = [(k, draw.randrange(4), draw.choice(["a", "b", "c", "none such", None]), START + dt.timedelta(days=draw.randrange(-3, 75))) for k in range(40)]
    days = 7
    parts = [draw.sample(alerts, 100), alerts], [acks[20:], acks[:30]]  # some come twice, and some after what refers to them
    for new_alerts, new_acks in zip(*parts):
        write(spark, f"{tmp_path}/alerts", new_alerts, ALERT_SCHEMA)
        write(spark, f"{tmp_path}/acks", new_acks, alert_states.ACK_SCHEMA)
        updates = run(spark, tmp_path, days)  # from the second time on a restart
    for day in (80, 40, 10):
        as_of = START + dt.timedelta(days=day)
        got = alert_states.states(updates, as_of, days).select("id", "user_id", "timestamp", "status", "closed_at").collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_states(alerts, acks, as_of, days)))


def test_time_alone_expires_an_alert(spark, tmp_path):
    write(spark, f"{tmp_path}/alerts", [alert("quiet", 1, 0)], ALERT_SCHEMA)
    write(spark, f"{tmp_path}/acks", [(1, 2, None, START)], alert_states.ACK_SCHEMA)
    updates = run(spark, tmp_path, 30)
    status = lambda **later: alert_states.states(updates, START + dt.timedelta(**later), 30).first()
    assert status(days=30).status == "active"
    assert status(days=30, seconds=1).status == "expired" and status(days=31).closed_at == START + dt.timedelta(days=30)
    n = updates.count()
    assert run(spark, tmp_path, 30).count() == n  # nothing new, nothing written again


def test_many_quiet_users_take_no_python_calls(spark, tmp_path):
    """Each user has one alert, so work done user by user in Python would take far longer than the queries."""
    users = spark.range(40_000).selectExpr(
        "concat('a', id) id", "id user_id", "'budget' type", "'info' severity", "'t' title", "'m' message",
        "timestamp_ntz'2025-01-01 00:00:00' timestamp", "cast(null as string) data", "false acknowledged", "false archived")
    users.write.parquet(f"{tmp_path}/alerts")
    spark.range(0, 40_000, 2).selectExpr("id ack_id", "id user_id", "cast(null as string) alert_id", "timestamp_ntz'2025-01-02 00:00:00' acked_at") \
        .write.parquet(f"{tmp_path}/acks")
    began = time.monotonic()
    states = alert_states.states(run(spark, tmp_path, 30), START + dt.timedelta(days=2)).groupBy("status").count().collect()
    assert dict(map(tuple, states)) == {"acknowledged": 20_000, "active": 20_000}
    assert time.monotonic() - began < 60
