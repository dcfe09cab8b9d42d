"""The streamed notification feed equals a plain Python feed, however its input is split."""

import datetime as dt
import random
import tempfile
from collections import defaultdict

import pytest

from siteworks.operators.activity import latest_notifications
from siteworks.sources.tables import load_tables, table_path
from siteworks.streaming import feed as feed_module
from siteworks.streaming.feed import run_notification_feed
from tests.compare import rows_of
from tests.frames import T0, table


def expected(notes, requests, active, n):
    """Newest first, NULL times first; marks of active users apply to their own notifications."""
    by_user = defaultdict(list)
    for note in {r["id"]: r for r in notes}.values():
        lu = note["lu"]
        for r in requests:
            if r["actor_id"] == note["utilisateur_id"] and r["actor_id"] in active:
                one = r["path"] == f"/api/notifications/{note['id']}/lu"
                up_to = r["path"].endswith("tous/lus") and (note["created_at"] is None or note["created_at"] <= r["received_at"])
                lu = True if one or up_to else lu
        by_user[note["utilisateur_id"]].append((note["created_at"] is not None, -(note["created_at"] or T0).timestamp(), note["id"], lu))
    return {(i, user): (lu, rang) for user, feed in by_user.items() for rang, (_, _, i, lu) in enumerate(sorted(feed)[:n], 1)}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_split_and_a_restart_give_the_same_feed(spark, seed):
    draw = random.Random(seed)
    moment = lambda: T0 + dt.timedelta(hours=draw.randrange(40))
    notes = [{"id": i, "utilisateur_id": draw.randint(1, 4), "lu": draw.choice([True, False, None]), "type": "t", "message": "m",
              "created_at": draw.choice([None, moment(), moment(), moment()])} for i in range(1, 90)]
    # Made-up read marks, some for notifications that have not arrived yet or belong to others.
    requests = [{"seq": s, "received_at": moment(), "actor_id": draw.randint(1, 5), "method": "PUT",
                 "path": f"/api/notifications/{draw.choice(['tous/lus', *[f'{draw.randint(1, 95)}/lu'] * 8])}"} for s in range(1, 40)]
    sent = [("notifications", r) for r in notes + notes[::9]] + [("api_requests", r) for r in requests + requests[::7]]
    draw.shuffle(sent)
    src, out = tempfile.mkdtemp(prefix="notes-"), tempfile.mkdtemp(prefix="feed-")
    users = [{"id": i, "statut": "suspendu" if i == 3 else "actif"} for i in range(1, 5)]
    table(spark, "utilisateurs", users).write.parquet(table_path(src, "utilisateurs"))
    parts = [sent[i::4] for i in range(4)]
    for i, part in enumerate(parts):
        for name in ("notifications", "api_requests"):
            table(spark, name, [r for kind, r in part if kind == name]).coalesce(1).write.mode("append").parquet(table_path(src, name))
        if i in (1, 3):
            feed = run_notification_feed(spark, src, out, n=7, max_files=1)
    assert {(r.id, r.utilisateur_id): (r.lu, r.rang) for r in feed.collect()} == expected(notes, requests, {1, 2, 4}, 7)


def test_without_marks_it_is_the_batch_feed(spark, data_dir):
    src, out = tempfile.mkdtemp(prefix="notes-"), tempfile.mkdtemp(prefix="feed-")
    given = load_tables(spark, f"{data_dir}/sf0.01")
    for name in ("notifications", "utilisateurs"):
        given.get(name).write.parquet(table_path(src, name))
    table(spark, "api_requests", []).write.parquet(table_path(src, "api_requests"))
    assert rows_of(run_notification_feed(spark, src, out)) == rows_of(latest_notifications(given))


def test_only_requests_that_may_mark_are_kept(spark, monkeypatch):
    src, out, kept = tempfile.mkdtemp(prefix="notes-"), tempfile.mkdtemp(prefix="feed-"), []
    # Made-up requests; only the first two and the last may mark something.
    asked = [("PUT", "/api/notifications/1/lu"), ("PUT", "/api/notifications/tous/lus"), ("POST", "/api/depenses"), (None, "/api/notifications/1/lu"),
             ("PUT", None), ("GET", "/api/notifications/1/lu"), ("PUT", "/api/notifications/9/lu")]
    table(spark, "api_requests", [{"seq": i, "received_at": T0, "actor_id": 1, "method": m, "path": p} for i, (m, p) in enumerate(asked)]
          ).write.parquet(table_path(src, "api_requests"))
    table(spark, "notifications", [{"id": 1, "utilisateur_id": 1, "created_at": T0}, {"id": 2, "utilisateur_id": 2, "lu": False}, {"id": 3}]
          ).write.parquet(table_path(src, "notifications"))
    table(spark, "utilisateurs", [{"id": 1, "statut": "actif"}, {"id": 2, "statut": "actif"}]).write.parquet(table_path(src, "utilisateurs"))

    def seen(requests, users, marks=feed_module.read_marks):
        kept.extend(r.seq for r in requests.collect())
        return marks(requests, users)

    monkeypatch.setattr(feed_module, "read_marks", seen)
    shown = {r.id: (r.utilisateur_id, r.lu, r.rang) for r in run_notification_feed(spark, src, out).collect()}
    assert shown == {1: (1, True, 1), 2: (2, False, 1), 3: (None, None, 1)}
    assert sorted(kept) == [0, 1, 6]


def test_marking_moves_the_ranked_feed_at_most_once(spark):
    held = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    notes = table(spark, "notifications", [{"id": 1, "utilisateur_id": 1, "created_at": T0}, {"id": 2, "utilisateur_id": 1}, {"id": 3, "lu": False}])
    marks = spark.createDataFrame([(1, 2, T0), (1, None, T0), (None, 3, T0), (None, None, T0)], "utilisateur_id bigint, id bigint, jusqu_a timestamp_ntz")
    try:
        for key, value in zip(held, ("-1", "false"), strict=True):
            spark.conf.set(key, value)
        shown = feed_module.ranked_feed(notes, marks, 5)
        plan = shown._jdf.queryExecution().executedPlan().toString()
        assert {r.id: r.lu for r in shown.collect()} == {1: True, 2: True, 3: False}
    finally:
        for key, value in held.items():
            spark.conf.set(key, value)
    # Three to rank, one for each kind of mark, and one that puts the feed beside the marks of single notifications.
    assert plan.count("Exchange hashpartitioning") == 6
