"""Histories, chains and spread risk against SQL, and against plain Python on made-up transfers."""

import datetime as dt
import random
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck, spark_rows
from txnflow.functions.time import utc_date
from txnflow.operators import alert_queue, chains, history, risk
from txnflow.plans import investigations
from txnflow.plans.batch import rates, transfers
from txnflow.schema import TYPED_FIELDS, TYPED_SCHEMA

START = dt.datetime(2026, 2, 3, tzinfo=dt.timezone.utc)


def transfer(minutes, payer, payee, received=100, paid=None, currency="Euro", bad=None):
    paid = received if paid is None else paid
    time = None if minutes is None else START + dt.timedelta(minutes=minutes)
    return (time, 1, payer, 1, payee, Decimal(received), currency, Decimal(paid), currency, "Wire", bad)


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_history_equals_sql(spark, root):
    assert_same(investigations.transfer_history_features(spark, root), duck(root, history.TRANSFER_HISTORY_SQL))


def test_chains_equal_sql(spark, root):
    found = investigations.layering_chains(spark, root)
    assert_same(found, duck(root, chains.LAYERING_CHAINS_SQL))


def test_one_round_of_risk_equals_sql(spark, root):
    assert_same(risk.spread_risk(transfers(spark, root), rounds=1), duck(root, risk.ONE_ROUND_RISK_SQL))


def test_history_of_a_busy_account(spark):
    chance = random.Random(3)
    rows = [transfer(chance.randrange(4000), "hot" if k % 3 else chance.choice("abc"), chance.choice("abcdefgh")) for k in range(400)]
    rows += [transfer(1440, "hot", "a"), transfer(0, "hot", "a"), transfer(2880, "hot", "a"), transfer(None, "hot", "a"), transfer(5, "", "a"), rows[0]]
    got = history.transfer_history(spark.createDataFrame(rows, TYPED_SCHEMA)).collect()
    known = [r for r in rows if r[0] and r[2]]
    want = []
    for r in known:
        past = [x for x in known if dt.timedelta(0) < r[0] - x[0] <= dt.timedelta(days=1)]
        sent, received = [x for x in past if x[2] == r[2]], [x for x in past if x[4] == r[4]]
        counts = len(sent), len({x[4] for x in sent}), sum(x[4] == r[2] for x in past), len(received), len({x[2] for x in received})
        want.append((r[0].timestamp(), r[2], r[4], *counts, sum(x[4] == r[4] for x in sent)))
    assert sorted((r["Timestamp"].timestamp(), r["From_Account"], r["To_Account"], *r[11:]) for r in got) == sorted(want)


def test_chains_of_any_length(spark):
    rows = [transfer(600 * k, f"n{k}", f"n{k + 1}", 1000 - 10 * k) for k in range(10)]
    rows += [rows[4], transfer(600, "x", "n5", 900), transfer(9000, "n10", "late"), transfer(100, "p", "q"), transfer(101, "q", "r", 90), transfer(101, "q", "s", "89.99")]
    got = chains.layering_chains(spark.createDataFrame(rows, TYPED_SCHEMA)).collect()
    assert sorted((r["From_Account"], r["upstream"], r["downstream"]) for r in got) == sorted([(f"n{k}", k, 9 - k) for k in range(10)] + [("n4", 4, 5)])
    assert chains.layering_chains(spark.createDataFrame([], TYPED_SCHEMA)).columns == [*TYPED_FIELDS, "upstream", "downstream"]


def test_risk_of_ten_rounds(spark):
    chance = random.Random(5)
    rows = [transfer(k, chance.choice("abcdefg"), chance.choice("abcdefghij"), bad=chance.choice([None, False, False, True])) for k in range(80)]
    sides = [x for r in rows if r[2] != r[4] for x in ((r[2], r[4], r[10]), (r[4], r[2], r[10]))]
    share = lambda labels: sum(labels) / len(labels) if labels else 0.0
    own = {a: share([bad for x, _, bad in sides if x == a and bad is not None]) for a, _, _ in sides}
    now = own
    for _ in range(10):
        now = {a: 0.15 * own[a] + 0.85 * share([now[y] for x, y, _ in sides if x == a]) for a in own}
    table = spark.createDataFrame(rows, TYPED_SCHEMA)
    for given, times in ((table, 1), (table.union(table), 2)):
        got = {r["account"]: r for r in risk.spread_risk(given).collect()}
        assert {a: r["risk"] for a, r in got.items()} == pytest.approx(now, abs=1e-12)
        assert {a: r["transfers"] for a, r in got.items()} == {a: times * sum(x == a for x, _, _ in sides) for a in own}
    assert spark_rows(risk.spread_risk(table.limit(0)), ["bank"]) == []


def test_alerts_learn_from_earlier_days_only(spark, sf001):
    lake = transfers(spark, sf001)
    queue = alert_queue.alert_queue(lake).collect()
    later = {r["day"] for r in queue}
    days = lake.where("Timestamp is not null").groupBy(utc_date("Timestamp").alias("day")).count().orderBy("day").collect()
    assert later == {r["day"] for r in days[7:]}
    for day in days[7:]:
        scores = [r["score"] for r in sorted(queue, key=lambda r: r["rank"]) if r["day"] == day["day"]]
        assert len(scores) == -(-day["count"] // 50) and scores == sorted(scores, reverse=True) and 0 <= scores[-1] <= scores[0] <= 1
        assert sorted(r["rank"] for r in queue if r["day"] == day["day"]) == list(range(1, len(scores) + 1))
    caught = sum(bool(r["Is_Laundering"]) for r in queue)
    assert caught >= 0.5 * lake.where("Is_Laundering").where(utc_date("Timestamp") >= min(later)).count() > 5
    cut = sorted(later)[3]
    changed = lake.withColumn("Is_Laundering", F.when(utc_date("Timestamp") >= cut, F.rand(1) < 0.5).otherwise(F.col("Is_Laundering")))
    score = lambda table: Counter((r["day"], r["score"]) for r in alert_queue.score_days(table).collect() if r["day"] <= cut)
    assert score(lake) == score(changed)


def test_euro_values_by_hand(spark, odd):
    lake, table = transfers(spark, odd).collect(), rates(spark, odd).collect()
    cents = Decimal("0.01")

    def rate(currency, time):
        day = None if time is None else time.astimezone(dt.timezone.utc).date()
        known = [(r["rate_date"], r["published_at"], r["eur_per_unit"]) for r in table if r["currency"] == currency and day and r["rate_date"] <= day]
        return max(known)[2] if known else None

    exposure_, profile, near = {}, {}, {}
    for r in lake:
        for side, bank, account, amount, currency in (("paid", r[1], r[2], r[7], r[8]), ("received", r[3], r[4], r[5], r[6])):
            eur = rate(currency, r[0])
            if r[0] is not None and bank is not None:
                key = r[0].astimezone(dt.timezone.utc).date(), bank, currency
                sums = exposure_.setdefault(key, {"paid": Decimal(0), "received": Decimal(0), "rate": eur})
                sums[side] += amount or 0
            if bank is not None and account:
                value = None if amount is None or eur is None else amount * eur
                profile.setdefault((bank, account), {"paid": [], "received": []})[side].append((r[10], r[0], value))
                if side == "paid" and r[0] is not None and value is not None and 8000 <= value < 10000:
                    near.setdefault((bank, account), []).append((r[0], value))
    euro = lambda x, by: None if by is None else (x * by).quantize(cents, ROUND_HALF_UP)
    got = investigations.daily_currency_exposure(spark, odd).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == {
        k: (v["paid"], v["received"], euro(v["paid"], v["rate"]), euro(v["received"], v["rate"])) for k, v in exposure_.items()
    } and len(got) == len(exposure_)
    share = lambda flags: sum(flags) / len(flags) if flags else None
    hour = lambda time: time.astimezone(dt.timezone.utc).hour

    def shares(rows):
        yield len(rows)
        yield share([bad for bad, _, _ in rows if bad is not None])
        yield share([hour(time) < 6 for _, time, _ in rows if time is not None])
        yield share([value >= 10000 for _, _, value in rows if value is not None])

    got = investigations.account_risk_profile(spark, odd).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == {k: (*shares(v["paid"]), *shares(v["received"])) for k, v in profile.items()}
    again = [v.quantize(cents, ROUND_HALF_UP) for x in near.values() for k, (t, v) in enumerate(x) if any(abs(t - s) <= dt.timedelta(days=1) for j, (s, _) in enumerate(x) if j != k)]
    assert sorted(r["value_eur"] for r in investigations.structured_payments(spark, odd).collect()) == sorted(again)


def test_risk_rounds_leave_links_in_place(spark, monkeypatch):
    """Where risks are too many to broadcast, a round moves them and not the links."""
    rows = [(None, 1, f"{i % 7}", 1, f"{i % 5 + 3}", None, None, None, None, None, i % 3 == 0) for i in range(60)]
    plans, save = [], risk.stored
    monkeypatch.setattr(risk, "stored", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or save(df))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert risk.spread_risk(spark.createDataFrame(rows, TYPED_SCHEMA), rounds=2).count() == 8
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in plans[-1] and not re.search(r"hashpartitioning\(source#\w+, \d+\), ENSURE_REQUIREMENTS", plans[-1])
