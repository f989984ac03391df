"""The money trace, the graph tables and the rule comparison against SQL, plain Python and the rules' own reports."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck, spark_rows
from tests.test_investigations import transfer
from txnflow.functions.time import utc_date
from txnflow.operators import backtest, money_trace, network
from txnflow.operators.fx import with_eur
from txnflow.plans import batch, investigations
from txnflow.plans.batch import rates, transfers
from txnflow.schema import TYPED_SCHEMA

DAY = 1440


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def traced(rows):
    """The trace in plain Python: rows (day, payer, payee, value, bad)."""
    received, tainted, first = defaultdict(float), defaultdict(float), {}
    for day in sorted({r[0] for r in rows}):
        new = []
        for _, payer, payee, value, bad in (r for r in rows if r[0] == day):
            share = 1.0 if bad else tainted[payer] / received[payer] if received[payer] else 0.0
            new.append((payee, value, value * share))
        for payee, value, part in new:
            received[payee] += value
            tainted[payee] += part
            if part > 0:
                first.setdefault(payee, day)
    return {a: (v, tainted[a], first.get(a)) for a, v in received.items() if v}


def test_trace_equals_plain_python(spark, root):
    lake, euro = transfers(spark, root), rates(spark, root)
    known = lake.where("From_Account != '' and To_Account != '' and Timestamp is not null and From_Bank is not null and To_Bank is not null")
    known = known.where("(From_Bank, From_Account) != (To_Bank, To_Account)")
    valued = with_eur(known, euro, "Amount_Received", "Receiving_Currency").where("eur > 0").withColumn("day", utc_date("Timestamp"))
    rows = [(r["day"], (r["From_Bank"], r["From_Account"]), (r["To_Bank"], r["To_Account"]), float(r["eur"]), r["Is_Laundering"]) for r in valued.collect()]
    want = traced(rows)
    got = {(r["bank"], r["account"]): r for r in investigations.laundered_money_trace(spark, root).collect()}
    assert got.keys() == want.keys()
    assert any(v[1] for v in want.values())
    for account, (received, tainted, first) in want.items():
        r = got[account]
        assert (r["received_eur"], r["tainted_eur"]) == pytest.approx((received, tainted))
        assert r["tainted_share"] == pytest.approx(tainted / received) and 0 <= r["tainted_share"] <= 1
        assert r["first_tainted"] == first


def test_trace_through_three_days(spark, sf001):
    rows = [
        transfer(0, "a", "b", 100, bad=True),
        transfer(5, "b", "x", 100),  # the same day: b had received nothing before
        transfer(10, "c", "b", 300, bad=False),
        transfer(DAY, "b", "d", 200),
        transfer(2 * DAY, "d", "e", 80, bad=None),
        transfer(2 * DAY, "d", "d", 80),
        transfer(None, "a", "e", 80, bad=True),
    ]
    euro = rates(spark, sf001)
    got = money_trace.trace_laundered_money(spark.createDataFrame(rows, TYPED_SCHEMA), euro)
    assert {r["account"]: (r["received_eur"], r["tainted_eur"]) for r in got.collect()} == {"b": (400, 100), "x": (100, 0), "d": (200, 50), "e": (80, 20)}
    assert money_trace.trace_laundered_money(spark.createDataFrame([], TYPED_SCHEMA), euro).collect() == []


def test_graph_tables(spark, root, scratch):
    edges = investigations.laundering_graph_dataset(spark, root, scratch)
    assert_same(edges.drop("from_node", "to_node"), duck(root, network.NETWORK_EDGES_SQL))
    nodes = {r["node"]: (r["bank"], r["account"]) for r in spark.read.parquet(f"{scratch}/nodes").collect()}
    assert sorted(nodes) == list(range(len(nodes))) and len(set(nodes.values())) == len(nodes)
    for r in edges.collect():
        assert nodes[r["from_node"]] == (r["From_Bank"], r["From_Account"]) and nodes[r["to_node"]] == (r["To_Bank"], r["To_Account"])


def test_later_transfers_change_no_port(spark, scratch):
    rows = [transfer(k % 7, "hub", f"p{k % 5}") for k in range(20)] + [transfer(3, "p1", "hub"), transfer(3, "hub", "hub")]
    later = [transfer(60, "hub", "a"), transfer(61, "a", "p1")]
    found = []
    for name, part in (("before", rows), ("after", rows + later)):
        network.write_network(spark.createDataFrame(part, TYPED_SCHEMA), f"{scratch}/{name}")
        edges = spark.read.parquet(f"{scratch}/{name}/edges")
        found.append(Counter(spark_rows(edges, ["Timestamp", "From_Account", "To_Account", "out_port", "in_port"])))
    assert found[0] <= found[1] and (found[1] - found[0]).total() == 2


def test_rules_flag_what_their_reports_count(spark, root):
    lake = transfers(spark, root)
    got = {r["rule"]: r for r in investigations.detection_rule_backtest(spark, root).collect()}
    total = lambda rows: rows.agg(F.coalesce(F.sum("transfers"), F.lit(0))).first()[0]
    assert {rule: r["flagged"] for rule, r in got.items() if rule != "any"} == {
        "fan_out": total(batch.fan_out_accounts(spark, root)),
        "fan_in": total(batch.fan_in_accounts(spark, root)),
        "outlier": batch.outlier_transfers(spark, root).count(),
        "burst": total(batch.payment_bursts(spark, root)),
        "layering": investigations.layering_chains(spark, root).count(),
        "structuring": investigations.structured_payments(spark, root).count(),
    }
    bad = lake.where("Is_Laundering").count()
    for r in got.values():
        assert r["precision"] == (r["laundering"] / r["labelled"] if r["labelled"] else None)
        assert r["recall"] == (r["laundering"] / bad if bad else None)
    assert got["any"]["found_alone"] == sum(r["found_alone"] for rule, r in got.items() if rule != "any")


def test_rules_on_equal_and_missing_values(spark):
    a, b, c = transfer(0, "a", "b", bad=True), transfer(1, "a", None, bad=None), transfer(None, "c", "d", bad=False)
    frame = lambda rows: spark.createDataFrame(rows, TYPED_SCHEMA)
    rules = {"first": frame([a, a, b]), "second": frame([c, b]), "none": frame([])}
    got = backtest.compare_rules(frame([a, a, b, c, transfer(9, "x", "y", bad=True)]), rules)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("any", 4, 3, 2, 2 / 3, 2 / 3, 2),
        ("first", 3, 2, 2, 1.0, 2 / 3, 2),
        ("none", 0, 0, 0, None, 0.0, 0),
        ("second", 2, 1, 0, 0.0, 0.0, 0),
    ]
    empty = backtest.compare_rules(frame([]), {"first": frame([])}).collect()
    assert sorted(tuple(r) for r in empty) == [("any", 0, 0, 0, None, None, 0), ("first", 0, 0, 0, None, None, 0)]
