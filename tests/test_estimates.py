"""Queries without a fixed answer, checked against brute force, round trips,
stated tolerances or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import graphs
from ledgerloom.operators.graphs import connected_components
from ledgerloom.operators.quantiles import exact_amount_quantiles
from ledgerloom.operators.sketches import misra_gries
from ledgerloom.plans import approx, deliveries, models, transfers
from ledgerloom.plans.common import transactions
from ledgerloom.plans.plain_sql import TRANSACTIONS_TABLE_SQL
from tests.helpers import exports_frame, write_tables


@pytest.fixture(scope="module")
def small_rows(spark, small):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("statement_exports", "bank_accounts", "banks"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small}/{name}.parquet')")
    rows = con.execute(TRANSACTIONS_TABLE_SQL).fetchall()
    con.close()
    return rows


def _rank_fraction_ok(values: list[float], answer: float, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    # With fewer than 50 values no rank may lie within 0.01 of q; the nearest
    # rank is then the best answer.
    tolerance = max(0.01, 0.5 / n)
    at_most = sum(1 for v in values if v <= answer)
    below = sum(1 for v in values if v < answer)
    if answer not in values:
        return False
    # Occurrences of the answer span rank fractions (below+1)/n .. at_most/n.
    low, high = (below + 1) / n, at_most / n
    return low - tolerance <= q <= high + tolerance


def test_distinct_types_within_tolerance(spark, small, small_rows):
    exact = defaultdict(set)
    counts = Counter()
    for export_id, line_no, account_id, date, kind, received, paid in small_rows:
        if account_id is not None:
            exact[account_id].add(kind)
            counts[account_id] += 1
    got = {r.account_id: r for r in approx.approx_distinct_types_per_account(spark, small).collect()}
    assert set(got) == set(exact)
    for account, kinds in exact.items():
        assert got[account].transactions == counts[account]
        assert abs(got[account].distinct_types - len(kinds)) <= max(1, 0.1 * len(kinds))


def test_amount_quantiles_within_rank_tolerance(spark, small, small_rows):
    paid = defaultdict(list)
    for _, _, account_id, _, _, _, amount in small_rows:
        if account_id is not None and amount > 0 and math.isfinite(amount):
            paid[account_id].append(amount)
    got = {r.account_id: r for r in approx.approx_amount_quantiles_per_account(spark, small).collect()}
    assert set(got) == set(paid)
    for account, values in paid.items():
        row = got[account]
        assert row.payments == len(values)
        for q, answer in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_fraction_ok(values, answer, q)


def test_heavy_types_meet_the_bounds(spark, small, small_rows):
    counts = Counter(r[4] for r in small_rows)
    n = sum(counts.values())
    got = {r.transaction_type: r.estimated_rows for r in approx.approx_heavy_transaction_types(spark, small).collect()}
    for kind, f in counts.items():
        if f >= 0.01 * n:
            assert kind in got
        if f < 0.005 * n:
            assert kind not in got
    for kind, estimate in got.items():
        assert counts[kind] - 0.005 * n <= estimate <= counts[kind]


def test_misra_gries_on_a_skewed_column(spark):
    # A made-up column where one value holds a third of the rows.
    values = ["hot"] * 3000 + [f"v{i % 700}" for i in range(6000)] + ["warm"] * 400
    df = spark.createDataFrame([(v,) for v in values], "t string").repartition(7)
    summary, total = misra_gries(df, "t", counters=50)
    got = {r.value: r.estimate for r in summary.collect()}
    assert total == len(values)
    exact = Counter(values)
    for value, estimate in got.items():
        assert exact[value] - total / 51 <= estimate <= exact[value]
    assert "hot" in got and "warm" in got


def test_delay_quantiles_within_rank_tolerance(spark, small):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(
        f"SELECT channel, date_diff('day', period_to, CAST(delivered_at AT TIME ZONE 'UTC' AS DATE)) "
        f"FROM read_parquet('{small}/statement_exports.parquet') WHERE period_to IS NOT NULL"
    ).fetchall()
    delays = defaultdict(list)
    for channel, delay in rows:
        delays[channel].append(delay)
    got = {r.channel: r for r in deliveries.approx_delivery_delay_quantiles(spark, small).collect()}
    assert set(got) == set(delays)
    for channel, values in delays.items():
        row = got[channel]
        assert row.files == len(values) and row.max_delay == max(values)
        assert _rank_fraction_ok(values, row.p50, 0.5) and _rank_fraction_ok(values, row.p95, 0.95)


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_connected_components_on_a_long_chain(spark):
    # A made-up graph: a chain of 40 vertices in shuffled order, a star, a pair.
    chain = [(i, i + 1) for i in range(100, 139)]
    star = [(500, j) for j in range(501, 520)]
    pairs = chain[::2] + star + [(900, 901)] + chain[1::2]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == _union_find(pairs)


def test_components_of_an_ordered_chain_take_few_rounds(spark, monkeypatch):
    # A made-up graph: one chain of 10,000 vertices in the order of their ids.
    edges = spark.range(9_999).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    rounds, save = [], graphs.saved
    monkeypatch.setattr(graphs, "saved", lambda df, name: rounds.append(name) or save(df, name))
    found = graphs.connected_components(edges)
    assert found.agg(F.count("*"), F.count_distinct("vertex"), F.max("component")).first() == (10_000, 10_000, 0)
    assert rounds.count("parents") <= 30


def test_linked_groups_match_union_find(spark, small):
    pairs = [(r.from_account, r.to_account) for r in transfers.cross_account_transfers(spark, small).collect()]
    expected = _union_find(pairs)
    sizes = Counter(expected.values())
    got = {r.account_id: (r.group_id, r.group_size) for r in transfers.linked_account_groups(spark, small).collect()}
    assert got == {a: (g, sizes[g]) for a, g in expected.items()}


# Made-up transaction types with the wording and the name that they hold.
MERCHANTS = [
    ("Nour Market", None, "Nour Market"),
    ("Mimishi Pharm", None, "Mimishi Pharm"),
    ("card purchase Nour Market", "card purchase", "Nour Market"),
    ("CARD PURCHASE Nour Market", "CARD PURCHASE", "Nour Market"),
    ("Milo Café", None, "Milo Café"),
    ("card purchase Kave & Sons", "card purchase", "Kave & Sons"),
    ("Nourze Ltd", None, "Nourze Ltd"),
    ('"Kabo Store', None, "Kabo Store"),
    ('""Kabo Store"""', None, "Kabo Store"),
    ('"direct debit ""Kabo Store"""', "direct debit", "Kabo Store"),
    ('"Milo Café ""Veka Pharm"""', None, "Milo Café"),
    ("\u200fShiur Market", None, "Shiur Market"),
    ("transfer\u00a0in Zega  Market ", "transfer in", "Zega Market"),
    ("POS", "POS", None),
    ("POS 24 Kiosk", "POS", "24 Kiosk"),
    ("Posh Shoes", None, "Posh Shoes"),
    ("salary", "salary", None),
    ("service fee", "service fee", None),
    ("ATM withdrawal", "ATM withdrawal", None),
    ("Lotanno Online reference batch invoice", None, "Lotanno Online"),
    ("transfer out settlement payment " + "batch " * 5000, "transfer out", None),
    ("Rapid Payment", None, "Rapid Payment"),
    ("Four Long Words Of Bakery", None, "Four Long Words Of Bakery"),
    ("ריבית זכות", "ריבית זכות", None),
    ("משכורת", "משכורת", None),
    ("עמלת ניהול חשבון", "עמלת ניהול חשבון", None),
    ("פארם נוףר", None, "פארם נוףר"),
    ("קפה דבר", None, "קפה דבר"),
    ("העברה לחשבון אחר", "העברה לחשבון אחר", None),
    ("העברה לחשבון אחר סופר תמגל", "העברה לחשבון אחר", "סופר תמגל"),
    ('"העברה לחשבון אחר ""חנות רןע"""', "העברה לחשבון אחר", "חנות רןע"),
    ('מאפיית רן בע"מ', None, 'מאפיית רן בע"מ'),
    ("חשמלאי דן", None, "חשמלאי דן"),
    ("", None, None),
]


def test_merchant_names(spark):
    types = spark.createDataFrame([(t,) for t, _, _ in MERCHANTS], "transaction_type string")
    got = {r.transaction_type: (r.generic_part, r.merchant_name) for r in models.with_merchant(types).collect()}
    assert got == {t: (generic, name) for t, generic, name in MERCHANTS}


def _payments_once(spark, folder) -> Counter:
    """(account, day, type, paid) and how often each was paid, by brute force: repeats count within a file only."""
    rows = transactions(spark, folder).where("account_id is not null and day is not null")
    columns = ["export_id", "account_id", "day", "transaction_type", "amount_paid", "amount_received", "date", "reference"]
    per_file = Counter(tuple(map(str, r[:1])) + tuple(r[1:]) for r in rows.select(*columns).collect())
    most = defaultdict(int)
    for (_, *signature), n in per_file.items():
        most[tuple(signature)] = max(most[tuple(signature)], n)
    found = Counter()
    for (account, day, kind, paid, *_), n in most.items():
        if math.isfinite(paid):
            found[account, day, kind, paid] += n
    return found


def test_spend_forecast_matches_brute_force(spark, small):
    monthly = defaultdict(lambda: defaultdict(float))
    for (account, day, _, paid), n in _payments_once(spark, small).items():
        monthly[account][(day.year, day.month)] += paid * n
    got = {r.account_id: r for r in models.account_spend_forecast(spark, small).collect()}
    assert set(got) == set(monthly)
    for account, by_month in monthly.items():
        first, last = min(by_month), max(by_month)
        months = []
        y, m = first
        while (y, m) <= last:
            months.append(by_month.get((y, m), 0.0))
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        weights = [0.5 * 0.5 ** back for back in range(len(months) - 1, -1, -1)]
        expected = sum(w * v for w, v in zip(weights, months)) / sum(weights)
        assert math.isclose(got[account].forecast_paid, expected, rel_tol=1e-9, abs_tol=1e-6)
        assert got[account].history_months == len(months)


def test_category_model_holds_out_well(spark, small):
    patterns = models.category_patterns(transactions(spark, small)).where(F.col("rule").isNotNull())
    train, held_out = patterns.randomSplit([0.8, 0.2], seed=11)
    model = models.fit_category_model(train)
    scored = models.predict_categories(model, held_out).select("rule", "predicted", "weight").collect()
    right = sum(r.weight for r in scored if r.rule == r.predicted)
    total = sum(r.weight for r in scored)
    assert total > 0 and right / total >= 0.8


def test_anomaly_scores_type_and_timing_parts(spark, tiny):
    scored = models.payment_anomaly_scores(spark, tiny).collect()
    payments = Counter({key: n for key, n in _payments_once(spark, tiny).items() if key[3] > 0})
    per_account, per_type, per_weekday, got = Counter(), Counter(), Counter(), Counter()
    for (account, day, kind, _), n in payments.items():
        per_account[account] += n
        per_type[account, kind] += n
        per_weekday[account, day.isoweekday()] += n
    for r in scored:
        n = per_account[r.account_id]
        got[r.account_id, r.day, r.transaction_type, r.amount_paid] += r.copies
        assert math.isclose(r.type_score, 1 - per_type[r.account_id, r.transaction_type] / n, abs_tol=1e-12)
        assert math.isclose(r.timing_score, 1 - per_weekday[r.account_id, r.day.isoweekday()] / n, abs_tol=1e-12)
    assert got == payments


def test_delivering_a_file_again_changes_no_forecast_and_no_score(spark, tmp_path):
    # Made-up payments: mostly equal ones, a larger one and a huge one.
    lines = [f"{d:02}/01/24,,rent,,100,,{d}" for d in range(1, 10)] + ["10/01/24,,car,,9000,,10", "11/02/24,,gold,,9e9,,11"]
    content = "date,value_date,type,credit,debit,balance,ref\n" + "\n".join(lines) + "\n"
    once, twice = (
        write_tables(spark, str(tmp_path / str(n)), statement_exports=exports_frame(spark, [(i, content) for i in range(n)]))
        for n in (1, 2)
    )
    for query in (models.account_spend_forecast, models.payment_anomaly_scores):
        assert sorted(map(tuple, query(spark, once).collect())) == sorted(map(tuple, query(spark, twice).collect()))
    score = {r.transaction_type: r.amount_score for r in models.payment_anomaly_scores(spark, once).collect()}
    assert score["rent"] == 0 < score["car"] < score["gold"] < 100


def test_type_clusters_follow_payees(spark, tmp_path):
    # Made-up types: each inner list is one payee or one wording.
    groups = [
        ["Kagami Online", "card purchase Kagami Online", "KAGAMI  ONLINE", "Kagami Online Ltd."],
        ["Relvike Online", "transfer out Relvike Online"],
        ["salary", "Salary"],
        ["transfer out"],
    ]
    lines = [f"01/01/24,,{kind},,1,,x" for group in groups for kind in group]
    content = "date,value_date,type,credit,debit,balance,ref\n" + "\n".join(lines) + "\n"
    folder = write_tables(spark, str(tmp_path), statement_exports=exports_frame(spark, [(1, content)]))
    found = defaultdict(set)
    for r in models.transaction_type_clusters(spark, folder).collect():
        found[r.cluster_id].add(r.transaction_type)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, groups))


def test_keywords_see_prefixed_words(spark):
    # Made-up types.
    kinds = {"משיכה מכספומט": "cash", "קפה דבר": "eating_out", "atm withdrawal": "cash", "מוסך רן": "car", "urmiga ltd": None}
    rows = spark.createDataFrame([(k,) for k in kinds], "key string").withColumn("c", models._keyword_category(F.col("key")))
    assert {r.key: r.c for r in rows.collect()} == kinds


def test_category_model_labels_every_row(spark, tiny):
    got = models.transaction_category_model(spark, tiny, max_iter=10)
    assert got.where(F.col("category").isNull()).count() == 0
    assert got.count() == transactions(spark, tiny).count()


def test_quoted_load_matches_a_plain_reader(spark, tiny):
    from ledgerloom.plans import loads

    def fields(line: str) -> list[str]:
        out, i = [], 0
        while True:
            if i < len(line) and line[i] == '"':
                j, value = i + 1, []
                while True:
                    k = line.find('"', j)
                    if k < 0:
                        value.append(line[j:])
                        i = len(line)
                        closed = False
                        break
                    if k + 1 < len(line) and line[k + 1] == '"':
                        value.append(line[j:k + 1])
                        j = k + 2
                        continue
                    value.append(line[j:k])
                    closed = True
                    i = k + 1
                    break
                end = line.find(",", i) if closed else -1
                tail = line[i:] if end < 0 else line[i:end]
                out.append("".join(value) + (tail if closed else ""))
                if end < 0:
                    return out
                i = end + 1
            else:
                end = line.find(",", i)
                if end < 0:
                    out.append(line[i:])
                    return out
                out.append(line[i:end])
                i = end + 1

    lines = (
        spark.read.parquet(f"{tiny}/statement_exports.parquet").select("export_id", "content").collect()
    )
    expected = {}
    for export_id, content in lines:
        if not content:
            continue
        text = content[1:] if content.startswith("\ufeff") else content
        text = text.replace("\r\n", "\n").replace("\r", "\n")
        if text.endswith("\n"):
            text = text[:-1]
        all_lines = text.split("\n")
        pad = "".join(chr(c) for c in range(33))
        header = next((n for n, line in enumerate(all_lines, 1) if line.strip(pad)), 0)
        for n, line in enumerate(all_lines, 1):
            if n == header or not line.strip(pad):
                continue
            f = fields(line)
            if any(x for x in f[2:]):
                expected[(export_id, n)] = (f[0].strip(pad), f[2].strip(pad) if len(f) > 2 else "")
    got = {
        (r.export_id, r.line_no): (r.date, r.transaction_type)
        for r in loads.statement_ingest_quoted_csv(spark, tiny).collect()
    }
    assert got == expected


def test_amount_quantiles_follow_one_rule_for_every_size(spark):
    # Made-up payments; account n has n of them, from cents to very large amounts.
    sizes = [1, 2, 19, 199, 201, 10_000]
    paid = {n: [round(0.37 * ((i * 7919) % n) ** 1.5 + 0.01, 2) for i in range(n)] for n in sizes}
    rows = spark.createDataFrame([(n, v) for n, values in paid.items() for v in values], "a long, v double")
    got = {r.a: r for r in exact_amount_quantiles(rows, ["a"], "v", [0.5, 0.9, 0.99]).collect()}
    for n, values in paid.items():
        values.sort()
        expected = [values[min(max(math.floor(q * n + 0.5), 1), n) - 1] for q in (0.5, 0.9, 0.99)]
        assert [got[n].q0_5, got[n].q0_9, got[n].q0_99] == expected and got[n]._n == n


def test_transfer_links_need_one_link_per_account(spark):
    # Made-up transfers: 300 payers and 200 receivers share a reference, one account pays itself, one has no receiver.
    day = dt.date(2024, 1, 1)
    paid = [(i, day, 5.0, "shared") for i in range(300)] + [(900, day, 1.0, "self"), (901, day, 2.0, "unmatched")]
    received = [(i, day, 5.0, "shared") for i in range(250, 450)] + [(900, day, 1.0, "self")]
    schema = "account_id long, day date, amount double, reference string"
    links = transfers.transfer_links(spark.createDataFrame(paid, schema), spark.createDataFrame(received, schema))
    found = [(r.src, r.dst) for r in links.collect()]
    assert sorted(found) == [(i, 0) for i in range(1, 450)]
