"""Signals, sketches and rankings on small feeds with answers worked out by hand or by brute force."""

import json
import math
import random
from statistics import correlation, mean, stdev

import pytest

from conftest import message, messages_df, tick_rows, wall
from tickbars.operators import analytics, serving, signals, sketches, summaries, watchlist
from tickbars.plans import jobs
from tickbars.streaming import jobs as stream_jobs


def clock(seconds):
    return f"{10 + seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


@pytest.fixture(scope="module")
def walk(spark):
    """Made-up random walks of two symbols over 90 minutes, with ties in time and missing prices."""
    r = random.Random(3)
    price, rows = {"A": 100.0, "B": 20.0}, []
    for offset in range(700):
        symbol = r.choice("AAB")
        price[symbol] = round(price[symbol] * (1 + r.gauss(0, 0.01)), 2)
        rows.append((offset, symbol, clock(r.randrange(5400)), None if r.random() < 0.05 else price[symbol], None))
    return rows, tick_rows(spark, rows)


def in_order(rows, symbol):
    return sorted((r[2], r[0], r[3]) for r in rows if r[1] == symbol and r[3] is not None)


def test_drawdown_equals_brute_force(walk):
    rows, ticks = walk
    got = {r["symbol"]: r for r in signals.max_drawdown(ticks).collect()}
    for symbol in "AB":
        prices = in_order(rows, symbol)
        fall, at = min(((b[2] - a[2]) / a[2] * 100, j) for i, a in enumerate(prices) for j, b in enumerate(prices) if j > i)
        peak = max(prices[:at], key=lambda p: p[2])
        r = got[symbol]
        assert math.isclose(r["drawdown_pct"], fall)
        assert (r["trough_price"], r["trough_time"]) == (prices[at][2], wall(f"2024-01-01T{prices[at][0]}"))
        assert (r["peak_price"], r["peak_time"]) == (peak[2], wall(f"2024-01-01T{peak[0]}"))


def test_no_drawdown_without_a_fall(spark):
    ticks = tick_rows(spark, [(0, "UP", "10:00:00", 1, None), (1, "UP", "10:05:00", 1, None), (2, "UP", "10:09:00", 2, None),
                              (3, "ZERO", "10:00:00", 0, None)])
    assert [tuple(r) for r in signals.max_drawdown(ticks).collect()] == [("UP", 0.0, None, None, None, None)]


def test_crossovers_follow_from_the_moving_averages(walk):
    _, ticks = walk
    slow = {(r["symbol"], r["window_end"]): r["ma_15min"]
            for r in analytics.moving_averages(ticks, "15 minutes", "1 minute", "15min").collect()}
    want, last = {}, {}
    for r in sorted(analytics.moving_averages(ticks).collect(), key=lambda r: (r["symbol"], r["window_end"])):
        a, b = r["ma_5min"], slow[r["symbol"], r["window_end"]]
        if a is None or b is None or math.isclose(a, b, rel_tol=1e-9):
            continue
        side = "up" if a > b else "down"
        if last.get(r["symbol"], side) != side:
            want[r["symbol"], r["window_end"]] = side
        last[r["symbol"]] = side
    got = {(r["symbol"], r["cross_time"]): r["direction"] for r in signals.ma_crossovers(ticks).collect()}
    assert got == want and len(got) > 4


def test_aftermath_takes_the_last_price_of_each_period(spark):
    ticks = tick_rows(spark, [
        (0, "A", "10:00:00", 100, None), (1, "A", "10:00:50", 110, None),  # a spike of 10 %
        (2, "A", "10:05:59", 121, None), (3, "A", "10:06:00", 55, None), (4, "A", "10:15:59", 99, None),
        (5, "A", "10:16:00", 99, None), (6, "A", "10:16:30", 50, None)])  # another, with nothing after it
    got = {r["window_start"].minute: tuple(r)[2:] for r in signals.spike_aftermath(ticks).collect()}
    assert got[0] == pytest.approx((10.0, 110.0, 10.0, -10.0))
    assert got[16][1:] == (50.0, None, None)


def test_moving_average_values(spark):
    ticks = tick_rows(spark, [(0, "A", "10:04:00", 1, 5), (1, "A", "10:04:30", 3, 7), (2, "A", "10:06:00", 8, None)])
    got = {r["window_start"].strftime("%H:%M"): r for r in analytics.moving_averages(ticks).collect()}
    assert sorted(got) == [f"10:0{m}" for m in range(7)]
    r = got["10:02"]
    assert (r["ma_5min"], r["count_5min"], r["high_5min"], r["low_5min"]) == (4.0, 3, 8.0, 1.0)
    assert (r["open_5min"], r["close_5min"], r["change_pct_5min"]) == (1.0, 8.0, 700.0)
    assert math.isclose(r["volatility_5min"], stdev([1, 3, 8]))
    assert got["10:01"]["ma_5min"] == 2.0 and got["10:06"]["volatility_5min"] is None


def test_sketches(spark):
    rows = [(i, "BIG", "10:00:30", i % 100 + 1, None) for i in range(400)] + [(400 + i, f"S{i}", "10:00:10", 5, None) for i in range(5)]
    ticks = tick_rows(spark, rows)
    q = {r["symbol"]: r for r in sketches.approx_window_quantiles(ticks).collect()}["BIG"]
    assert q["n"] == 400 and abs(q["p50"] - 50) <= 1 and abs(q["p95"] - 95) <= 1
    d = sketches.approx_distinct_symbols(ticks).collect()
    assert [(r["ticks"], round(r["est_symbols"])) for r in d] == [(405, 6)]
    assert [tuple(r) for r in sketches.heavy_hitter_symbols(ticks).collect()] == [("BIG", 400.0)]


def test_outliers_lie_far_from_their_window(spark):
    prices = [10, 11] * 20 + [30]
    got = sketches.price_outliers(tick_rows(spark, [(i, "A", "10:00:00", p, None) for i, p in enumerate(prices)])).collect()
    assert [r["offset"] for r in got] == [40]
    assert math.isclose(got[0]["z"], (30 - mean(prices)) / stdev(prices))


def test_equal_prices_hold_no_outliers(spark):
    ticks = tick_rows(spark, [(i, "A", "10:00:00", 114.08, None) for i in range(39)]).repartition(4)
    assert sketches.price_outliers(ticks).count() == 0


def test_outliers_send_no_table_to_every_task(spark):
    ticks = tick_rows(spark, [(i, "A", "10:00:00", 10 + i % 2, None) for i in range(20)])
    plan = sketches.price_outliers(ticks)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Broadcast" not in plan


def test_volatility_ranking_orders_by_mean_deviation(spark):
    rows = [(i, s, "10:00:00" if i % 2 else "10:00:30", p, None)
            for i, (s, p) in enumerate([("CALM", 10), ("CALM", 11), ("WILD", 10), ("WILD", 30), ("ONE", 5)])]
    got = summaries.volatility_ranking(tick_rows(spark, rows)).orderBy("rank").collect()
    assert [(r["symbol"], r["windows"], r["rank"]) for r in got] == [("WILD", 5, 1), ("CALM", 5, 2)]
    assert math.isclose(got[0]["mean_volatility"], stdev([10, 30]))


def test_return_correlations(spark):
    closes = {"A": [10, 11, 12, 10, 13], "B": [20, 21, 25, 20, 22], "C": [5, 5, 5, 5, 5]}
    rows = [(i * 10 + m, s, clock(60 * m), p, None) for i, (s, ps) in enumerate(closes.items()) for m, p in enumerate(ps)]
    lists = spark.createDataFrame([("core", s) for s in (" a", "B", "C", "C", "GONE")], "list_name string, symbol string")
    got = {(r["symbol_a"], r["symbol_b"]): (r["n_obs"], r["corr"])
           for r in watchlist.return_correlations(tick_rows(spark, rows), lists).collect()}
    a, b = ([(y - x) / x for x, y in zip(closes[s], closes[s][1:], strict=False)] for s in "AB")
    assert got["A", "B"] == (4, pytest.approx(correlation(a, b)))
    assert got["A", "C"] == (4, None) and got["B", "C"] == (4, None) and len(got) == 3


def test_bars_stream_to_a_topic(spark, tmp_path):
    """A table stands in for the result topic."""
    topic, sent = str(tmp_path / "topic"), str(tmp_path / "sent")
    rows = [message(i, {"symbol": "AAA", "current_price": 5.0 + i, "timestamp": f"2024-01-01T10:00:{i:02d}"}) for i in range(20)]
    messages_df(spark, rows).write.parquet(topic)
    stream = spark.readStream.schema(messages_df(spark, []).schema).parquet(topic)

    def run():
        query = stream_jobs.start_bar_messages(
            stream, stream_jobs.Outputs(str(tmp_path / "log"), str(tmp_path / "checkpoint")),
            lambda df: df.write.mode("append").parquet(sent), available_now=True)
        query.awaitTermination()
        return sorted((bytes(r["key"]), bytes(r["value"])) for r in spark.read.parquet(sent).collect())

    ticks = stream_jobs.decode.analytic_ticks(messages_df(spark, rows))
    want = serving.bar_messages(analytics.rolling_metrics(ticks)).collect()
    assert run() == sorted((bytes(r["key"]), bytes(r["value"])) for r in want)
    assert len(run()) == len(want)  # a restart sends nothing twice


def test_last_message_of_each_bar(spark, data_dir):
    """The stream sums prices in another order than the batch, so means differ in their last digits."""
    def read(run):
        return {(r["symbol"], r["period_start"]): (r["key"], json.loads(r["value"])) for r in run(spark, f"{data_dir}/sf0.001").collect()}

    got, want = read(stream_jobs.run_bar_messages), read(jobs.bar_messages)
    assert got.keys() == want.keys() and len(got) > 0
    for bar, (key, value) in want.items():
        assert got[bar][0] == key and got[bar][1].keys() == value.keys()
        for name, expected in value.items():
            found = got[bar][1][name]
            assert math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-6) if isinstance(expected, float) else found == expected


def test_backtest_trades_at_the_first_price_after_each_crossing(walk):
    rows, ticks = walk
    minutes = signals.minute_prices(ticks)
    trades = signals.crossover_trades(minutes)
    got = {r["symbol"]: r for r in signals.crossover_backtest(trades).collect()}
    single, crossed = trades.count(), signals.ma_crossovers(ticks).collect()
    for symbol in "AB":
        prices = [(wall(f"2024-01-01T{at}"), price) for at, _, price in in_order(rows, symbol) if price > 0]
        signs = sorted((r["cross_time"], r["direction"]) for r in crossed if r["symbol"] == symbol)
        bought, done = None, []
        for at, direction in signs:
            fill = next((p for t, p in prices if t >= at), None)
            if direction == "up":
                bought = fill
            elif bought is not None:
                done.append((bought, fill or prices[-1][1]))
                bought = None
        if bought is not None:
            done.append((bought, prices[-1][1]))
        r = got[symbol]
        assert (r["trades"], r["wins"]) == (len(done), sum(b > a for a, b in done)) and done
        assert math.isclose(r["strategy_growth"], math.prod(b / a for a, b in done))
        assert math.isclose(r["hold_growth"], prices[-1][1] / done[0][0])
        single -= len(done)
    assert single == 0
