import math
import os
import random
import tempfile

from pyspark.sql import functions as F

from conftest import tick_rows
from tickbars.operators import models
from tickbars.plans import ingest


def test_rerun_publishes_nothing_twice(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    ledger = tempfile.mkdtemp(prefix="ledger-") + "/published"
    sent = []
    first = ingest.publish_new_quotes(spark, folder, ledger, send=lambda df: sent.append(df.count()))
    again = ingest.publish_new_quotes(spark, folder, ledger, send=lambda df: sent.append(df.count()))
    assert first > 0 and again == 0 and sent == [first, 0]
    ids = spark.read.parquet(ledger)
    assert ids.count() == ids.distinct().count() == first


def synthetic(spark, symbols, minutes, vol_of, seed=3):
    """Made-up ticks: each symbol a random walk with its own volatility."""
    rnd = random.Random(seed)
    rows, off = [], 0
    for s in symbols:
        p = 100.0
        for m in range(minutes):
            for k in range(6):
                p = max(1.0, p * (1 + rnd.gauss(0, vol_of(s, m))))
                rows.append((off, s, f"{10 + m // 60:02d}:{m % 60:02d}:{k * 10:02d}", round(p, 4), None))
                off += 1
    return tick_rows(spark, rows)


def test_symbol_clusters_separate_calm_and_wild(spark):
    calm = [f"C{i}" for i in range(6)]
    wild = [f"W{i}" for i in range(6)]
    ticks = synthetic(spark, calm + wild, 40, lambda s, m: 0.0005 if s[0] == "C" else 0.02)
    out = {r["symbol"]: r["cluster"] for r in models.symbol_clusters(ticks, k=2).collect()}
    assert len({out[s] for s in calm}) == 1 and len({out[s] for s in wild}) == 1
    assert out[calm[0]] != out[wild[0]]


def test_volatility_forecast_beats_mean_on_held_out(spark):
    # Volatility regimes persist, so recent volatility should predict the next window.
    syms = [f"S{i}" for i in range(8)]
    ticks = synthetic(spark, syms, 120, lambda s, m: 0.001 * (1 + int(s[1:])) * (3 if (m // 30) % 2 else 1))
    f = models.volatility_forecast(ticks).toPandas()
    assert len(f) > 20
    err_model = ((f.forecast_volatility - f.next_volatility) ** 2).mean()
    err_mean = ((f.next_volatility.mean() - f.next_volatility) ** 2).mean()
    assert err_model < err_mean


def test_spike_forecast_scores_only_later_minutes(spark):
    syms = [f"S{i}" for i in range(6)]
    ticks = synthetic(spark, syms, 60, lambda s, m: 0.01)
    out = models.spike_forecast(ticks)
    rows = out.collect()
    assert rows and all(0.0 <= r["spike_probability"] <= 1.0 for r in rows)
    first_scored = min(r["window_start"] for r in rows)
    assert first_scored.hour * 60 + first_scored.minute >= 10 * 60 + 30  # the first 70 % trained the model
    assert not math.isnan(out.agg(F.avg("spike_probability")).first()[0])


def test_symbol_clusters_with_one_symbol(spark):
    ticks = synthetic(spark, ["ONLY"], 10, lambda s, m: 0.01)
    rows = models.symbol_clusters(ticks, k=4).collect()
    assert [(r["symbol"], r["cluster"]) for r in rows] == [("ONLY", 0)]


def test_forecasts_with_too_little_history(spark):
    ticks = synthetic(spark, ["A"], 2, lambda s, m: 0.01)
    assert models.spike_forecast(ticks).count() >= 1
    assert models.volatility_forecast(ticks).count() == 1
    assert models.spike_forecast(ticks.limit(0)).count() == models.symbol_clusters(ticks.limit(0)).count() == 0


def test_newest_bars_are_scored_and_rare_spikes_are_found(spark):
    """Made-up prices that jump in two minutes in a row every 15 minutes, so a first jump foretells the second."""
    rows, price = [], {s: 100.0 for s in "ABCDEF"}
    for m in range(120):
        for k, s in enumerate(price):
            jump = 1.04 if (m + k) % 15 in (3, 4) else 1.0005
            minute = f"{10 + m // 60:02d}:{m % 60:02d}"
            rows.append((len(rows), s, f"{minute}:05", price[s], None))
            price[s] *= jump
            rows.append((len(rows), s, f"{minute}:50", price[s], None))
    out = models.spike_forecast(tick_rows(spark, rows)).collect()
    newest = [r for r in out if r.label is None]
    assert {r.symbol for r in newest} == set(price) and all(r.window_start.minute == 59 for r in newest)
    known = [r for r in out if r.label is not None]
    found = sum(r.predicted_spike for r in known if r.label)
    assert found >= 0.4 * sum(r.label for r in known) > 0
    assert sum(r.predicted_spike == r.label for r in known) / len(known) > 0.8


def with_worthless_symbol(spark):
    """Made-up ticks of three symbols, one of which is quoted at zero throughout."""
    moving = synthetic(spark, ["A", "B"], 30, lambda s, m: 0.01)
    zeros = [(10_000 + i, "ZERO", f"10:{i // 2:02d}:{i % 2 * 30:02d}", 0.0, None) for i in range(60)]
    return moving.unionByName(tick_rows(spark, zeros))


def test_spike_forecast_takes_prices_of_zero(spark):
    rows = models.spike_forecast(with_worthless_symbol(spark)).collect()
    assert {r.symbol for r in rows} == {"A", "B", "ZERO"}
    assert all(0.0 <= r.spike_probability <= 1.0 for r in rows)


def test_volatility_forecast_takes_prices_of_zero(spark):
    rows = models.volatility_forecast(with_worthless_symbol(spark)).collect()
    assert {r.symbol for r in rows} == {"A", "B", "ZERO"}
    assert all(r.next_volatility is None for r in rows if r.symbol == "ZERO")
    assert all(math.isfinite(r.forecast_volatility) for r in rows)


def test_symbol_clusters_take_prices_of_zero(spark):
    rows = {r.symbol: r for r in models.symbol_clusters(with_worthless_symbol(spark), k=2).collect()}
    assert set(rows) == {"A", "B"}  # a change from zero has no percentage, so the third has no profile
