"""Lost quotes, restated bars, market beta, watchlist digests and merged prices against plain Python over whole tables."""

import json
import math
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from conftest import message, messages_df, wall

from tickbars.operators import decode, recovery
from tickbars.operators.analytics import minute_bars
from tickbars.plans import ingest, jobs
from tickbars.sources import tables
from tickbars.sources.schemas import VENDOR_RESPONSE_SCHEMA

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def ticks(spark, folder):
    rows = decode.analytic_ticks(tables.tick_messages(spark, folder), broker_time=True).collect()
    return sorted(rows, key=lambda r: (r.event_time, r.offset, r.partition))


def change(first, last):
    return None if first is None or first == 0 else (last - first) / first * 100


def norm(symbol):
    return symbol.strip(" \t\r\n").upper()


def minute(t):
    return t.replace(second=0, microsecond=0)


def test_lost_quotes(spark, folder, ticks):
    times = defaultdict(list)
    for t in ticks:
        times[t.symbol].append(t.event_time)
    quotes = {r.request_id: r for r in jobs._valid_quotes(spark, folder).collect()}
    expected = {}
    for r in quotes.values():
        own = times[r.symbol]
        if all(abs(t - r.fetched_at) > timedelta(seconds=60) for t in own):
            expected[r.request_id] = (max((t for t in own if t < r.fetched_at), default=None), min((t for t in own if t > r.fetched_at), default=None))
    rows = ingest.lost_quote_recovery(spark, folder).collect()
    assert {r.request_id: (r.prev_tick_time, r.next_tick_time) for r in rows} == expected and len(rows) == len(expected) > 0


def test_late_restatements(spark, folder, ticks):
    all_ticks, on_time, late = defaultdict(list), defaultdict(list), defaultdict(int)
    for t in ticks:
        key = t.symbol, minute(t.event_time)
        is_late = t.broker_time - t.event_time > timedelta(minutes=1)
        late[key] += is_late
        if t.price is not None:
            all_ticks[key].append(t.price)
            if not is_late:
                on_time[key].append(t.price)
    rows = jobs.late_restatements(spark, folder).collect()
    assert len(rows) == sum(n > 0 for n in late.values()) > 0
    for r in rows:
        key = r.symbol, r.window_start
        first, final = (change(p[0], p[-1]) if p else None for p in (on_time[key], all_ticks[key]))
        spikes = tuple(c is not None and abs(c) > 2 for c in (first, final))
        alert = {(True, True): "kept", (False, True): "missed", (True, False): "withdrawn", (False, False): "none"}[spikes]
        assert (r.late_ticks, r.first_change_pct, r.final_change_pct, r.alert) == (late[key], first, final, alert)


def test_market_beta(spark, folder):
    closes = {(r.symbol, r.window_start): r.close for r in minute_bars(jobs._ticks(spark, folder)).collect() if r.close and r.close > 0}
    returns, by_minute = defaultdict(dict), defaultdict(list)
    for (symbol, at), close in closes.items():
        if before := closes.get((symbol, at - timedelta(minutes=1))):
            returns[symbol][at] = (close - before) / before * 100
            by_minute[at].append(returns[symbol][at])
    rows = jobs.market_beta(spark, folder).collect()
    assert len(rows) == len(returns) > 0
    for r in rows:
        own = np.array(list(returns[r.symbol].values()))
        market = np.array([np.mean(by_minute[at]) for at in returns[r.symbol]])
        assert r.n_obs == len(own)
        if len(own) < 3 or market.std() < 1e-12:
            assert r.beta is None and r.r2 is None
            continue
        both = np.mean((own - own.mean()) * (market - market.mean()))
        assert math.isclose(r.beta, both / market.var(), rel_tol=1e-6, abs_tol=1e-9)
        if own.std() > 1e-12:
            assert math.isclose(r.r2, both**2 / (market.var() * own.var()), rel_tol=1e-6, abs_tol=1e-9)


def test_watchlist_digest(spark, folder, ticks):
    prices = defaultdict(list)
    for t in ticks:
        if t.price is not None:
            prices[norm(t.symbol), t.event_time.date()].append((t.event_time, t.price))
    listed = {(r.list_name, norm(r.symbol)) for r in tables.watchlist(spark, folder).collect() if r.symbol is not None}
    expected = defaultdict(list)
    for (symbol, day), found in prices.items():
        minutes = defaultdict(list)
        for at, price in found:
            minutes[minute(at)].append(price)
        values = [p for _, p in found]
        spikes = sum(abs(change(m[0], m[-1]) or 0) > 2 for m in minutes.values())
        for name in (n for n, s in listed if s == symbol):
            expected[name, day].append((symbol, values[0], max(values), min(values), values[-1], change(values[0], values[-1]), spikes))
    for members in expected.values():
        members.sort(key=lambda m: (m[5] is None, -(m[5] or 0), m[0]))
    rows = jobs.watchlist_digest(spark, folder).collect()
    got = {(r.list_name, r.trade_date, r.position): (r.symbol, r.open, r.high, r.low, r.close, r.change_pct, r.spikes) for r in rows}
    assert got == {(*key, i): m for key, members in expected.items() for i, m in enumerate(members, 1)} and len(got) == len(rows)


def test_merged_price_history(spark, folder, ticks):
    expected = {}
    for r in sorted(jobs._valid_quotes(spark, folder).collect(), key=lambda r: (r.fetched_at, r.request_id)):
        if r.current_price > 0:
            expected[norm(r.symbol), minute(r.fetched_at)] = r.current_price, r.fetched_at, "vendor"
    for t in ticks:
        if t.price is not None and t.price > 0:
            expected[norm(t.symbol), minute(t.event_time)] = t.price, t.event_time, "feed"
    rows = jobs.merged_price_history(spark, folder).collect()
    assert {(r.symbol, r.minute): (r.price, r.price_time, r.source) for r in rows} == {k: v for k, v in expected.items() if k[0]}


def test_payload_schema_drift(spark):
    """Made-up messages of changed formats."""
    rows = [message(0, '{"symbol": "A", "price": NaN, "price": 2, "note": {"a": 1}}'), message(1, '{"symbol": 5, "price": null}', broker="2024-01-01T10:05:00"),
            message(2, "[1]"), message(3, None), message(4, '{"symbol": "B", "Price": true}')]
    got = {(r.field, r.json_type): (r.messages, r.first_seen, r.expected) for r in decode.payload_schema_drift(messages_df(spark, rows)).collect()}
    start, later = wall("2024-01-01T10:00:00"), wall("2024-01-01T10:05:00")
    assert got == {("symbol", "string"): (2, start, True), ("price", "number"): (1, start, True), ("note", "object"): (1, start, False),
                   ("symbol", "number"): (1, later, False), ("price", "null"): (1, later, True), ("Price", "boolean"): (1, start, False)}


def test_posted_quotes_are_sent_once(spark, tmp_path):
    body = json.dumps({"c": 1.5, "d": None, "dp": None, "h": 2, "l": 1, "o": 1, "pc": 1})
    at = datetime(2024, 1, 1, 10)
    rows = [(1, "A", at, 200, body), (1, "A", at, 200, body), (2, "B", at, 200, body), (3, "C", at, 200, body + body), (4, "D", at, 500, None)]
    spark.createDataFrame(rows[:2], VENDOR_RESPONSE_SCHEMA).write.parquet(str(tmp_path / "vendor_responses.parquet"))
    box, sent = str(tmp_path / "box"), []
    assert ingest.quote_ingest(spark, str(tmp_path), box).count() == 1
    at = ingest.relay(ingest.outbox(spark, box), lambda df: sent.extend(df.collect()))
    spark.createDataFrame(rows, VENDOR_RESPONSE_SCHEMA).write.mode("append").parquet(str(tmp_path / "vendor_responses.parquet"))
    for _ in range(2):
        assert sorted(r.request_id for r in ingest.quote_ingest(spark, str(tmp_path), box).collect()) == [1, 2]
    at = ingest.relay(ingest.outbox(spark, box), lambda df: sent.extend(df.collect()), at)
    assert sorted(bytes(r.key) for r in sent) == [b"A", b"B"]
