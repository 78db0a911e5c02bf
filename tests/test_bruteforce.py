"""Text jobs against plain-Python versions of the same rules, over whole tables."""

import json
from collections import Counter

import duckdb
import pytest
import regex

from shoptide.plans import reviews as review_plans
from shoptide.plans import search as search_plans
from shoptide.plans import streams
from tests.conftest import data_dir

HAN = regex.compile(r"\p{Han}")
WORD = regex.compile(r"[\p{L}\p{N}]")


def py_tokens(phrase, terms):
    s, i, out = phrase.lower(), 0, []
    ordered = sorted(terms, key=len, reverse=True)
    while i < len(s):
        hit = next((t for t in ordered if s.startswith(t, i)), None)
        if hit:
            out.append(hit)
            i += len(hit)
        elif HAN.match(s[i]):
            out.append(s[i])
            i += 1
        elif WORD.match(s[i]):
            j = i
            while j < len(s) and WORD.match(s[j]) and not HAN.match(s[j]):
                j += 1
            out.append(s[i:j])
            i = j
        else:
            i += 1
    return out


def good_page(value):
    try:
        j = json.loads(value)
    except (TypeError, ValueError):
        return None
    if not isinstance(j, dict) or not isinstance(j.get("common"), dict):
        return None
    mid, ts = j["common"].get("mid"), j.get("ts")
    if not isinstance(mid, str) or not mid or not isinstance(ts, int) or isinstance(ts, bool):
        return None
    return j if isinstance(j.get("page"), dict) else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def lexicon(folder, name):
    rows = duckdb.sql(f"SELECT term FROM '{folder}/lexicons.parquet' WHERE lexicon = '{name}'").fetchall()
    return {r[0].strip() for r in rows if r[0] and r[0].strip()}


def phrases(folder):
    rows = duckdb.sql(f"SELECT log_offset, value FROM '{folder}/app_log.parquet' ORDER BY log_offset").fetchall()
    out = []
    for off, value in rows:
        j = good_page(value)
        if j is None:
            continue
        p = j["page"]
        out.append((off, j["ts"], p.get("last_page_id"), p.get("item_type"), p.get("item")))
    return out


def test_search_tokens(spark, folder):
    han = [t for t in lexicon(folder, "segment") if regex.fullmatch(r"\p{Han}+", t)]
    want = Counter()
    for off, _ts, last, kind, item in phrases(folder):
        if last == "search" and kind == "keyword" and isinstance(item, str):
            for pos, tok in enumerate(py_tokens(item, han), 1):
                want[(off, pos, tok)] += 1
    got = Counter(tuple(r) for r in search_plans.search_tokens(spark, folder).collect())
    assert want and got == want


def test_keyword_window_stream(spark, folder):
    han = [t for t in lexicon(folder, "segment") if regex.fullmatch(r"\p{Han}+", t)]
    want, best = Counter(), None
    for off, ts, last, kind, item in phrases(folder):
        late = best is not None and ts - ts % 10_000 + 10_000 <= best
        best = ts if best is None else max(best, ts)
        if late or not (last == "search" and kind == "keyword" and isinstance(item, str)):
            continue
        for tok in py_tokens(item, han):
            want[(ts - ts % 10_000, tok)] += 1
    rows = streams.keyword_window_stream(spark, folder).collect()
    import datetime as dt

    def start(stt):
        return int(dt.datetime.strptime(stt, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc).timestamp() * 1000)

    got = Counter({(start(r["stt"]), r["keyword"]): r["keyword_count"] for r in rows})
    assert want and got == want


def py_grade(msg, blocked, sensitive):
    if msg is None:
        return 0, "", ""
    seg = msg.rstrip(",").split(",")[-1]
    if seg in blocked:
        return 1, "P0", seg
    low, i, found = msg.lower(), 0, []
    terms = sorted({t.lower() for t in sensitive}, key=len, reverse=True)
    while i < len(low):
        hit = next((t for t in terms if low.startswith(t, i)), None)
        if hit:
            found.append(hit)
            i += len(hit)
        else:
            i += 1
    return (0, "P1", ", ".join(found)) if found else (0, "", "")


def test_review_moderation(spark, folder):
    blocked, sensitive = lexicon(folder, "blocked"), lexicon(folder, "sensitive")
    rows = review_plans.review_moderation(spark, folder).collect()
    assert rows
    for r in rows:
        assert (r["is_violation"], r["violation_grade"], r["violation_msg"]) == py_grade(r["msg"], blocked, sensitive)
    assert {r["violation_grade"] for r in rows} >= {"", "P1"}


def test_keyword_reports(spark, folder):
    import datetime as dt

    han = [t for t in lexicon(folder, "segment") if regex.fullmatch(r"\p{Han}+", t)]
    blocked = lexicon(folder, "blocked")
    per_window, per_day, blocked_day = Counter(), Counter(), {}
    mids = {}
    rows = duckdb.sql(f"SELECT log_offset, value FROM '{folder}/app_log.parquet'").fetchall()
    for off, value in rows:
        j = good_page(value)
        if j is None:
            continue
        mids[off] = j["common"]["mid"]
    for off, ts, last, kind, item in phrases(folder):
        if not (last == "search" and kind == "keyword" and isinstance(item, str)):
            continue
        day = dt.datetime.fromtimestamp(ts / 1000, dt.timezone.utc).strftime("%Y-%m-%d")
        for tok in py_tokens(item, han):
            per_window[(ts - ts % 10_000, tok)] += 1
            per_day[(day, tok)] += 1
            if tok in blocked:
                c, devs = blocked_day.get((day, tok), (0, set()))
                blocked_day[(day, tok)] = (c + 1, devs | {mids[off]})
    summary = search_plans.search_keyword_summary(spark, folder).collect()
    assert sum(r["keyword_count"] for r in summary) == sum(per_window.values())
    assert len(summary) == len(per_window)
    top = search_plans.top_keywords_daily(spark, folder).collect()
    for d in {k[0] for k in per_day}:
        ranked = sorted(((-n, kw) for (day, kw), n in per_day.items() if day == d))[:10]
        got = sorted((r["rank"], r["keyword"], r["keyword_count"]) for r in top if r["dt"] == d)
        assert got == [(i + 1, kw, -n) for i, (n, kw) in enumerate(ranked)]
    got_blocked = {(r["dt"], r["keyword"]): (r["token_count"], r["devices"])
                   for r in search_plans.blocked_search_keywords(spark, folder).collect()}
    assert got_blocked == {k: (c, len(devs)) for k, (c, devs) in blocked_day.items()}
