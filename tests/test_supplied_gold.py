"""Reports over a supplied gold table against a plain Python reading of its rows."""

import os
from collections import defaultdict

import pytest

from clientflow.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def supplied(request, spark, data_root):
    """Per client and month: registration, activity, the row before, first active month, active months before."""
    path = os.path.join(data_root, request.param)
    rows = defaultdict(set)
    for r in jobs.supplied_gold(spark, path).collect():
        rows[r["client_id"]].add((r["month_date_transaction"], r["registration_month_date"], r["is_active_banking"]))
    history = {}
    for client, own in rows.items():
        own = sorted(own, key=lambda r: r[0])
        first = min((m for m, _, on in own if on), default=None)
        for k, (month, registration, on) in enumerate(own):
            before = own[k - 1] if k else (None, None, None)
            history[client, month] = (registration, on, before[2], first, sum(bool(x[2]) for x in own[:k]) if k else None, before[0])
    return path, history


def _flags(history, calendar=False):
    found = {}
    for (client, month), (registration, on, last, first, earlier, last_month) in history.items():
        last = bool(last) and (not calendar or last_month == month - 1)
        found[client, month] = tuple(
            bool(on) and x for x in (registration == month, last, registration < month and month == first, (earlier or 0) > 0 and not last, True)
        )
    return found


def _keyed(df):
    return {tuple(r[:2]): tuple(r[2:]) for r in df.collect()}


def test_history_columns(spark, supplied):
    path, history = supplied
    label = {k: "New" if v[1] and v[0] == k[1] else "Old" for k, v in history.items()}
    assert _keyed(jobs.client_month_history(spark, path)) == {k: (*v[:5], label[k]) for k, v in history.items()}
    for job, at in ((jobs.previous_activity, 2), (jobs.first_active_month, 3), (jobs.prior_active_months, 4)):
        assert _keyed(job(spark, path)) == {k: (v[at],) for k, v in history.items()}
    assert _keyed(jobs.new_old_label(spark, path)) == {k: (x,) for k, x in label.items()}


def test_classes_and_counts(spark, supplied):
    path, history = supplied
    flags = _flags(history)
    assert _keyed(jobs.client_month_classes(spark, path)) == {k: v[:4] for k, v in flags.items()}
    months, calendar = (defaultdict(lambda: [0] * 5) for _ in range(2))
    for total, found in ((months, flags), (calendar, _flags(history, calendar=True))):
        for (_, month), own in found.items():
            total[month] = [a + b for a, b in zip(total[month], own, strict=True)]
    assert {r[0]: list(r[1:]) for r in jobs.lifecycle_summary_supplied(spark, path).collect()} == months
    singles = (jobs.new_clients, jobs.recurring_clients, jobs.activated_clients, jobs.reactivated_clients, jobs.total_active_clients)
    for k, job in enumerate(singles):
        assert {r[0]: r[1] for r in job(spark, path).collect()} == {m: t[k] for m, t in months.items()}
    matrix = [list(r[1:]) for r in jobs.lifecycle_matrix_supplied_calendar(spark, path).collect()]
    assert matrix == [[calendar[m][k] for m in (1, 2, 3)] for k in range(5)]


def test_ids_and_malformed_lines(spark, supplied):
    path, _ = supplied
    ids = jobs.surrogate_id(spark, path).collect()
    assert len({r["id"] for r in ids}) == len(ids) == jobs.silver_row_count(spark, path).first()[0]
    lines = {(r["source_file"], r["line_no"]): r["line"] for r in jobs.csv_lines(spark, path).collect()}
    bad = jobs.csv_malformed_lines(spark, path).collect()
    assert all(lines[r["source_file"], r["line_no"]] == r["line"] for r in bad)
    odd = {k for k, line in lines.items() if k[1] > 1 and line.count('"') % 2}
    assert odd == {(r["source_file"], r["line_no"]) for r in bad if r["reason"] == "unbalanced_quote"}
