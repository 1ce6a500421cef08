"""Days become final a week after their end, however the stream is cut."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tillflow.jobs.checkout import apply_checkout_log
from tillflow.jobs.common import open_store
from tillflow.streaming import jobs, late


def report_of(outcomes, requests):
    """The whole log's report, sale by sale."""
    clock, days, too_late = max(r["received_at"] for r in requests.values()), {}, set()

    def final(day):
        return dt.datetime.combine(day + dt.timedelta(days=8), dt.time())

    for o in outcomes:
        r = requests[o.seq]
        day = r["date"] and r["date"].date()
        if o.status == "accepted" and day and r["received_at"] >= final(day):
            too_late.add(o.seq)
        elif o.status == "accepted":
            n, units, revenue = days.get(day, (0, 0, 0))
            days[day] = (n + 1, units + o.total_quantity, revenue + o.total_payment)
    return {(day, *sums, bool(day) and clock >= final(day)) for day, sums in days.items()}, too_late


@pytest.mark.parametrize("parts", [1, 3])
def test_late_sales_change_only_open_days(spark, data_dir, tmp_path, parts):
    root, log_root = f"{data_dir}/sf0.001", tmp_path / "log"
    table = pq.read_table(f"{root}/checkout_requests.parquet")
    requests = {r["seq"]: r for r in table.to_pylist()}
    expected, too_late = report_of(apply_checkout_log(spark, root).outcomes.collect(), requests)
    assert too_late and any(final for *_, final in expected) and not all(final for *_, final in expected)

    folder = log_root / "checkout_requests.parquet"
    folder.mkdir(parents=True)
    run, store, published = jobs.StreamRun.under(str(tmp_path / "run")), open_store(spark, root), {}
    for i in range(parts):  # the job stops after each part and starts again
        step = -(-table.num_rows // parts)
        pq.write_table(table.slice(i * step, step), folder / f"part-{i}.parquet")
        log = jobs.stream_checkout(spark, str(log_root), store, run, more=late.late_report)
        days = {r.sale_date: tuple(r) for r in late.report_days(log).collect()}
        assert all(days[day] == row for day, row in published.items())
        published = {day: row for day, row in days.items() if row[-1]}
    assert len(log.completed()) == parts and set(days.values()) == expected
    paths = [f"{log.folder(b)}/late_sales" for b, _ in log.completed()]
    assert {r.seq for r in spark.read.parquet(*paths).collect()} == too_late
