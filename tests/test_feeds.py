import datetime
from collections import Counter

import pytest

from paperlake import jobs, schemas
from paperlake.plans.refresh import weekly_refresh
from paperlake.sources.warehouse import ParquetWarehouse
from tests import feed_rules as ref
from tests.compare import rows_of_spark


def page_rows(duck):
    cur = duck.sql("SELECT * FROM feed_pages")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


@pytest.fixture(scope="module", params=["sf", "odd"])
def case(request, spark, sf_dir, odd_dir, duck, duck_odd):
    if request.param == "sf":
        return sf_dir, page_rows(duck)
    return odd_dir, page_rows(duck_odd)


def test_atom_entries_match_python_parser(spark, case):
    folder, rows = case
    got = Counter(rows_of_spark(jobs.atom_entries(spark, folder)))
    want = Counter(ref.atom_entries(rows))
    assert got == want


def test_admission_matches_rules(spark, case):
    folder, rows = case
    assert Counter(rows_of_spark(jobs.feed_page_admission(spark, folder))) == Counter(ref.admission(rows))


def test_harvest_writes_bronze_and_counts(spark, case, tmp_path):
    folder, rows = case
    out = str(tmp_path / "harvest")
    got = jobs.feed_to_bronze(spark, folder, out)
    want = ref.feed_to_bronze(rows)
    assert Counter(rows_of_spark(got)) == Counter(want)
    counts = {r.run_id: r.rows for r in spark.read.parquet(f"{out}/counts").collect()}
    per_run = Counter(r[0] for r in want)
    assert counts == {run: per_run.get(run, 0) for run in {p["run_id"] for p in rows}}


FIXTURE_PAGE = """<?xml version="1.0" encoding="UTF-8"?>
<feed xmlns="http://www.w3.org/2005/Atom" xmlns:x="urn:x"><title>feed</title>
<entry><title> A &amp; B
 c </title><summary>s</summary><published>2024-01-05T01:02:03Z</published>
<author><name>P</name><x:aff>u</x:aff></author><author><name>Q</name></author>
<link href="h0"/><link title="pdf" href="h1"/><link title="pdf" href="h2"/></entry>
<entry><title>007</title><summary>t</summary><published>2024-01-06T00:00:00Z</published></entry>
<entry><summary>no title</summary><published>2024-01-07T00:00:00Z</published></entry>
<entry><title>Last</title><summary>u</summary><published>2024-01-08T00:00:00Z</published>
<author><name>R</name></author></entry>
</feed>"""

EMPTY_PAGE = '<?xml version="1.0"?><feed xmlns="http://www.w3.org/2005/Atom"><title>x</title></feed>'
PREFIXED_PAGE = FIXTURE_PAGE.replace('<feed xmlns="http://www.w3.org/2005/Atom"', '<atom:feed xmlns:atom="http://www.w3.org/2005/Atom"').replace("</feed>", "</atom:feed>")
for tag in ["entry", "title", "summary", "published", "author", "name", "link"]:
    PREFIXED_PAGE = PREFIXED_PAGE.replace(f"<{tag}>", f"<atom:{tag}>").replace(f"</{tag}>", f"</atom:{tag}>").replace(f"<{tag} ", f"<atom:{tag} ")


def landed(spark, rows):
    import datetime

    t0 = datetime.datetime(2024, 1, 1)
    full = [(i, 1, c, s, i, t0, st, x) for i, (c, s, st, x) in enumerate(rows)]
    return spark.createDataFrame(
        full,
        "fetch_id bigint, run_id bigint, category string, page_start int, request_seq int,"
        " fetched_at timestamp_ntz, http_status int, xml string",
    )


def test_weekly_refresh_loads_each_run(spark, sf_dir, duck, tmp_path):
    rows = page_rows(duck)
    per_run = Counter(r[0] for r in ref.feed_to_bronze(rows))
    summary = {r.run_id: r for r in jobs.weekly_refresh(spark, sf_dir, str(tmp_path / "w")).collect()}
    assert set(summary) == {p["run_id"] for p in rows}
    for run, r in summary.items():
        assert r.bronze_rows == per_run.get(run, 0)
        assert r.status == ("loaded" if per_run.get(run) else "empty")
        assert r.silver_rows <= r.bronze_rows
    report = spark.read.option("header", "true").csv(str(tmp_path / "w" / "report" / "collaboration_index"))
    assert report.count() > 0


def test_weekly_refresh_loads_many_runs_in_one_pass(spark, tmp_path):
    def page(run):
        # Made-up feed: one paper that every run finds, with an abstract of its own, and one new paper.
        entries = "".join(
            f"<entry><title>{title}</title><summary>seen by run {run}</summary><published>2024-01-01T00:00:00Z</published>"
            "<author><name>Ann</name></author></entry>"
            for title in ("Shared", f"Paper {run}")
        )
        feed = f'<feed xmlns="http://www.w3.org/2005/Atom">{entries}</feed>'
        return run, run, "cs.AI", 0, 0, datetime.datetime(2024, 1, 1), 200, feed

    jobs_run = []
    for runs in (1, 6):
        out = str(tmp_path / str(runs))
        warehouse = ParquetWarehouse(spark, f"{out}/warehouse")
        spark.sparkContext.setJobGroup(out, "weekly refresh")
        pages = spark.createDataFrame([page(run) for run in range(1, runs + 1)], schemas.FEED_PAGES)
        summary = weekly_refresh(pages, warehouse, out).collect()
        jobs_run.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(out)))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert {r.run_id: (r.silver_rows, r.new_papers) for r in summary} == {r: (2, 2 if r == 1 else 1) for r in range(1, runs + 1)}
        stored = {r.title: r.abstract for r in warehouse.read("stored_papers").collect()}
        assert stored["Shared"] == "seen by run 1" and len(stored) == runs + 1
    assert 0 < jobs_run[1] < 1.5 * jobs_run[0]


def test_health_and_summary_match_rules(spark, case):
    folder, rows = case
    adm = ref.admission(rows)
    status = {a[0]: a[4] for a in adm}
    bronze = ref.feed_to_bronze(rows)
    want_summary = {}
    for run in {p["run_id"] for p in rows}:
        pages = [a for a in adm if a[1] == run]
        n = sum(1 for b in bronze if b[0] == run)
        want_summary[run] = (run, n, n == 0, sum(a[4] == "used" for a in pages),
                             sum(a[4] in ("failed", "malformed") for a in pages))
    got = {r.run_id: tuple(r) for r in jobs.ingest_summary(spark, folder).collect()}
    assert got == want_summary
    health = {(r.run_id, r.category): r for r in jobs.feed_page_health(spark, folder).collect()}
    for key in {(a[1], a[2]) for a in adm}:
        pages = [a for a in adm if (a[1], a[2]) == key]
        h = health[key]
        assert h.pages == len(pages)
        assert h.used == sum(a[4] == "used" for a in pages)
        assert h.ignored == sum(a[4] in ("beyond_target", "after_empty") for a in pages)
        used_ids = {a[0] for a in pages if a[4] == "used"}
        entries = [e for p in ref.distinct_pages(rows) if p["fetch_id"] in used_ids for e in ref.entries_of(p["xml"])]
        bad = sum(1 for e in entries if ref.problem(*ref.fields(e)[:4]))
        assert (h.entries_used, h.entries_rejected) == (len(entries) - bad, bad)


# Made-up pages: Atom under several prefixes, foreign elements without one, and a namespace that changes inside.
ENTRY = "<{p}entry><{p}title>T</{p}title><{p}summary>S &amp; s</{p}summary><{p}published>P</{p}published></{p}entry>"
ATOM_NS = "http://www.w3.org/2005/Atom"
MIXED_PAGES = {
    f'<feed xmlns="{ATOM_NS}" xmlns:b="{ATOM_NS}">{ENTRY.format(p="b:")}</feed>': 1,
    f'<a:feed xmlns:a="{ATOM_NS}" xmlns="urn:other">{ENTRY.format(p="")}</a:feed>': 0,
    f'<a:feed xmlns:a="{ATOM_NS}">{ENTRY.format(p="")}{ENTRY.format(p="a:")}</a:feed>': 1,
    f'<feed xmlns="{ATOM_NS}">{ENTRY.format(p="")}{ENTRY.format(p="").replace("<entry", "<entry xmlns=\'urn:other\'")}</feed>': 1,
    f'<feed xmlns="urn:other" xmlns:a="{ATOM_NS}">{ENTRY.format(p="a:")}</feed>': None,
}
