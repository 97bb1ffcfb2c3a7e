import re
from collections import Counter
from hashlib import sha256

import pytest

from paperlake import jobs
from paperlake.operators.silver import SILVER_ALL_ROWS_SQL
from tests import feed_rules
from tests.conftest import duck_for


def title_id(title):
    return sha256(re.sub(r"[\n\r\t]+", " ", title).strip(" ").encode()).hexdigest()


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_counts_are_those_of_each_layer(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    duck = duck_for(data_dir)
    pages = [r.asDict() for r in spark.read.parquet(f"{data_dir}/feed_pages.parquet").collect()]
    used = {a[0] for a in feed_rules.admission(pages) if a[4] == "used"}
    feed = Counter()
    for page in feed_rules.distinct_pages(pages):
        for entry in feed_rules.entries_of(page["xml"]) if page["fetch_id"] in used else []:
            fields = feed_rules.fields(entry)[:4]
            if feed_rules.problem(*fields) is None:
                feed[title_id(feed_rules.unwrap(fields[0]))] += 1
    layers = [
        feed,
        Counter(title_id(t) for _, t in duck.sql("SELECT DISTINCT ingest_seq, Title FROM raw_papers WHERE Title IS NOT NULL").fetchall()),
        Counter(title_id(t) for (t,) in duck.sql(f"SELECT Title FROM ({SILVER_ALL_ROWS_SQL})").fetchall()),
        Counter(i for (i,) in duck.sql("SELECT paper_id FROM stored_papers").fetchall()),
    ]
    names = ("feed", "bronze", "silver", "warehouse")
    want = set()
    for paper in set().union(*layers):
        counts = [layer[paper] for layer in layers]
        want.add((paper, *counts, max((i, n) for i, n in enumerate(names) if counts[i])[1]))
    assert {tuple(r) for r in jobs.layer_reconciliation(spark, data_dir).collect()} == want
