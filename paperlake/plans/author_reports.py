"""Author analytics over the stored warehouse: profiles, newcomers, affinity and rankings.

A paper's year is the year of its smallest stored ``publish_date_id``. Bridge rows are
deduplicated first; bridge papers without a stored fact row are left out where a year
or category is needed.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from paperlake.functions import columns as C
from paperlake.operators.graph import (
    bipartite_components,
    bridge_rows,
    class_graph,
    distinct_coauthors,
)
from paperlake.operators.pairing import pairs_across, pairs_within
from paperlake.sources.tables import written

#: Most active authors of a paper that are tried first as links between an author's papers.
LEADING_AUTHORS = 3


def paper_years(facts: DataFrame) -> DataFrame:
    """Each stored paper's year: the year of its smallest date key."""
    return facts.groupBy("paper_id").agg(C.key_year(F.min("publish_date_id")).alias("year"))


def author_profile(authors: DataFrame, bridge: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per stored author: papers, first and last year, categories and distinct co-authors."""
    rows = bridge_rows(bridge)
    dated = rows.join(paper_years(facts), "paper_id")
    activity = dated.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("papers"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    categories = (
        dated.select("author_id", "paper_id")
        .join(facts.filter(F.col("category_id").isNotNull()).select("paper_id", "category_id").distinct(), "paper_id")
        .select("author_id", "category_id")
        .distinct()
        .groupBy("author_id")
        .agg(F.count(F.lit(1)).alias("categories"))
    )
    coauthors = distinct_coauthors(dated.select(*rows.columns)).select("author_id", F.col("degree").alias("coauthors"))
    return (
        authors.select("author_id", "author_name")
        .join(activity, "author_id", "left")
        .join(categories, "author_id", "left")
        .join(coauthors, "author_id", "left")
        .select(
            "author_id",
            "author_name",
            F.coalesce("papers", F.lit(0)).alias("papers"),
            "first_year",
            "last_year",
            F.coalesce("categories", F.lit(0)).alias("categories"),
            F.coalesce("coauthors", F.lit(0)).alias("coauthors"),
        )
    )


AUTHOR_PROFILE_SQL = """
WITH b AS (SELECT DISTINCT paper_id, author_id FROM stored_paper_authors),
py AS (SELECT paper_id, CAST(min(publish_date_id) // 10000 AS INTEGER) AS year FROM stored_papers GROUP BY paper_id),
act AS (SELECT author_id, count(*) AS papers, min(year) AS first_year, max(year) AS last_year
        FROM b JOIN py USING (paper_id) GROUP BY author_id),
cat AS (SELECT author_id, count(DISTINCT category_id) AS categories
        FROM b JOIN py USING (paper_id) JOIN stored_papers f USING (paper_id) GROUP BY author_id),
co AS (SELECT x.author_id, count(DISTINCT y.author_id) AS coauthors
       FROM b x JOIN py ON x.paper_id = py.paper_id
       JOIN b y ON x.paper_id = y.paper_id AND x.author_id <> y.author_id GROUP BY x.author_id)
SELECT a.author_id, a.author_name, coalesce(papers, 0) AS papers, first_year, last_year,
  coalesce(categories, 0) AS categories, coalesce(coauthors, 0) AS coauthors
FROM stored_authors a LEFT JOIN act USING (author_id) LEFT JOIN cat USING (author_id) LEFT JOIN co USING (author_id)
"""


def author_collaboration_timeline(bridge: DataFrame, facts: DataFrame) -> DataFrame:
    """Per author and year with a dated paper: how the author's collaboration circle grows.

    Columns: papers that year, distinct co-authors that year, how many of them are new
    (the first shared paper is that year) and how many repeat, and ``circle_size``, the
    distinct co-authors up to and including that year. Papers without a stored date
    are left out.

    Computed over twin classes (authors with identical dated paper sets): a member of
    class A first worked with each member of class B in the earliest year of the papers
    the two classes share, and with its own twins in the earliest year of its papers.
    So only (class, class, year) rows are formed, never author pairs.
    """
    years = paper_years(facts)
    rows = bridge_rows(bridge).join(years, "paper_id", "left_semi")
    members, stats, _, class_papers = class_graph(rows)
    dated = class_papers.join(years, "paper_id")
    per_class_year = dated.groupBy("class_id", "year").agg(F.count(F.lit(1)).alias("papers"))
    first_year = per_class_year.groupBy("class_id").agg(F.min("year").alias("first_year"))
    linked = pairs_within(dated, ["paper_id", "year"], "class_id").select("first", "second", "year").distinct()
    shared_years = linked.toDF("class_id", "other", "year").unionByName(linked.toDF("other", "class_id", "year"))
    first_shared = shared_years.groupBy("class_id", "other").agg(F.min("year").alias("first_shared"))
    other_size = stats.select(F.col("class_id").alias("other"), F.col("m").alias("m_other"))
    across = (
        shared_years.join(first_shared, ["class_id", "other"])
        .join(other_size, "other")
        .groupBy("class_id", "year")
        .agg(
            F.sum("m_other").alias("across"),
            F.sum(F.when(F.col("year") == F.col("first_shared"), F.col("m_other")).otherwise(0)).alias("across_new"),
        )
    )
    twins = F.col("m") - 1
    coauthors = twins + F.coalesce("across", F.lit(0))
    new = F.when(F.col("year") == F.col("first_year"), twins).otherwise(0) + F.coalesce("across_new", F.lit(0))
    timeline = (
        per_class_year.join(first_year, "class_id")
        .join(stats.select("class_id", "m"), "class_id")
        .join(across, ["class_id", "year"], "left")
        .select("class_id", "year", "papers", coauthors.alias("coauthors"), new.alias("new_coauthors"))
        .withColumn(
            "circle_size",
            F.sum("new_coauthors").over(Window.partitionBy("class_id").orderBy("year")),
        )
    )
    return members.join(timeline, "class_id").select(
        "author_id",
        "year",
        "papers",
        F.col("coauthors").cast("bigint").alias("coauthors"),
        F.col("new_coauthors").cast("bigint").alias("new_coauthors"),
        (F.col("coauthors") - F.col("new_coauthors")).cast("bigint").alias("repeat_coauthors"),
        F.col("circle_size").cast("bigint").alias("circle_size"),
    )


AUTHOR_COLLABORATION_TIMELINE_SQL = """
WITH b AS (SELECT DISTINCT paper_id, author_id FROM stored_paper_authors),
py AS (SELECT paper_id, CAST(min(publish_date_id) // 10000 AS INTEGER) AS year FROM stored_papers GROUP BY paper_id),
d AS (SELECT b.paper_id, b.author_id, py.year FROM b JOIN py USING (paper_id)),
ap AS (SELECT author_id, year, count(*) AS papers FROM d GROUP BY ALL),
pairs AS (SELECT DISTINCT x.author_id AS a, y.author_id AS c, x.year
          FROM d x JOIN d y ON x.paper_id = y.paper_id AND x.author_id <> y.author_id),
firsts AS (SELECT a, c, year, min(year) OVER (PARTITION BY a, c) AS first_year FROM pairs),
per AS (SELECT a AS author_id, year, count(*) AS coauthors,
          count(*) FILTER (WHERE year = first_year) AS new_coauthors FROM firsts GROUP BY ALL)
SELECT author_id, year, papers, coalesce(coauthors, 0) AS coauthors, coalesce(new_coauthors, 0) AS new_coauthors,
  coalesce(coauthors, 0) - coalesce(new_coauthors, 0) AS repeat_coauthors,
  CAST(sum(coalesce(new_coauthors, 0)) OVER (PARTITION BY author_id ORDER BY year) AS BIGINT) AS circle_size
FROM ap LEFT JOIN per USING (author_id, year)
"""


def new_authors_per_year(bridge: DataFrame, facts: DataFrame) -> DataFrame:
    """Authors publishing for the first time each year, and their share of that year's active authors."""
    active = bridge_rows(bridge).join(paper_years(facts), "paper_id").select("author_id", "year").distinct()
    first = active.groupBy("author_id").agg(F.min("year").alias("first_year"))
    return (
        active.join(first, "author_id")
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("active_authors"),
            F.count_if(F.col("year") == F.col("first_year")).alias("new_authors"),
        )
        .withColumn("new_share_pct", F.col("new_authors") / F.col("active_authors") * 100)
    )


NEW_AUTHORS_PER_YEAR_SQL = """
WITH b AS (SELECT DISTINCT paper_id, author_id FROM stored_paper_authors),
py AS (SELECT paper_id, CAST(min(publish_date_id) // 10000 AS INTEGER) AS year FROM stored_papers GROUP BY paper_id),
a AS (SELECT DISTINCT author_id, year FROM b JOIN py USING (paper_id)),
f AS (SELECT author_id, min(year) AS first_year FROM a GROUP BY author_id)
SELECT year, count(*) AS active_authors, count(*) FILTER (WHERE year = first_year) AS new_authors,
  count(*) FILTER (WHERE year = first_year) / count(*) * 100 AS new_share_pct
FROM a JOIN f USING (author_id) GROUP BY year
"""


def author_category_affinity(bridge: DataFrame, facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Each author's most frequent category (ties to the smallest id) and how concentrated they are."""
    paper_cats = (
        facts.filter(F.col("category_id").isNotNull())
        .select("paper_id", "category_id")
        .distinct()
        .join(categories.select("category_id"), "category_id", "left_semi")
    )
    pairs = bridge_rows(bridge).join(paper_cats, "paper_id")
    per_cat = pairs.groupBy("author_id", "category_id").agg(F.count(F.lit(1)).alias("n"))
    top = per_cat.groupBy("author_id").agg(
        F.max(F.struct(F.col("n"), (-F.col("category_id")).alias("neg_id"))).alias("top")
    )
    categorised = pairs.select("author_id", "paper_id").distinct().groupBy("author_id").agg(
        F.count(F.lit(1)).alias("categorised_papers")
    )
    return top.join(categorised, "author_id").select(
        "author_id",
        (-F.col("top.neg_id")).alias("top_category_id"),
        F.col("top.n").alias("top_papers"),
        "categorised_papers",
        (F.col("top.n") / F.col("categorised_papers")).alias("concentration"),
    )


AUTHOR_CATEGORY_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT paper_id, author_id FROM stored_paper_authors),
pc AS (SELECT DISTINCT paper_id, f.category_id FROM stored_papers f JOIN stored_categories c USING (category_id)),
x AS (SELECT author_id, category_id, paper_id FROM b JOIN pc USING (paper_id)),
n AS (SELECT author_id, category_id, count(*) AS n FROM x GROUP BY ALL),
t AS (SELECT author_id, category_id AS top_category_id, n AS top_papers FROM n
      QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY n DESC, category_id) = 1),
c AS (SELECT author_id, count(DISTINCT paper_id) AS categorised_papers FROM x GROUP BY author_id)
SELECT author_id, top_category_id, top_papers, categorised_papers, top_papers / categorised_papers AS concentration
FROM t JOIN c USING (author_id)
"""


def top_active_authors(bridge: DataFrame, authors: DataFrame, k: int = 20) -> DataFrame:
    """The k stored authors with most distinct papers; ties by name (byte order), then id."""
    counts = (
        bridge_rows(bridge)
        .join(authors.select("author_id"), "author_id", "left_semi")
        .groupBy("author_id")
        .agg(F.count(F.lit(1)).alias("papers"))
        .join(authors.select("author_id", "author_name"), "author_id")
    )
    order = [F.col("papers").desc(), F.col("author_name").asc(), F.col("author_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "author_id", "author_name", "papers"
    )


TOP_ACTIVE_AUTHORS_SQL = """
WITH b AS (SELECT DISTINCT paper_id, author_id FROM stored_paper_authors
           WHERE author_id IN (SELECT author_id FROM stored_authors)),
c AS (SELECT author_id, a.author_name, count(*) AS papers FROM b JOIN stored_authors a USING (author_id) GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY papers DESC, author_name, author_id) AS INTEGER) AS rank,
  author_id, author_name, papers
FROM c ORDER BY rank LIMIT 20
"""


def top_coauthor_pairs(bridge: DataFrame, authors: DataFrame, k: int = 50) -> DataFrame:
    """The k author pairs with most shared papers, with stored names (NULL when not stored).

    Ranked over twin classes (authors with the same papers, see ``class_graph``). All pairs
    between two classes share equally many papers, so a pair among the first k belongs to
    one of the k class pairs that come first by their smallest author pair, and is formed
    by the k + 1 smallest members of its classes. Only those are turned back into authors.
    """
    order = [F.col("shared_papers").desc(), F.col("author_a").asc(), F.col("author_b").asc()]
    members, _, class_edges, class_papers = class_graph(bridge_rows(bridge))
    place = F.row_number().over(Window.partitionBy("class_id").orderBy("author_id"))
    smallest = members.withColumn("place", place).filter(F.col("place") <= k + 1)
    across = class_edges.select("lo", "hi", F.col("shared").alias("shared_papers"), "lo", "hi")
    within = (
        class_papers.groupBy("class_id")
        .agg(F.count(F.lit(1)).alias("shared_papers"))
        .join(smallest.filter("place = 2"), "class_id")
        .select("class_id", "class_id", "shared_papers", "class_id", "author_id")
    )
    columns = ["class_a", "class_b", "shared_papers", "author_a", "author_b"]
    classes = across.toDF(*columns).unionByName(within.toDF(*columns)).orderBy(*order).limit(k)
    top = (
        classes.select("class_a", "class_b", "shared_papers")
        .join(smallest.select(F.col("class_id").alias("class_a"), F.col("author_id").alias("a")), "class_a")
        .join(smallest.select(F.col("class_id").alias("class_b"), F.col("author_id").alias("b")), "class_b")
        .filter((F.col("class_a") != F.col("class_b")) | (F.col("a") < F.col("b")))
        .select(F.least("a", "b").alias("author_a"), F.greatest("a", "b").alias("author_b"), "shared_papers")
        .orderBy(*order)
        .limit(k)
    )
    names_a = authors.select(F.col("author_id").alias("author_a"), F.col("author_name").alias("name_a"))
    names_b = authors.select(F.col("author_id").alias("author_b"), F.col("author_name").alias("name_b"))
    return (
        top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        .join(names_a, "author_a", "left")
        .join(names_b, "author_b", "left")
        .select("rank", "author_a", "author_b", "name_a", "name_b", "shared_papers")
    )


TOP_COAUTHOR_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT paper_id, author_id FROM stored_paper_authors),
e AS (SELECT x.author_id AS author_a, y.author_id AS author_b, count(*) AS shared_papers
      FROM b x JOIN b y ON x.paper_id = y.paper_id AND x.author_id < y.author_id GROUP BY ALL),
t AS (SELECT CAST(row_number() OVER (ORDER BY shared_papers DESC, author_a, author_b) AS INTEGER) AS rank, *
      FROM e ORDER BY rank LIMIT 50)
SELECT rank, author_a, author_b, na.author_name AS name_a, nb.author_name AS name_b, shared_papers
FROM t LEFT JOIN stored_authors na ON na.author_id = author_a LEFT JOIN stored_authors nb ON nb.author_id = author_b
"""


def fold_name(name: str | None) -> str | None:
    """Compatibility-decompose, drop combining marks, lower-case and collapse white space."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFKD", name)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.lower().split())


@pandas_udf(T.StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """Vectorised ``fold_name`` over an Arrow batch of names."""
    return names.map(fold_name)


def author_name_variants(authors: DataFrame) -> DataFrame:
    """Stored names that fold to the same text (case, accents, spacing, repeats) under several ids."""
    return (
        authors.select("author_id", "author_name", folded_name(F.col("author_name")).alias("folded_name"))
        .groupBy("folded_name")
        .agg(
            F.array_sort(F.collect_set("author_id")).alias("author_ids"),
            F.array_sort(F.collect_set("author_name")).alias("names"),
        )
        .filter(F.array_size("author_ids") >= 2)
    )


def _linked(keys: DataFrame, key: list[str], member: str) -> DataFrame:
    """Components of the members that share a key with another: (member, component).

    Members without such a key are left out. Each key hangs its members on its smallest one,
    so keys that link the same members cost no more than one.
    """
    smallest = F.min(member).over(Window.partitionBy(*key))
    links = keys.select(smallest.alias("group"), F.col(member).alias("member")).filter(F.col("group") < F.col("member")).distinct()
    ends = F.array(F.struct("group", "member"), F.struct("group", F.col("group").alias("member")))
    return bipartite_components(links.select(F.inline(ends)))


def _same_persons(named: DataFrame, rows: DataFrame, recurring: DataFrame) -> DataFrame:
    """Author ids of one folded name linked by common co-authors: (author_id, person_id).

    Two such ids share a co-author on one paper, which then has three authors or more, or
    on two papers, which only a recurring author can have.
    """
    shared_name = named.groupBy("folded_name").agg(F.min("author_id").alias("name_id"), F.count(F.lit(1)).alias("ids"))
    candidates = (
        named.join(shared_name.filter("ids >= 2"), "folded_name")
        .select("author_id", "name_id")
        .distinct()
        .join(rows, "author_id")
    )
    on_one_paper = candidates.filter("authors >= 3").select("name_id", "paper_id", F.lit(None).cast("bigint").alias("coauthor"), "author_id")
    on_two_papers = (
        pairs_across(candidates.select("paper_id", "author_id", "name_id"), recurring, "paper_id", "author_id")
        .select("name_id", F.lit(None).cast("string").alias("paper_id"), F.col("other").alias("coauthor"), "author_id")
        .distinct()
    )
    linked = _linked(on_one_paper.unionByName(on_two_papers), ["name_id", "paper_id", "coauthor"], "author_id")
    return linked.select(F.col("member").alias("author_id"), F.col("component").alias("person_id"))


def _paper_clusters(recurring: DataFrame, facts: DataFrame) -> DataFrame:
    """Per recurring author, the groups of its papers without a common co-author, and their main categories.

    An author is settled, with a single group, if one of the most active authors of its
    papers is on all of them; co-authors are compared for the others only.
    """
    most_active = Window.partitionBy("paper_id").orderBy(F.desc("papers"), "author_id")
    leaders = (
        recurring.withColumn("place", F.row_number().over(most_active))
        .filter(F.col("place") <= LEADING_AUTHORS)
        .select("paper_id", F.col("author_id").alias("leader"))
    )
    settled = (
        recurring.join(leaders, "paper_id")
        .filter(F.col("author_id") != F.col("leader"))
        .groupBy("author_id", "leader")
        .agg(F.count(F.lit(1)).alias("together"), F.first("papers").alias("papers"))
        .filter(F.col("together") == F.col("papers"))
        .select("author_id")
        .distinct()
    )
    compared = recurring.join(settled, "author_id", "left_anti")
    coauthored = pairs_across(compared.select("paper_id", "author_id", "row_id"), recurring, "paper_id", "author_id")
    linked = _linked(coauthored, ["author_id", "other"], "row_id").withColumnRenamed("member", "row_id")
    paper_cats = facts.filter(F.col("category_id").isNotNull()).select("paper_id", "category_id").distinct()
    clusters = (
        compared.join(linked, "row_id", "left")
        .join(paper_cats, "paper_id", "left")
        .groupBy("author_id", F.coalesce("component", "row_id").alias("cluster"))
        .agg(F.mode("category_id", True).alias("main_category"))
    )
    return clusters.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("paper_clusters"),
        F.count_distinct("main_category").alias("cluster_categories"),
    )


def author_disambiguation(authors: DataFrame, bridge: DataFrame, facts: DataFrame) -> DataFrame:
    """Resolve stored author ids to persons, and flag ids that look like several people.

    Merge: ids whose names fold to the same text (case, accents, spacing) are one person
    when they share a co-author, directly or through a chain of such ids. Split: an id
    whose papers fall into several groups with no co-author in common, and whose groups
    publish mainly in different categories (most papers; ties to the smaller id), probably
    covers several people. Papers without co-authors form no group.

    Only authors with several co-authored papers can link papers, so the many authors of a
    large collaboration who appear nowhere else are never paired with each other.
    """
    named = written(
        authors.select("author_id", "author_name", folded_name(F.col("author_name")).alias("folded_name")), "folded-names"
    )
    distinct_rows = bridge_rows(bridge).dropna()
    sizes = distinct_rows.groupBy("paper_id").agg(F.count(F.lit(1)).alias("authors"))
    rows = written(distinct_rows.join(sizes, "paper_id").filter("authors >= 2"), "coauthored-papers")
    activity = rows.groupBy("author_id").agg(F.count(F.lit(1)).alias("papers"))
    recurring = written(
        rows.join(activity.filter("papers >= 2"), "author_id").select(
            "paper_id", "author_id", "papers", F.monotonically_increasing_id().alias("row_id")
        ),
        "recurring-authors",
    )
    persons = _same_persons(named, rows, recurring)
    splits = activity.join(_paper_clusters(recurring, facts), "author_id", "left").select(
        "author_id", F.coalesce("paper_clusters", F.lit(1)).alias("paper_clusters"), "cluster_categories"
    )
    merged = persons.groupBy("person_id").agg(F.array_sort(F.collect_set("author_id")).alias("merged_ids"))
    return (
        named.join(persons, "author_id", "left")
        .withColumn("person_id", F.coalesce("person_id", "author_id"))
        .join(merged, "person_id", "left")
        .join(splits, "author_id", "left")
        .select(
            "author_id",
            "author_name",
            "folded_name",
            "person_id",
            F.coalesce("merged_ids", F.array("author_id")).alias("merged_ids"),
            F.coalesce("paper_clusters", F.lit(0)).alias("paper_clusters"),
            ((F.coalesce("paper_clusters", F.lit(0)) >= 2) & (F.coalesce("cluster_categories", F.lit(0)) >= 2)).alias(
                "split_suspect"
            ),
        )
    )


def field_migration(bridge: DataFrame, papers: DataFrame, categories: DataFrame) -> DataFrame:
    """How many authors came to each category in each year, and from which.

    An author's field in a year is the category with most of that year's papers (the
    smallest id among equals). They come from their field in the latest earlier year that
    has one, however long ago; newcomers from NULL. Those who stay are counted too.
    """
    filed = papers.select("paper_id", "category_id").distinct().join(categories, "category_id", "left_semi")
    per_year = (
        bridge_rows(bridge)
        .join(filed.join(paper_years(papers), "paper_id"), "paper_id")
        .groupBy("author_id", "year", "category_id")
        .agg(F.count(F.lit(1)).alias("papers"))
    )
    fields = per_year.groupBy("author_id", "year").agg(
        F.max_by("category_id", F.struct("papers", -F.col("category_id"))).alias("to_id")
    )
    before = F.lag("to_id").over(Window.partitionBy("author_id").orderBy("year"))
    moves = fields.withColumn("from_id", before).groupBy("year", "from_id", "to_id").agg(F.count(F.lit(1)).alias("authors"))
    left, joined = (categories.select(F.col("category_id").alias(f"{end}_id"), F.col("category_name").alias(f"{end}_category")) for end in ("from", "to"))
    return moves.join(left, "from_id", "left").join(joined, "to_id").select("year", "from_category", "to_category", "authors")


FIELD_MIGRATION_SQL = """
WITH b AS (SELECT DISTINCT paper_id, author_id FROM stored_paper_authors),
y AS (SELECT paper_id, min(publish_date_id) // 10000 AS year FROM stored_papers GROUP BY paper_id),
c AS (SELECT DISTINCT paper_id, category_id, category_name FROM stored_papers JOIN stored_categories USING (category_id)),
n AS (SELECT author_id, year, category_id, category_name, count(*) AS papers
      FROM b JOIN y USING (paper_id) JOIN c USING (paper_id) GROUP BY ALL),
f AS (SELECT author_id, year, category_name FROM n
      QUALIFY row_number() OVER (PARTITION BY author_id, year ORDER BY papers DESC, category_id) = 1),
m AS (SELECT year, category_name AS to_category,
        lag(category_name) OVER (PARTITION BY author_id ORDER BY year) AS from_category FROM f)
SELECT CAST(year AS INTEGER) AS year, from_category, to_category, count(*) AS authors FROM m GROUP BY ALL
"""
