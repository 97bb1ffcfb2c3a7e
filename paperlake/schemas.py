"""Explicit schemas of every table the library reads or writes.

Reading with a declared schema skips inference and pins types, so a file with a
missing or re-typed column fails loudly instead of silently changing results.
"""

from pyspark.sql import types as T

RAW_PAPERS = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("Title", T.StringType()),
        T.StructField("Abstract", T.StringType()),
        T.StructField("Published_Date", T.StringType()),
        T.StructField("Authors", T.StringType()),
        T.StructField("Category", T.StringType()),
        T.StructField("PDF_Link", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

# The seven columns of a bronze CSV file (landing metadata is not part of the file).
BRONZE_COLUMNS = [
    "ingest_seq",
    "Title",
    "Abstract",
    "Published_Date",
    "Authors",
    "Category",
    "PDF_Link",
]
BRONZE_CSV = T.StructType([RAW_PAPERS[c] for c in BRONZE_COLUMNS])

FEED_PAGES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("page_start", T.IntegerType()),
        T.StructField("request_seq", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("xml", T.StringType()),
    ]
)

STORED_CATEGORIES = T.StructType(
    [
        T.StructField("category_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
    ]
)

STORED_DATES = T.StructType(
    [
        T.StructField("date_id", T.IntegerType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
    ]
)

STORED_AUTHORS = T.StructType(
    [
        T.StructField("author_id", T.LongType()),
        T.StructField("author_name", T.StringType()),
    ]
)

STORED_PAPERS = T.StructType(
    [
        T.StructField("paper_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("abstract", T.StringType()),
        T.StructField("publish_date_id", T.IntegerType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("title_word_count", T.IntegerType()),
        T.StructField("abstract_word_count", T.IntegerType()),
        T.StructField("author_count", T.IntegerType()),
    ]
)
FACT_COLUMNS = [f.name for f in STORED_PAPERS.fields]

STORED_PAPER_AUTHORS = T.StructType(
    [
        T.StructField("paper_id", T.StringType()),
        T.StructField("author_id", T.LongType()),
    ]
)

TABLES = {
    "raw_papers": RAW_PAPERS,
    "feed_pages": FEED_PAGES,
    "stored_categories": STORED_CATEGORIES,
    "stored_dates": STORED_DATES,
    "stored_authors": STORED_AUTHORS,
    "stored_papers": STORED_PAPERS,
    "stored_paper_authors": STORED_PAPER_AUTHORS,
}

# Silver: the bronze columns plus nine derived ones, in this order.
SILVER_COLUMNS = BRONZE_COLUMNS + [
    "Title_Cleaned",
    "Abstract_Cleaned",
    "Publish_Date_Parsed",
    "Publish_Year",
    "Authors_Array",
    "Author_Count",
    "Main_Category",
    "Title_Word_Count",
    "Abstract_Word_Count",
]

SILVER = T.StructType(
    [RAW_PAPERS[c] for c in BRONZE_COLUMNS]
    + [
        T.StructField("Title_Cleaned", T.StringType()),
        T.StructField("Abstract_Cleaned", T.StringType()),
        T.StructField("Publish_Date_Parsed", T.DateType()),
        T.StructField("Publish_Year", T.IntegerType()),
        T.StructField("Authors_Array", T.ArrayType(T.StringType())),
        T.StructField("Author_Count", T.IntegerType()),
        T.StructField("Main_Category", T.StringType()),
        T.StructField("Title_Word_Count", T.IntegerType()),
        T.StructField("Abstract_Word_Count", T.IntegerType()),
    ]
)

# Atom feed as parsed by from_xml: entries with the fields bronze needs.
ATOM_FEED = T.StructType(
    [
        T.StructField(
            "entry",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("title", T.StringType()),
                        T.StructField("summary", T.StringType()),
                        T.StructField("published", T.StringType()),
                        T.StructField(
                            "author",
                            T.ArrayType(T.StructType([T.StructField("name", T.StringType())])),
                        ),
                        T.StructField(
                            "link",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("_title", T.StringType()),
                                        T.StructField("_href", T.StringType()),
                                    ]
                                )
                            ),
                        ),
                    ]
                )
            ),
        ),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)
