"""Ready-made popularity jobs over a folder of shop tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame.  The ``*_SQL`` constants state the
same results in plain SQL over views named after the tables; the tests run
them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popcover.operators import baskets
from popcover.operators import popularity as pop
from popcover.operators import quality
from popcover.session import scratch_path
from popcover.sources.invoices import (
    audit_copies, classify_invoice_lines, first_copies, invoice_file_rejects, invoice_rejects,
    typed_invoice_rows, write_invoice_tables,
)
from popcover.sources.tables import read_table

# Parameters of the standard reports.
REPORT_H = 10
REPORT_COUNTRY = "Arvenia"
LISTING_COUNTRY = "Faroda"
COUNTRY_LINES_COUNTRY = "Costerra"
TOP_PER_COUNTRY = 3
TOP_PER_WEEK = 5
PARTNERS, MIN_SHARED_BUYERS = 5, 5


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


# -- filters and counts --------------------------------------------------------

INVOICE_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM invoice_lines"


def invoice_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the invoice log before any filter."""
    return _lines(spark, data_dir).agg(F.count(F.lit(1)).alias("rows"))


PURCHASE_LINES_SQL = "SELECT * FROM invoice_lines WHERE quantity > 0"


def purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines with a positive quantity, unchanged."""
    return pop.purchases(_lines(spark, data_dir))


COUNTRY_LINES_SQL = f"SELECT * FROM invoice_lines WHERE country = '{COUNTRY_LINES_COUNTRY}'"


def country_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines of one country, matched as exact text."""
    return pop.in_country(_lines(spark, data_dir), COUNTRY_LINES_COUNTRY)


_PURCHASE_ROWS = "FROM invoice_lines WHERE quantity > 0 AND customer_id IS NOT NULL"

BUYER_PAIRS_SQL = f"SELECT DISTINCT product_id, customer_id {_PURCHASE_ROWS}"


def buyer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (product, customer) pairs among purchases."""
    return pop.buyer_pairs(_lines(spark, data_dir))


BUYER_PAIR_COUNT_SQL = f"""
SELECT 'all' AS country, count(*) AS pairs
FROM (SELECT DISTINCT product_id, customer_id {_PURCHASE_ROWS})
UNION ALL
SELECT '{REPORT_COUNTRY}' AS country, count(*) AS pairs
FROM (SELECT DISTINCT product_id, customer_id {_PURCHASE_ROWS} AND country = '{REPORT_COUNTRY}')
"""


def buyer_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyer pairs for all countries and for the report country."""
    lines = _lines(spark, data_dir)
    every = pop.pair_count(lines).select(F.lit(pop.ALL_COUNTRIES).alias("country"), "pairs")
    one = pop.pair_count(lines, REPORT_COUNTRY).select(F.lit(REPORT_COUNTRY).alias("country"), "pairs")
    return every.unionByName(one)


# -- popularity ----------------------------------------------------------------

PRODUCT_POPULARITY_SQL = (
    f"SELECT product_id, count(DISTINCT customer_id) AS popularity {_PURCHASE_ROWS} GROUP BY product_id"
)


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per product, all countries."""
    return pop.product_popularity(_lines(spark, data_dir))


TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, product_id) AS INTEGER) AS rank,
       product_id, popularity
FROM ({PRODUCT_POPULARITY_SQL})
ORDER BY rank LIMIT {REPORT_H}
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the most distinct customers."""
    return pop.top_products(pop.product_popularity(_lines(spark, data_dir)), REPORT_H)


PRODUCT_LISTING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS position, product_id, popularity
FROM (SELECT product_id, count(DISTINCT customer_id) AS popularity {_PURCHASE_ROWS}
      AND country = '{LISTING_COUNTRY}' GROUP BY product_id)
"""


def product_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product of one country with its popularity, in code order."""
    return pop.product_listing(pop.product_popularity(_lines(spark, data_dir), LISTING_COUNTRY))


POPULARITY_BY_COUNTRY_SQL = (
    "SELECT country, product_id, count(DISTINCT customer_id) AS popularity "
    f"{_PURCHASE_ROWS} GROUP BY country, product_id"
)


def write_popularity_by_country(popularity: DataFrame, path: str) -> None:
    """Store per-country popularity as a table partitioned by country.

    The rows are written as the aggregate leaves them, hash-partitioned on
    ``(country, product_id)``, so a country holding most rows is still
    written by every task instead of one.  Folders are named by
    ``country_key``, the country after a colon: as a folder name, an empty
    country would be read back as null.
    """
    keyed = popularity.withColumn("country_key", F.concat(F.lit(":"), "country"))
    keyed.write.mode("overwrite").partitionBy("country_key").parquet(path)


def product_popularity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity of every product in every country value, stored partitioned
    by country and read back from that table."""
    path = scratch_path(spark, "popularity_by_country")
    result = pop.popularity_by_country(_lines(spark, data_dir))
    write_popularity_by_country(result, path)
    stored = (
        spark.read.schema("country string, product_id string, popularity bigint, country_key string")
        .option("basePath", path).parquet(path)
    )
    return stored.select("country", "product_id", "popularity")


TOP_PRODUCTS_PER_COUNTRY_SQL = f"""
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY popularity DESC, product_id) AS INTEGER) AS rank,
       product_id, popularity
FROM ({POPULARITY_BY_COUNTRY_SQL})
QUALIFY rank <= {TOP_PER_COUNTRY}
"""


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most popular products of every country value."""
    return pop.top_per_group(pop.popularity_by_country(_lines(spark, data_dir)), ["country"], TOP_PER_COUNTRY)


POPULARITY_CROSS_CHECK_SQL = f"""
WITH rows AS (SELECT country, product_id, customer_id {_PURCHASE_ROWS}),
per_country AS (
  SELECT country, sum(popularity) AS popularity_sum, count(*) AS products
  FROM (SELECT country, product_id, count(DISTINCT customer_id) AS popularity FROM rows GROUP BY 1, 2)
  GROUP BY country),
country_pairs AS (
  SELECT country, count(*) AS pairs FROM (SELECT DISTINCT country, product_id, customer_id FROM rows) GROUP BY country),
all_pop AS (
  SELECT sum(popularity) AS popularity_sum, count(*) AS products
  FROM (SELECT product_id, count(DISTINCT customer_id) AS popularity FROM rows GROUP BY 1)),
all_pairs AS (SELECT count(*) AS pairs FROM (SELECT DISTINCT product_id, customer_id FROM rows))
SELECT c.country, c.pairs, CAST(p.popularity_sum AS BIGINT) AS popularity_sum, p.products
FROM country_pairs c JOIN per_country p USING (country)
UNION ALL
SELECT 'all', all_pairs.pairs, CAST(all_pop.popularity_sum AS BIGINT), all_pop.products FROM all_pairs, all_pop
"""


def popularity_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and overall: distinct pairs, summed popularity, products."""
    return pop.cross_check(_lines(spark, data_dir))


# -- quality -------------------------------------------------------------------

DEDUPE_INVOICE_LINES_SQL = """
SELECT transaction_id, product_id, description, quantity, invoice_date, unit_price, customer_id,
       country, loaded_at, count(*) AS copies
FROM invoice_lines GROUP BY ALL
"""


def dedupe_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly repeated rows collapsed into one with a copy count."""
    return quality.dedupe_rows(_lines(spark, data_dir))


CONFLICTING_PRODUCT_DESCRIPTIONS_SQL = """
SELECT product_id, count(DISTINCT trim(description)) AS descriptions
FROM invoice_lines WHERE description IS NOT NULL GROUP BY product_id
HAVING count(DISTINCT trim(description)) >= 2
"""


def conflicting_product_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that carry more than one description."""
    return quality.conflicting_descriptions(_lines(spark, data_dir))


MULTI_COUNTRY_CUSTOMERS_SQL = """
SELECT customer_id, count(DISTINCT lower(trim(country))) AS countries
FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(DISTINCT lower(trim(country))) >= 2
"""


def multi_country_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose invoices name more than one country."""
    return quality.multi_country_customers(_lines(spark, data_dir))


# -- time ----------------------------------------------------------------------

WEEKLY_PRODUCT_POPULARITY_SQL = f"""
SELECT CAST(date_trunc('week', invoice_date) AS DATE) AS week_start, product_id,
       count(DISTINCT customer_id) AS popularity
{_PURCHASE_ROWS} GROUP BY 1, 2
"""


def weekly_product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per product and calendar week of invoice."""
    return pop.weekly_popularity(_lines(spark, data_dir))


TOP_PRODUCTS_PER_WEEK_SQL = f"""
SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY popularity DESC, product_id) AS INTEGER) AS rank,
       product_id, popularity
FROM ({WEEKLY_PRODUCT_POPULARITY_SQL})
QUALIFY rank <= {TOP_PER_WEEK}
"""


def top_products_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most popular products of every calendar week."""
    return pop.top_per_group(pop.weekly_popularity(_lines(spark, data_dir)), ["week_start"], TOP_PER_WEEK)


NEW_BUYER_PAIRS_BY_DAY_SQL = f"""
SELECT day, count(*) AS new_pairs FROM (
  SELECT CAST(min(invoice_date) AS DATE) AS day {_PURCHASE_ROWS} GROUP BY product_id, customer_id)
GROUP BY day
"""


def new_buyer_pairs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer pairs bought for the first time, per day."""
    return pop.new_pairs_by_day(_lines(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH pairs AS ({BUYER_PAIRS_SQL}),
buyers AS (SELECT product_id, count(*) AS n FROM pairs GROUP BY product_id),
shared AS (SELECT a.product_id, b.product_id AS partner_id, count(*) AS shared
           FROM pairs a JOIN pairs b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
           GROUP BY ALL HAVING count(*) >= {MIN_SHARED_BUYERS}),
scored AS (SELECT s.*, s.shared / (p.n + q.n - s.shared) AS similarity
           FROM shared s JOIN buyers p ON s.product_id = p.product_id JOIN buyers q ON s.partner_id = q.product_id)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, partner_id) AS rank,
       partner_id, shared, similarity
FROM scored QUALIFY rank <= {PARTNERS}
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products whose buyers overlap most with those of each product."""
    return baskets.bought_together(pop.buyer_pairs(_lines(spark, data_dir)), PARTNERS, MIN_SHARED_BUYERS)


# -- sketches ------------------------------------------------------------------

def approx_product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct customers per product."""
    return pop.approx_popularity(_lines(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten products by sketch-estimated distinct customers."""
    return pop.approx_top_products(_lines(spark, data_dir), REPORT_H)


def approx_buyer_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct buyer pairs."""
    return pop.approx_pair_count(_lines(spark, data_dir))


# -- landed invoice files ------------------------------------------------------

_INVOICE_SPLIT = r"""
WITH earliest AS (SELECT file_name, min(received_at) AS received_at FROM invoice_files GROUP BY file_name),
lines AS (SELECT f.file_name, f.line_no, f.line FROM invoice_files f JOIN earliest e
          ON f.file_name = e.file_name AND f.received_at = e.received_at),
split AS (SELECT file_name, line_no, line,
                 string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',') AS f
          FROM lines),
classified AS (
  SELECT *, CASE
      WHEN len(f) <> 8 THEN 'field_count'
      WHEN NOT (regexp_full_match(trim(f[4]), '[+-]?[0-9]+') AND try_cast(trim(f[4]) AS BIGINT) IS NOT NULL)
        THEN 'quantity'
      WHEN NOT regexp_full_match(trim(f[7]), '[0-9]*') THEN 'customer'
    END AS reason
  FROM split)
"""

PARSE_INVOICE_FILES_SQL = _INVOICE_SPLIT + r"""
SELECT file_name, line_no, f[1] AS transaction_id, f[2] AS product_id, f[3] AS description,
       CAST(trim(f[4]) AS BIGINT) AS quantity,
       CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_cast(f[5] AS TIMESTAMP) END AS invoice_date,
       CASE WHEN regexp_full_match(trim(f[6]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN try_cast(trim(f[6]) AS DOUBLE) END AS unit_price,
       CASE WHEN trim(f[7]) <> '' THEN try_cast(trim(f[7]) AS BIGINT) END AS customer_id,
       f[8] AS country
FROM classified WHERE reason IS NULL
"""

INVOICE_LINE_REJECTS_SQL = _INVOICE_SPLIT + """
SELECT file_name, line_no, line, reason FROM classified WHERE reason IS NOT NULL
"""


def parse_invoice_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoice rows from the landed files, each file read once, read back
    from the stored table; the other lines go to a reject table beside it."""
    folder = scratch_path(spark, "parse_invoice_files")
    write_invoice_tables(read_table(spark, data_dir, "invoice_files"), f"{folder}/typed", f"{folder}/rejects")
    return spark.read.parquet(f"{folder}/typed")


def invoice_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed invoice lines that cannot be parsed, with the reason."""
    return invoice_file_rejects(read_table(spark, data_dir, "invoice_files"))


INVOICE_FILE_AUDIT_SQL = _INVOICE_SPLIT + """,
copies AS (SELECT file_name, count(DISTINCT received_at) AS copies FROM invoice_files GROUP BY file_name),
held AS (SELECT file_name, count(DISTINCT received_at) AS held FROM invoice_files GROUP BY file_name, line_no, line),
least AS (SELECT file_name, min(held) AS held FROM held GROUP BY file_name)
SELECT file_name, copies, count(*) AS lines, count(*) FILTER (reason IS NULL) AS valid_lines,
       count(*) FILTER (reason IS NOT NULL) AS invalid_lines, least.held < copies AS changed
FROM classified JOIN copies USING (file_name) JOIN least USING (file_name) GROUP BY ALL
"""


def invoice_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each invoice file arrived, its usable lines, and whether a later copy differs."""
    return audit_copies(read_table(spark, data_dir, "invoice_files"))


POPULARITY_REPORT_SQL = PARSE_INVOICE_FILES_SQL.replace(
    "FROM classified WHERE reason IS NULL",
    "FROM classified WHERE reason IS NULL), kept AS (SELECT DISTINCT product_id, customer_id FROM typed"
    f" WHERE quantity > 0 AND customer_id IS NOT NULL AND country = '{REPORT_COUNTRY}')"
    " SELECT CAST(row_number() OVER (ORDER BY popularity DESC, product_id) AS INTEGER) AS rank,"
    " product_id, popularity, (SELECT count(*) FROM lines) AS rows_read,"
    " (SELECT count(*) FROM kept) AS pair_count"
    " FROM (SELECT product_id, count(*) AS popularity FROM kept GROUP BY product_id)"
    f" ORDER BY rank LIMIT {REPORT_H}",
).replace("SELECT file_name, line_no, f[1] AS", ", typed AS (SELECT file_name, line_no, f[1] AS", 1)


def popularity_report_from_files(files: DataFrame, out_dir: str, h: int = REPORT_H,
                                 country: str = REPORT_COUNTRY) -> DataFrame:
    """The whole popularity job over landed invoice files.

    Lines are read (each file once), counted, classified, and the rejects
    stored under ``out_dir/rejects``.  Purchases of ``country`` with a known
    customer give each product's distinct-customer popularity; the ``h``
    most popular are ranked and stored under ``out_dir/ranked`` with the
    line count and the distinct pair count repeated on every row.
    """
    pop.check_h(h)
    spark = files.sparkSession
    staged = classify_invoice_lines(first_copies(files)).persist()
    try:
        invoice_rejects(staged).write.mode("overwrite").parquet(f"{out_dir}/rejects")
        typed = typed_invoice_rows(staged)
        kept = pop.purchase_rows(typed, country)
        pairs = kept.select("product_id", "customer_id").distinct().persist()
        try:
            pair_total = pairs.count()
            rows_read = staged.count()
            ranked = pop.top_products(pop.popularity_from_pairs(pairs), h)
            ranked = ranked.select(
                "rank", "product_id", F.col("popularity").cast("bigint").alias("popularity"),
                F.lit(rows_read).cast("bigint").alias("rows_read"),
                F.lit(pair_total).cast("bigint").alias("pair_count"),
            )
            ranked.write.mode("overwrite").parquet(f"{out_dir}/ranked")
        finally:
            pairs.unpersist()
    finally:
        staged.unpersist()
    return spark.read.parquet(f"{out_dir}/ranked")


def popularity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten products of the report country, read from the landed files."""
    files = read_table(spark, data_dir, "invoice_files")
    return popularity_report_from_files(files, scratch_path(spark, "popularity_report"))
