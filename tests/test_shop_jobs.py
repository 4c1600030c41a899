"""Popularity jobs against their SQL statements, on the standard and the odd tables."""

import pytest

from popcover.plans import shop
from tests.compare import assert_same_rows

CASES = [
    (shop.invoice_row_count, shop.INVOICE_ROW_COUNT_SQL),
    (shop.purchase_lines, shop.PURCHASE_LINES_SQL),
    (shop.country_lines, shop.COUNTRY_LINES_SQL),
    (shop.buyer_pairs, shop.BUYER_PAIRS_SQL),
    (shop.buyer_pair_count, shop.BUYER_PAIR_COUNT_SQL),
    (shop.product_popularity, shop.PRODUCT_POPULARITY_SQL),
    (shop.top_products, shop.TOP_PRODUCTS_SQL),
    (shop.product_listing, shop.PRODUCT_LISTING_SQL),
    (shop.product_popularity_by_country, shop.POPULARITY_BY_COUNTRY_SQL),
    (shop.top_products_per_country, shop.TOP_PRODUCTS_PER_COUNTRY_SQL),
    (shop.popularity_cross_check, shop.POPULARITY_CROSS_CHECK_SQL),
    (shop.dedupe_invoice_lines, shop.DEDUPE_INVOICE_LINES_SQL),
    (shop.conflicting_product_descriptions, shop.CONFLICTING_PRODUCT_DESCRIPTIONS_SQL),
    (shop.multi_country_customers, shop.MULTI_COUNTRY_CUSTOMERS_SQL),
    (shop.weekly_product_popularity, shop.WEEKLY_PRODUCT_POPULARITY_SQL),
    (shop.top_products_per_week, shop.TOP_PRODUCTS_PER_WEEK_SQL),
    (shop.new_buyer_pairs_by_day, shop.NEW_BUYER_PAIRS_BY_DAY_SQL),
    (shop.parse_invoice_files_job, shop.PARSE_INVOICE_FILES_SQL),
    (shop.invoice_line_rejects, shop.INVOICE_LINE_REJECTS_SQL),
    (shop.invoice_file_audit, shop.INVOICE_FILE_AUDIT_SQL),
    (shop.products_bought_together, shop.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (shop.popularity_report, shop.POPULARITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_an_empty_country_stays_empty_in_the_stored_table(spark, tmp_path):
    rows = spark.createDataFrame([("", "P1", 2), ("a/b=c ", "P1", 1)], "country string, product_id string, popularity long")
    shop.write_popularity_by_country(rows, f"{tmp_path}/by_country")
    stored = spark.read.parquet(f"{tmp_path}/by_country").select("country", "popularity").collect()
    assert sorted(map(tuple, stored)) == [("", 2), ("a/b=c ", 1)]
