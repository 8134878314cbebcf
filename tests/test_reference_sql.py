"""Each query with a SQL statement of what it returns is compared with DuckDB running it."""

from __future__ import annotations

import os

import pytest

from storelens.plans import purchases, rentals, sales, shoppers, students
from storelens.sources import catalog
from tests.helpers import assert_same_rows, duck, rows_of, sql_rows

CASES = {
    "top_products": (sales.top_products, sales.TOP_PRODUCTS_SQL, True),
    "orders_within_range": (sales.orders_within_range, sales.ORDERS_WITHIN_RANGE_SQL, False),
    "top_customers": (sales.top_customers, sales.TOP_CUSTOMERS_SQL, True),
    "gender_distribution": (purchases.gender_distribution, purchases.GENDER_DISTRIBUTION_SQL, True),
    "age_distribution": (purchases.age_distribution, purchases.AGE_DISTRIBUTION_SQL, True),
    "age_distribution_range": (purchases.age_distribution_range, purchases.AGE_DISTRIBUTION_RANGE_SQL, True),
    "category_distribution": (purchases.category_distribution, purchases.CATEGORY_DISTRIBUTION_SQL, True),
    "category_spending": (purchases.category_spending, purchases.CATEGORY_SPENDING_SQL, False),
    "gender_category_counts": (purchases.gender_category_counts, purchases.GENDER_CATEGORY_COUNTS_SQL, False),
    "payment_distribution": (purchases.payment_distribution, purchases.PAYMENT_DISTRIBUTION_SQL, True),
    "mall_distribution": (purchases.mall_distribution, purchases.MALL_DISTRIBUTION_SQL, True),
    "gender_category_spending": (purchases.gender_category_spending, purchases.GENDER_CATEGORY_SPENDING_SQL, False),
    "age_gender_frequency": (purchases.age_gender_frequency, purchases.AGE_GENDER_FREQUENCY_SQL, True),
    "monthly_sales": (purchases.monthly_sales, purchases.MONTHLY_SALES_SQL, True),
    "year_month_sales": (purchases.year_month_sales, purchases.YEAR_MONTH_SALES_SQL, True),
    "month_labels": (purchases.month_labels, purchases.MONTH_LABELS_SQL, True),
    "sales_amount": (purchases.sales_amount, purchases.SALES_AMOUNT_SQL, False),
    "series_mean": (purchases.series_mean, purchases.SERIES_MEAN_SQL, False),
    "share_of_total": (purchases.share_of_total, purchases.SHARE_OF_TOTAL_SQL, False),
    "head_rows": (purchases.head_rows, purchases.HEAD_ROWS_SQL, True),
    "tail_rows": (purchases.tail_rows, purchases.TAIL_ROWS_SQL, True),
    "describe_numeric": (purchases.describe_numeric, purchases.DESCRIBE_NUMERIC_SQL, False),
    "correlation_matrix": (purchases.correlation_matrix, purchases.CORRELATION_MATRIX_SQL, False),
    "profile_columns": (purchases.profile_columns, purchases.PROFILE_COLUMNS_SQL, False),
    "customer_features": (rentals.customer_features, rentals.CUSTOMER_FEATURES_SQL, False),
    "rentals_per_customer": (rentals.rentals_per_customer, rentals.RENTALS_PER_CUSTOMER_SQL, True),
    "customers_by_film": (rentals.customers_by_film, rentals.CUSTOMERS_BY_FILM_SQL, False),
    "customers_by_category": (rentals.customers_by_category, rentals.CUSTOMERS_BY_CATEGORY_SQL, False),
    "search_customers": (rentals.search_customers, rentals.SEARCH_CUSTOMERS_SQL, False),
    "full_name": (rentals.full_names, rentals.FULL_NAME_SQL, False),
    "normalize_text": (rentals.normalize_text, rentals.NORMALIZE_TEXT_SQL, False),
    "customer_scores": (shoppers.customer_scores, shoppers.CUSTOMER_SCORES_SQL, False),
    "distinct_rows": (shoppers.distinct_rows, shoppers.DISTINCT_ROWS_SQL, False),
    "filter_range": (students.filter_range, students.FILTER_RANGE_SQL, False),
    "filter_equals": (students.filter_equals, students.FILTER_EQUALS_SQL, False),
    "filter_sort": (students.filter_sort, students.FILTER_SORT_SQL, False),
    "sort_rows": (students.sort_rows, students.SORT_ROWS_SQL, False),
    "page_rows": (students.page_rows, students.PAGE_ROWS_SQL, False),
    "paginate_all": (students.paginate_all, students.PAGINATE_ALL_SQL, False),
    "update_where": (students.update_where, students.UPDATE_WHERE_SQL, False),
    "insert_rows": (students.insert_rows, students.INSERT_ROWS_SQL, False),
    "row_count": (catalog.row_count, catalog.ROW_COUNT_SQL, False),
    "list_tables": (catalog.list_tables, catalog.LIST_TABLES_SQL, False),
    "sql_parameterized": (catalog.sql_parameterized, catalog.FILM_BY_TITLE_REFERENCE_SQL, False),
    "lines_of_orders_within_range": (sales.lines_of_orders_within_range,
                                     sales.LINES_OF_ORDERS_WITHIN_RANGE_SQL, False),
    "purchase_quarantine_summary": (purchases.purchase_quarantine_summary,
                                    purchases.PURCHASE_QUARANTINE_SUMMARY_SQL, True),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name):
    fn, sql, ordered = CASES[name]
    df = fn(spark, data_dir)
    cols, expected = sql_rows(duck(data_dir), sql)
    assert df.columns == cols, f"{df.columns} vs {cols}"
    assert_same_rows(rows_of(df), expected, ordered=ordered, rel=1e-9)


def test_report_suite_equals_single_reports(spark, data_dir):
    from storelens.operators import purchases as P
    from storelens.sources.tables import read_table
    raw = read_table(spark, data_dir, "purchase_history")
    suite = P.reports_from_aggregates(P.report_aggregates(raw))
    singles = {name: fn(raw) for name, fn in purchases.REPORTS.items()}
    assert set(suite) == set(singles)
    for name in suite:
        assert suite[name].columns == singles[name].columns, name
        assert rows_of(suite[name]) == rows_of(singles[name]) or \
            sorted(map(str, rows_of(suite[name]))) == sorted(map(str, rows_of(singles[name]))), name
