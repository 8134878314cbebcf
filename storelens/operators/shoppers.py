"""Shoppers and their spending scores."""

from __future__ import annotations

from pyspark.sql import DataFrame

SCORE_POINT = ["customer_id", "age", "annual_income", "spending_score"]


def customer_scores(shoppers: DataFrame, scores: DataFrame) -> DataFrame:
    """Every matching (shopper row, score row) pair on customer_id; duplicates kept."""
    return (shoppers.select("id", "customer_id", "name", "gender", "age")
            .join(scores.select("customer_id", "annual_income", "spending_score"), "customer_id")
            .select("id", "customer_id", "name", "gender", "age", "annual_income",
                    "spending_score"))


def score_points(shoppers: DataFrame, scores: DataFrame) -> DataFrame:
    """Distinct (customer_id, age, annual_income, spending_score) points."""
    return customer_scores(shoppers, scores).select(*SCORE_POINT).distinct()


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows; NULLs compare equal to each other."""
    return df.distinct()
