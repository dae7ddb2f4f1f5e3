"""Impute missing salaries from job attributes.

Pay scales are multiplicative, so log salary is modelled as a few linear terms plus one effect for each job
family, grade, site and department. Backfitting fits each component in turn to the residuals of the others. The
effects stay in DataFrames, so there is no limit on category cardinality.
"""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.operators.lookup import look_up
from rowmend.plans.learning.holdout import is_holdout
from rowmend.plans.workspace import Workspace
from rowmend.sources.staging import stage

MAX_SALARY = 2**31 - 1

CATEGORICAL_FEATURES = ("job_family", "grade", "site", "department")
"""Low-cardinality features come first, so that small groups do not absorb effects explained by larger ones."""

LINEAR_FEATURES = ("1", "workload", "has_workload", "hired", "has_hire_date", "level")

PRIOR_ROWS = 0.25
"""The ridge penalty, as a number of pseudo-observations in which a category or linear feature has no effect."""

RESIDUAL_TOLERANCES = (1.0, 0.2)
"""The log residual that halves a record's weight in each iteration, to limit bias from outliers like a 10x salary."""


def impute_salaries(records: DataFrame, staging: str | None = None) -> DataFrame:
    """Predict every record's salary, and use the prediction where the salary is null.

    The model is trained on records with a positive salary, except those marked ``held_out``,
    which are reserved for evaluation. Unseen categories have no effect.
    """
    staged = stage(_with_features(records), staging)
    weight_expr = "IF(label IS NULL, NULL, 1D)"
    for tolerance in RESIDUAL_TOLERANCES:
        df = _fit_ridge_regression(staged.read(), weight_expr)
        weight_expr = f"1 / (1 + pow((label - prediction) / {tolerance}D, 2))"
        for feature in CATEGORICAL_FEATURES:
            previous = staged
            staged = stage(_fit_category_effect(df, feature, weight_expr), staging)
            previous.discard()
            df = staged.read()
    clipped = F.least(
        F.greatest("prediction", F.lit(0.0)), F.lit(math.log(MAX_SALARY - 1))
    )
    predicted = F.rint(F.exp(clipped)).cast("int")
    return df.select(
        "record_id",
        F.coalesce("salary", predicted).alias("salary"),
        F.isnull("salary").alias("imputed"),
        predicted.alias("predicted_salary"),
        "held_out",
    )


def _with_features(records: DataFrame) -> DataFrame:
    """Build features, bounding numeric ones against outliers and wrapping categoricals in structs so nulls join."""
    has_salary = F.coalesce(F.col("salary") > 0, F.lit(False))
    held_out = has_salary & is_holdout("record_id")
    log_fte = F.when(F.col("fte").between(0.01, 2), F.log("fte"))
    scaled_hire_year = F.least(
        F.greatest((F.year("hire_date") - 2010) / 10, F.lit(-6)), F.lit(6)
    )
    return records.select(
        "record_id",
        "salary",
        held_out.alias("held_out"),
        F.when(has_salary & ~held_out, F.log("salary")).alias("label"),
        F.lit(0.0).alias("prediction"),
        F.coalesce(log_fte, F.lit(0)).alias("workload"),
        log_fte.isNotNull().cast("int").alias("has_workload"),
        F.when(F.isnull("hire_date"), 0).otherwise(scaled_hire_year).alias("hired"),
        F.isnotnull("hire_date").cast("int").alias("has_hire_date"),
        F.when(F.col("grade").between(0, 100), F.col("grade"))
        .otherwise(0)
        .alias("level"),
        *[F.struct(name).alias(name) for name in CATEGORICAL_FEATURES],
        *[F.lit(0.0).alias(f"{name}_effect") for name in CATEGORICAL_FEATURES],
    )


def _fit_ridge_regression(df: DataFrame, weight_expr: str) -> DataFrame:
    """Add a ridge fit of the residuals on the linear features to the prediction, collecting only one row of sums."""
    terms = [*LINEAR_FEATURES, "(label - prediction)"]
    products = [
        f"coalesce(sum({weight_expr} * {a} * {b}), 0)"
        for a, b in combinations_with_replacement(terms, 2)
    ]
    gram_matrix = np.zeros((len(terms), len(terms)))
    gram_matrix[np.triu_indices(len(terms))] = df.selectExpr(*products).first()
    gram_matrix += np.triu(gram_matrix, 1).T
    penalty = np.diag([1e-9] + [PRIOR_ROWS] * (len(LINEAR_FEATURES) - 1))
    coefficients = np.linalg.solve(
        gram_matrix[:-1, :-1] + penalty, gram_matrix[:-1, -1]
    ).tolist()
    linear_terms = [
        coef * F.expr(term) for coef, term in zip(coefficients, LINEAR_FEATURES)
    ]
    return df.withColumn("prediction", sum(linear_terms, start=F.col("prediction")))


def _fit_category_effect(df: DataFrame, feature: str, weight_expr: str) -> DataFrame:
    """Refit a categorical feature's effects as the smoothed weighted mean of each category's partial residuals."""
    effect_col = f"{feature}_effect"
    effect_expr = f"sum({weight_expr} * (label - prediction + {effect_col})) / (sum({weight_expr}) + {PRIOR_ROWS}D) AS effect"
    effects = df.filter("label IS NOT NULL").groupBy(feature).agg(F.expr(effect_expr))
    new_effect = F.coalesce("_fitted.effect", F.lit(0.0))
    refitted = {
        "prediction": F.col("prediction") - F.col(effect_col) + new_effect,
        effect_col: new_effect,
    }
    return (
        look_up(df, effects, [feature], "_fitted").withColumns(refitted).drop("_fitted")
    )


def impute_null_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee master record's salary, imputing missing values from job attributes."""
    return impute_salaries(Workspace(spark, data_dir).read("employee_master"))
