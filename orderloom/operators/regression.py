"""Ordinary least squares with an intercept, for a whole table or per group.

One aggregation reduces the rows to their means and covariances, regardless of group size. The sweep operator
(Goodnight, 1979) then solves that small matrix as an array expression, so a fit is a lazy DataFrame.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.tails import f_tail, t_critical, t_two_sided_p_value
from orderloom.functions.text import quoted

INTERCEPT = "const"

# Residual variance of column p in matrix m, or 0 if it is within rounding error. That happens when the
# column is constant or collinear with the columns swept so far.
_RESIDUAL_SS_SQL = """
    IF({m}[{p}][{p}] > greatest(1e-12 * moments[{p}][{p}], 1e-26 * pow(moments[0][{p}], 2)), {m}[{p}][{p}], 0)
"""

_SWEEP_SQL = f"""
    aggregate(sequence(1, size(moments) - 2), moments, (m, p) ->
        CASE WHEN {_RESIDUAL_SS_SQL.format(m="m", p="p")} > 0 THEN
            transform(m, (cells, i) -> transform(cells, (cell, j) ->
                CASE
                    WHEN i = p AND j = p THEN -1 / m[p][p]
                    WHEN i = p OR j = p THEN cell / m[p][p]
                    ELSE cell - m[i][p] * m[p][j] / m[p][p]
                END))
        END)
"""


@dataclass(frozen=True)
class LinearModel:
    """Regression of ``response`` on an intercept and ``predictors``. Rows with a null model column are skipped."""

    response: str
    predictors: tuple[str, ...]

    @property
    def terms(self) -> tuple[str, ...]:
        """The names of the coefficients, in order."""
        return (INTERCEPT, *self.predictors)

    @property
    def columns(self) -> tuple[str, ...]:
        """The input columns: the predictors followed by the response."""
        return (*self.predictors, self.response)

    def complete_cases(self, df: DataFrame) -> DataFrame:
        """Drop rows with a null in any model column."""
        return df.dropna(subset=list(self.columns))

    def fit_groups(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Fit each group, returning ``n``, per-term arrays ``coef`` and ``std_err``, ``sse``, ``sst`` and ``r2``.

        With collinear predictors, or no more rows than terms, all of these except ``n`` and ``sst`` are null.
        ``moments`` is the covariance matrix of :attr:`columns`, with their means as an extra first row and column.
        """
        n_terms = len(self.terms)
        moments_df = (
            self.complete_cases(df)
            .groupBy(*by)
            .agg(F.count("*").alias("n"), self._moments().alias("moments"))
        )
        solved_df = moments_df.withColumn(
            "swept", F.expr(f"CASE WHEN n > {n_terms} THEN {_SWEEP_SQL} END")
        ).selectExpr(
            "*",
            f"IF(swept IS NULL, NULL, n * {_RESIDUAL_SS_SQL.format(m='swept', p=n_terms)}) AS sse",
            f"n * {_RESIDUAL_SS_SQL.format(m='moments', p=n_terms)} AS sst",
        )
        return solved_df.selectExpr(
            *[quoted(name) for name in by],
            "n",
            f"slice(swept[{n_terms}], 1, {n_terms}) AS coef",
            f"transform(slice(swept, 1, {n_terms}), (cells, i) -> sqrt(-cells[i] / n * sse / (n - {n_terms}))) AS std_err",
            "sse",
            "sst",
            "1 - try_divide(sse, sst) AS r2",
            "moments",
        )

    def fit(self, df: DataFrame, strict: bool = True) -> DataFrame:
        """Fit the whole table and return one row. If ``strict``, an undefined fit raises an error when evaluated."""
        fit_df = self.fit_groups(df, by=())
        error_message = F.concat(
            F.lit(f"Cannot fit {self.response} on {', '.join(self.predictors)} with "),
            F.col("n").cast("string"),
            F.lit(
                f" complete rows: it takes more than {len(self.terms)}, and no collinear predictors"
            ),
        )
        return (
            fit_df.filter(F.assert_true(F.isnotnull("coef"), error_message).isNull())
            if strict
            else fit_df
        )

    def coefficients(self, fit_df: DataFrame, confidence: float = 0.95) -> DataFrame:
        """Return one row per term: estimate, classical standard error, two-sided t-test and confidence interval."""
        dof = F.col("n") - len(self.terms)
        coef = F.col("coef")
        margin = F.col("critical") * F.col("std_err")
        term_estimates = F.arrays_zip(
            F.lit(list(self.terms)).alias("term"), "coef", "std_err"
        )
        return (
            fit_df.withColumn("critical", t_critical(dof, confidence))
            .select("n", "critical", F.inline(term_estimates))
            .withColumn("t", F.try_divide(coef, "std_err"))
            .withColumns(
                {
                    "p": t_two_sided_p_value(F.col("t"), dof),
                    "ci_low": coef - margin,
                    "ci_high": coef + margin,
                }
            )
            .drop("n", "critical")
        )

    def goodness_of_fit(self, fit_df: DataFrame) -> DataFrame:
        """Return R-squared, the overall F-test, the log-likelihood, AIC and BIC."""
        n = F.col("n")
        sse = F.col("sse")
        n_terms = len(self.terms)
        dof_model = F.lit(n_terms - 1).cast("bigint")
        dof_resid = n - n_terms
        f_statistic = F.try_divide((F.col("sst") - sse) / dof_model * dof_resid, sse)
        log_likelihood = -n / 2 * (F.ln(F.try_divide(2 * math.pi * sse, n)) + 1)
        return fit_df.select(
            "n",
            dof_model.alias("dof_model"),
            dof_resid.alias("dof_resid"),
            "r2",
            (1 - F.try_divide((1 - F.col("r2")) * (n - 1), dof_resid)).alias("adj_r2"),
            f_statistic.alias("f"),
            f_tail(f_statistic, dof_model, dof_resid).alias("f_p"),
            log_likelihood.alias("log_likelihood"),
            (2 * n_terms - 2 * log_likelihood).alias("aic"),
            (n_terms * F.ln(n) - 2 * log_likelihood).alias("bic"),
        )

    def prediction(self, coefficients: Sequence[float]) -> Column:
        """Return the predicted response, given one coefficient per term."""
        intercept, *slopes = map(float, coefficients)
        effects = [
            F.col(name) * slope
            for name, slope in zip(self.predictors, slopes, strict=True)
        ]
        return sum(effects, F.lit(intercept))

    def residual(self, coefficients: Sequence[float]) -> Column:
        """Return the observed response minus the predicted response."""
        return F.col(self.response) - self.prediction(coefficients)

    def _moments(self) -> Column:
        """Aggregate the mean cross products of the intercept and model columns, already swept on the intercept."""
        col_exprs = [f"CAST({quoted(name)} AS DOUBLE)" for name in self.columns]
        matrix = [["-1D", *[f"avg({expr})" for expr in col_exprs]]]
        for x in col_exprs:
            matrix.append(
                [
                    f"avg({x})",
                    *[f"covar_pop({min(x, y)}, {max(x, y)})" for y in col_exprs],
                ]
            )
        return F.array(*[F.expr(f"array({', '.join(row)})") for row in matrix])
