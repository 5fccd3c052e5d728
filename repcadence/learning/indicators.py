"""Lagged correlation and regression of outside-sales reps' bookings on their monthly activity."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repcadence.functions.numbers import correlation
from repcadence.functions.roster import employed_throughout
from repcadence.model import SalesModel
from repcadence.schemas import HEADLINE_METRICS, TOTAL_AMOUNT_TYPE
from repcadence.session import create_local_df


def _join_activity_to_future_bookings(
    model: SalesModel, leads: Sequence[int]
) -> DataFrame:
    """Pair each rep's monthly metrics with the bookings (``later_booked``) ``lead_months`` later.

    Only includes reps employed from the start of the activity month to the end of the booking
    month, whether or not they had any activity.
    """
    reps_df = model.sources.outside_reps().select(
        "rep_id", "hire_date", "termination_date"
    )
    rep_window = Window.partitionBy(*reps_df.columns).orderBy("month_start_date")
    lead_structs = [
        F.struct(
            F.lit(lead).alias("lead_months"),
            F.lead("booked_sales_dollars", lead).over(rep_window).alias("later_booked"),
        )
        for lead in leads
    ]
    booking_month_end = F.last_day(F.add_months("month_start_date", "lead_months"))
    return (
        model.rep_panel(reps_df, HEADLINE_METRICS)
        .withColumn("later", F.array(*lead_structs))
        .select("*", F.inline("later"))
        .where(
            F.isnotnull("later_booked")
            & employed_throughout("month_start_date", booking_month_end)
        )
    )


def lead_correlations(model: SalesModel, leads: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Correlate each headline metric with future bookings at each lead time, in months."""
    group_cols = ["indicator_name", "lead_months"]
    numeric_cols = (*HEADLINE_METRICS, "later_booked")
    correlations_df = (
        _join_activity_to_future_bookings(model, leads)
        .withColumns({name: F.col(name).cast("double") for name in numeric_cols})
        .unpivot(
            ["lead_months", "later_booked"],
            list(HEADLINE_METRICS),
            "indicator_name",
            "value",
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("pair_count"),
            correlation("value", "later_booked").alias("correlation"),
        )
    )
    combinations_df = create_local_df(
        model.spark,
        product(HEADLINE_METRICS, leads),
        "indicator_name string, lead_months int",
    )
    return combinations_df.join(correlations_df, group_cols, "left").fillna(
        {"pair_count": 0}
    )


def _solve_normal_equations(matrix: list[list[Fraction]]) -> list[Fraction] | None:
    """Solve normal equations given as an augmented matrix, or return ``None`` if singular.

    The coefficient matrix is positive semi-definite, so in exact arithmetic a zero pivot proves
    that there is no unique solution.
    """
    for pivot_index in range(len(matrix)):
        pivot = matrix[pivot_index][pivot_index]
        if pivot == 0:
            return None
        pivot_row = [value / pivot for value in matrix[pivot_index]]
        matrix = [
            [a - row[pivot_index] * b for a, b in zip(row, pivot_row)] for row in matrix
        ]
        matrix[pivot_index] = pivot_row
    return [row[-1] for row in matrix]


def booking_regression(model: SalesModel) -> DataFrame:
    """Fit an OLS regression of monthly bookings on the previous month's headline metrics.

    The cross products of all terms are summed as exact decimals in a single pass, and only that
    row is collected. Solving with fractions distinguishes collinear terms from poorly scaled ones.
    """
    terms = ["intercept", *HEADLINE_METRICS]
    observations_df = _join_activity_to_future_bookings(model, [1]).withColumn(
        "intercept", F.lit(1)
    )
    pairs = list(combinations_with_replacement([*terms, "later_booked"], 2))
    product_sums = observations_df.select(
        *(
            F.sum(F.col(a).cast(TOTAL_AMOUNT_TYPE) * F.col(b).cast(TOTAL_AMOUNT_TYPE))
            for a, b in pairs
        )
    ).first()
    moments = {
        frozenset(pair): Fraction(total or 0)
        for pair, total in zip(pairs, product_sums)
    }

    def get_moment(a: str, b: str = "later_booked") -> Fraction:
        return moments[frozenset((a, b))]

    count = get_moment("intercept", "intercept")
    solution = _solve_normal_equations(
        [[*(get_moment(a, b) for b in terms), get_moment(a)] for a in terms]
    )
    coefficients, r_squared = [None] * len(terms), None
    if solution:
        coefficients = [float(value) for value in solution]
        ss_total = get_moment("later_booked") - get_moment("intercept") ** 2 / count
        ss_fitted = sum(
            value * get_moment(term) for value, term in zip(solution, terms)
        )
        r_squared = (
            float(1 - (get_moment("later_booked") - ss_fitted) / ss_total)
            if ss_total
            else None
        )
    return create_local_df(
        model.spark,
        [
            (term, value, int(count), r_squared)
            for term, value in zip(terms, coefficients)
        ],
        "term string, coefficient double, observations bigint, r_squared double",
    )
