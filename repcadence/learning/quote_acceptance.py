"""Predict the probability that a new quote is accepted within 30 days."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repcadence.functions.numbers import clipped_log1p, coalesce_zero, ratio
from repcadence.functions.periods import MONTH, DateRange
from repcadence.learning.fitting import ModelDataset, train_classifier
from repcadence.operators.joins import lookup_join
from repcadence.operators.timeseries import densify
from repcadence.schemas import CUSTOMERS, QUOTES, TrailingComparison
from repcadence.session import materialized, run_concurrently
from repcadence.settings import Settings
from repcadence.sources.tables import SourceTables
from repcadence.sources.warehouse import Warehouse

OUTCOME_WINDOW_DAYS = 30
_LABEL_COLUMN = "accepted_in_30_days"
# Categorical columns whose historical acceptance rates are used as features (target encoding).
_GROUP_COLUMNS = ("rep_id", "project_type_id", "customer_segment")
# Smoothing strength: a group's own acceptance rate gets 50% weight at this many quotes.
_SMOOTHING_QUOTE_COUNT = 20


def _build_acceptance_history(
    quotes_df: DataFrame, group_cols: list[str], struct_col: str, calendar: DateRange
) -> DataFrame:
    """Return a struct of prior 12-month settled (``quotes``) and ``won`` counts per group and month.

    To prevent target leakage, a quote is only counted from the month after its outcome is final,
    so its label never contributes to its own features.
    """
    settled_month = MONTH.start(F.date_add("issued_date", OUTCOME_WINDOW_DAYS)).alias(
        MONTH.column
    )
    outcomes_df = (
        quotes_df.groupBy(*group_cols, settled_month)
        .agg(F.count("*").alias("settled"), F.sum(_LABEL_COLUMN).alias("accepted"))
        .where(MONTH.touches(calendar))
    )
    trailing_sums = [
        TrailingComparison("quotes", "settled", 12),
        TrailingComparison("won", "accepted", 12),
    ]
    history_df = densify(outcomes_df, group_cols, MONTH, calendar, trailing_sums)
    return history_df.select(
        *group_cols, MONTH.column, F.struct("quotes", "won").alias(struct_col)
    )


def _smoothed_acceptance_lift(history: Column) -> Column:
    """Return a group's acceptance rate minus the company's, shrunk towards zero for small samples."""
    expected_wins = history["quotes"] * ratio("company.won", "company.quotes")
    return coalesce_zero(
        (history["won"] - expected_wins) / (history["quotes"] + _SMOOTHING_QUOTE_COUNT)
    )


def acceptance_cases(
    sources: SourceTables, settings: Settings = Settings()
) -> ModelDataset:
    """Build size, margin and acceptance history features for each quote issued in the calendar."""
    calendar = settings.calendar
    is_accepted = F.datediff("accepted_date", "issued_date").between(
        0, OUTCOME_WINDOW_DAYS
    )
    issued_df = (
        sources.quotes()
        .where(calendar.holds("issued_date"))
        .withColumn(_LABEL_COLUMN, coalesce_zero(is_accepted.cast("int")))
        .withColumn(MONTH.column, MONTH.start("issued_date"))
    )
    customers_df = sources.delivered(CUSTOMERS).drop("customer_name")
    customer_ids_df = sources.delivered(QUOTES).select("customer_id")
    enriched_df = quotes_df = materialized(
        lookup_join(
            issued_df, customers_df, CUSTOMERS.key, QUOTES.key, key_rows=customer_ids_df
        )
    )
    groupings = {
        "company": [],
        **{f"{group}_record": [group] for group in _GROUP_COLUMNS},
    }

    def materialize_history(name: str) -> DataFrame:
        return materialized(
            _build_acceptance_history(quotes_df, groupings[name], name, calendar)
        )

    for group_cols, history_df in zip(
        groupings.values(),
        run_concurrently(sources.spark, materialize_history, groupings),
    ):
        join_keys = [*group_cols, MONTH.column]
        enriched_df = lookup_join(
            enriched_df,
            history_df,
            join_keys,
            QUOTES.key,
            key_rows=quotes_df.select(*join_keys),
        )

    margin_rate = coalesce_zero(ratio("quote_direct_margin", "quote_amount"))
    features = {
        "size": clipped_log1p("quote_amount"),
        "unpriced": coalesce_zero("quote_amount") <= 0,
        "margin_rate": F.least(F.greatest(margin_rate, F.lit(0.0)), F.lit(1.0)),
        "margin_unknown": F.isnull("quote_direct_margin"),
        **{
            f"{group}_effect": _smoothed_acceptance_lift(F.col(f"{group}_record"))
            for group in _GROUP_COLUMNS
        },
    }
    return ModelDataset.of(
        enriched_df, ["quote_id", "issued_date", _LABEL_COLUMN], features, _LABEL_COLUMN
    )


def get_settled_date_range(start: date, settings: Settings) -> DateRange:
    """Return the issue dates from ``start`` whose outcomes are known by the end of the calendar."""
    return DateRange(start, settings.calendar.end - timedelta(days=OUTCOME_WINDOW_DAYS))


def train_quote_acceptance(
    sources: SourceTables,
    warehouse: Warehouse,
    held_out: DateRange,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train on quotes settled before ``held_out`` and score those issued within it."""
    scored_df = train_classifier(
        warehouse,
        "quote_acceptance",
        acceptance_cases(sources, settings),
        training=F.date_add("issued_date", OUTCOME_WINDOW_DAYS) < held_out.start,
        held_out=held_out.holds("issued_date"),
        probability="acceptance_probability",
    )
    return scored_df.drop("issued_date")
