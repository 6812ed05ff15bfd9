"""Learn candidate validation rules from historical data and evaluate them on new submissions.

Completeness and range rules are predicates. Value set and format rules are allowlists, stored in a table of any size
and checked with a join. A column only gets an allowlist if the list covers enough of a holdout set.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    format_string,
    inline,
    lit,
    percentile_approx,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillgate.functions.rules import Rule, is_accepted
from tillgate.functions.values import is_finite, format_mask
from tillgate.plans.joins import lookup_join
from tillgate.plans.workspace import materialize
from tillgate.schemas import FIELDS
from tillgate.sources.tables import empty_table

_VALUE_SET_COLUMNS = ("use_chip", "merchant_state", "mcc", "errors")
_FORMAT_COLUMNS = (
    "id",
    "client_id",
    "card_id",
    "merchant_id",
    "merchant_state",
    "zip",
    "mcc",
)
_RULE_KEYS = ["column_name", "kind"]
_NUM_FOLDS = 5

_EVALUATION_SCHEMA = (
    "column_name string, kind string, fails_when string, history_failure_rate double, "
    "tested_rows bigint, failing_rows bigint, newly_rejected_rows bigint"
)


class Predicate(NamedTuple):
    column_name: str
    kind: str
    fails_when: str
    history_failure_rate: float

    def as_rule(self) -> Rule:
        """Convert this predicate to a ``Rule`` for use with ``validate``."""
        return Rule(f"{self.column_name} {self.kind}", self.fails_when)


class LearnedRules(NamedTuple):
    """Learned predicates and allowlists. ``lists`` has one row per allowlist, ``allowed`` one per allowed ``value``."""

    predicates: list[Predicate]
    lists: DataFrame
    allowed: DataFrame


def learn_rules(stored: DataFrame, tolerance: float = 0.01) -> LearnedRules:
    """Learn completeness, range, value set and format rules with historical failure rates up to about ``tolerance``."""
    return LearnedRules(
        _learn_predicates(stored, tolerance), *_learn_allowlists(stored, tolerance)
    )


def _learn_predicates(stored: DataFrame, tolerance: float) -> list[Predicate]:
    bounds = percentile_approx(
        when(is_finite("amount"), col("amount")), [tolerance / 4, 1 - tolerance / 4]
    )
    non_null_counts = [count(name).alias(name) for name in FIELDS]
    stats = stored.agg(
        count("*").alias("rows"), bounds.alias("tails"), *non_null_counts
    ).first()
    if not stats.rows:
        return []
    candidates = [
        Predicate(name, "completeness", f"{name} IS NULL", 1 - stats[name] / stats.rows)
        for name in FIELDS
    ]
    if stats.tails:
        out_of_range = "amount NOT BETWEEN {!r}D AND {!r}D".format(*stats.tails)
        candidates.append(
            Predicate(
                "amount",
                "range",
                out_of_range,
                stored.filter(out_of_range).count() / stats.rows,
            )
        )
    return [
        candidate
        for candidate in candidates
        if candidate.history_failure_rate <= tolerance
    ]


def _count_values(df: DataFrame, condition: Column) -> DataFrame:
    """Count all ``rows`` and those matching ``condition`` (``marked``) per column value or format, including nulls."""
    value_exprs = {(name, "value_set"): col(name) for name in _VALUE_SET_COLUMNS}
    value_exprs |= {
        (name, "layout"): format_mask(col(name).cast("string"))
        for name in _FORMAT_COLUMNS
    }
    entries = [
        struct(lit(name), lit(kind), value.alias("value"))
        for (name, kind), value in value_exprs.items()
    ]
    values = df.select(
        condition.alias("marked"), inline(array(*entries)).alias(*_RULE_KEYS, "value")
    )
    return values.groupBy(*_RULE_KEYS, "value").agg(
        count("*").alias("rows"), count_if("marked").alias("marked")
    )


def _learn_allowlists(
    stored: DataFrame, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Build allowlists from 80% of the history, excluding the rarest values, and keep those that cover the holdout."""
    is_holdout = pmod(xxhash64(*FIELDS), lit(_NUM_FOLDS)) == 0
    counts = materialize(
        _count_values(stored, is_holdout)
        .dropna()
        .selectExpr("*", "rows - marked AS seen")
    )
    # Group by frequency to keep the window small: n rows have fewer than sqrt(2n) distinct frequencies.
    histogram = (
        counts.filter("seen > 0")
        .groupBy(*_RULE_KEYS, "seen")
        .agg(F.sum("seen").alias("mass"))
    )
    rule_window = Window.partitionBy(*_RULE_KEYS)
    cumulative_share = F.sum("mass").over(rule_window.orderBy("seen")) / F.sum(
        "mass"
    ).over(rule_window)
    frequent = histogram.withColumn("share", cumulative_share).filter(
        col("share") > tolerance / 2
    )
    cutoffs = frequent.groupBy(*_RULE_KEYS).agg(F.min("seen").alias("floor"))
    flagged = lookup_join(counts, cutoffs, _RULE_KEYS, "inner").withColumn(
        "allowed", expr("seen >= floor")
    )
    allowlists = materialize(
        flagged.groupBy(*_RULE_KEYS)
        .agg(
            count_if("allowed").alias("allowed_values"),
            expr(
                f"try_divide(sum(if(allowed, 0, rows)), {stored.count()}) AS history_failure_rate"
            ),
            expr(
                "try_divide(sum(if(allowed, 0, marked)), sum(marked)) AS held_out_failure_rate"
            ),
        )
        .filter(col("held_out_failure_rate") <= tolerance)
    )
    return allowlists, materialize(
        lookup_join(
            flagged.filter("allowed"), allowlists, _RULE_KEYS, "left_semi"
        ).select(*_RULE_KEYS, "value")
    )


def _evaluate_predicates(
    validated: DataFrame, predicates: Sequence[Predicate]
) -> DataFrame:
    if not predicates:
        return empty_table(validated.sparkSession, _EVALUATION_SCHEMA)
    metrics = [
        struct(
            *[lit(value).alias(name) for name, value in predicate._asdict().items()],
            count("*").alias("tested_rows"),
            count_if(predicate.as_rule().fails()).alias("failing_rows"),
            count_if(predicate.as_rule().fails() & is_accepted()).alias(
                "newly_rejected_rows"
            ),
        )
        for predicate in predicates
    ]
    return validated.agg(array(*metrics).alias("trials")).select(inline("trials"))


def _evaluate_allowlists(
    validated: DataFrame, allowlists: DataFrame, allowed_values: DataFrame
) -> DataFrame:
    allowed_lookup = allowed_values.withColumn("listed", lit(True))
    failure_condition = "value IS NOT NULL AND listed IS NULL"
    metrics = (
        _count_values(validated, is_accepted())
        .join(allowed_lookup, [*_RULE_KEYS, "value"], "left")
        .groupBy(*_RULE_KEYS)
        .agg(
            F.sum("rows").alias("tested_rows"),
            expr(f"sum(if({failure_condition}, rows, 0)) AS failing_rows"),
            expr(f"sum(if({failure_condition}, marked, 0)) AS newly_rejected_rows"),
        )
    )
    description = format_string(
        "%s is outside its %s list of %d", "column_name", "kind", "allowed_values"
    )
    return (
        allowlists.join(metrics, _RULE_KEYS, "left")
        .fillna(0)
        .withColumn("fails_when", description)
    )


def evaluate_rules(
    validated: DataFrame, rules: LearnedRules, tolerance: float = 0.02
) -> DataFrame:
    """Evaluate each learned rule against validated rows.

    ``newly_rejected_rows`` counts currently accepted rows that the rule would reject. A rule is ``recommended`` if
    they make up at most ``tolerance`` of the tested rows.
    """
    allowlist_metrics = _evaluate_allowlists(validated, rules.lists, rules.allowed)
    return (
        _evaluate_predicates(validated, rules.predicates)
        .unionByName(allowlist_metrics, allowMissingColumns=True)
        .withColumns(
            {
                "failure_rate": try_divide("failing_rows", "tested_rows"),
                "recommended": col("newly_rejected_rows")
                <= col("tested_rows") * tolerance,
            }
        )
    )
