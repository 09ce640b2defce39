"""Summary statistics for training data and evaluation metrics for predictions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.functions.numeric import named, percentiles, ratio_or_zero, total
from lanewatch.ml.forest import Forest
from lanewatch.ml.scoring import make_scorer
from lanewatch.ml.splits import SEED, shuffle_key
from lanewatch.operators.features import get_feature_columns
from lanewatch.operators.ordered import with_running_total
from lanewatch.schemas import LABEL_COLUMN, SIGNAL_NAMES, WINDOW_KEY
from lanewatch.storage import materialize

# Permute features within random buckets of about this size to avoid a global sort.
_ROWS_PER_SHUFFLE = 1_000
_SCORE_BLOCKS = 4_096


def summarize_dataset(df: DataFrame) -> DataFrame:
    """Return one row per feature, in model order, with sample counts, min, max and per-class means."""

    def summarize_feature(position: int, name: str) -> Column:
        value = named(name).cast("double")
        return F.struct(
            F.lit(name).alias("feature"),
            F.lit(position).alias("position"),
            F.count("*").alias("samples"),
            F.count_if(F.col(LABEL_COLUMN) == 1).alias("positives"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(F.when(F.col(LABEL_COLUMN) == 0, value)).alias("mean_safe"),
            F.avg(F.when(F.col(LABEL_COLUMN) == 1, value)).alias("mean_risky"),
        )

    feature_stats = [
        summarize_feature(position, name)
        for position, name in enumerate(get_feature_columns(df), 1)
    ]
    return df.agg(F.array(*feature_stats).alias("features")).select(
        F.inline("features")
    )


def feature_quantiles(df: DataFrame) -> DataFrame:
    """Compute the approximate 5th, 50th and 95th percentiles of each feature, per class."""
    percents = (5, 50, 95)

    def estimate_quantiles(name: str) -> Column:
        values = percentiles(named(name).cast("double"), percents)
        return F.struct(F.lit(name).alias("feature"), values.alias("values"))

    return (
        df.groupBy(LABEL_COLUMN)
        .agg(
            F.count("*").alias("samples"),
            F.array(*map(estimate_quantiles, get_feature_columns(df))).alias(
                "features"
            ),
        )
        .select(LABEL_COLUMN, "samples", F.inline("features"))
        .select(
            "feature",
            LABEL_COLUMN,
            "samples",
            *(F.col("values")[i].alias(f"p{p:02d}") for i, p in enumerate(percents)),
        )
    )


def classification_report(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support for each class present, plus accuracy and macro and weighted averages.

    Undefined metrics are reported as 0.
    """
    classes = (0, 1)
    metrics = ("precision", "recall", "f1")
    label = F.col(LABEL_COLUMN)
    prediction = F.col("prediction")
    counts_df = scored_df.groupBy(*by).agg(
        *(F.count_if(label == c).alias(f"support_{c}") for c in classes),
        *(F.count_if(prediction == c).alias(f"predicted_{c}") for c in classes),
        *(
            F.count_if((label == c) & (prediction == c)).alias(f"right_{c}")
            for c in classes
        ),
    )
    support, predicted, correct = (
        [F.col(f"{name}_{c}") for c in classes]
        for name in ("support", "predicted", "right")
    )
    is_present = [support[c] + predicted[c] > 0 for c in classes]
    class_scores = [
        (
            ratio_or_zero(correct[c], predicted[c]),
            ratio_or_zero(correct[c], support[c]),
            ratio_or_zero(2 * correct[c], predicted[c] + support[c]),
        )
        for c in classes
    ]

    def build_row(name: str, values: Sequence[Column], support_count: Column) -> Column:
        metric_cols = [value.alias(metric) for metric, value in zip(metrics, values)]
        return F.struct(
            F.lit(name).alias("label"), *metric_cols, support_count.alias("support")
        )

    def average_scores(weights: Sequence[Column]) -> list[Column]:
        return [
            ratio_or_zero(neg * weights[0] + pos * weights[1], total(weights))
            for neg, pos in zip(*class_scores)
        ]

    total_support = total(support)
    report_rows = [
        *(
            F.when(is_present[c], build_row(str(c), class_scores[c], support[c]))
            for c in classes
        ),
        build_row(
            "accuracy",
            [ratio_or_zero(total(correct), total_support)] * len(metrics),
            total_support,
        ),
        build_row(
            "macro avg",
            average_scores([present.cast("int") for present in is_present]),
            total_support,
        ),
        build_row("weighted avg", average_scores(support), total_support),
    ]
    return counts_df.select(*by, F.inline(F.array_compact(F.array(*report_rows))))


def roc_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, counting tied pairs as 0.5. The result is null if either class is missing."""
    counts_df = scored_df.groupBy(*by, "risk_prob").agg(
        F.count_if(F.col(LABEL_COLUMN) == 0).alias("safe"),
        F.count_if(F.col(LABEL_COLUMN) == 1).alias("risky"),
    )
    # Scores are skewed towards 0, so take the square root to make the buckets narrowest there.
    bucket = F.floor(F.sqrt("risk_prob") * _SCORE_BLOCKS)
    cumulative_df = with_running_total(
        counts_df, "safe_so_far", F.col("safe"), by, ["risk_prob"], bucket
    )
    concordant_pairs = F.sum(
        F.col("risky") * (F.col("safe_so_far") - F.col("safe") / 2)
    )
    total_pairs = F.sum("risky").cast("double") * F.sum("safe")
    return cumulative_df.groupBy(*by).agg(
        F.try_divide(concordant_pairs, total_pairs).alias("roc_auc")
    )


def with_permuted_columns(
    df: DataFrame, columns: Sequence[str], row_count: int, seed: int = SEED
) -> DataFrame:
    """Add a ``donor`` struct holding ``columns`` permuted across rows. Each row's values are used exactly once."""
    # Test rows were selected for their low shuffle keys, so rehash the key to remove that bias.
    sort_key = F.xxhash64(shuffle_key(seed))
    window_spec = Window.partitionBy(
        F.pmod(sort_key, max(1, math.ceil(row_count / _ROWS_PER_SHUFFLE)))
    ).orderBy(sort_key, *WINDOW_KEY)
    values = F.struct(*map(named, columns))
    return df.withColumn(
        "donor",
        F.coalesce(F.lead(values).over(window_spec), F.first(values).over(window_spec)),
    )


def signal_permutation_importances(
    forest: Forest, test_df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Compute the drop in test ROC AUC when all of a signal's features are permuted together.

    Per-feature importances understate a signal because its importance is split across highly correlated columns.
    """
    row_count = test_df.count()
    donors_df = materialize(
        with_permuted_columns(test_df, forest.features, row_count, seed)
    )
    score = make_scorer(forest)

    def score_permuted(signal: str, permuted_cols: Sequence[str]) -> DataFrame:
        permuted_df = donors_df.withColumns(
            {name: F.col("donor")[name] for name in permuted_cols}
        )
        scored_df = score(permuted_df).select(LABEL_COLUMN, "risk_prob")
        return scored_df.withColumns(
            {"signal": F.lit(signal), "features": F.lit(len(permuted_cols))}
        )

    trials_df = score_permuted("none", [])
    for signal in SIGNAL_NAMES:
        trials_df = trials_df.union(
            score_permuted(
                signal, [name for name in forest.features if name.startswith(signal)]
            )
        )
    auc_df = materialize(roc_auc(materialize(trials_df), ["signal", "features"]))
    is_baseline = F.col("signal") == "none"
    base_auc = auc_df.filter(is_baseline).select("roc_auc").scalar()
    return auc_df.filter(~is_baseline).select(
        "signal",
        "features",
        F.lit(row_count).cast("long").alias("test_rows"),
        base_auc.alias("base_auc"),
        F.col("roc_auc").alias("shuffled_auc"),
        (base_auc - F.col("roc_auc")).alias("auc_drop"),
    )
