"""Split labelled windows into training and test sets."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.errors import InputError, require_columns
from lanewatch.functions.numeric import named
from lanewatch.operators.joins import join_lookup
from lanewatch.operators.ordered import with_rank
from lanewatch.schemas import LABEL_COLUMN, RECORDING_KEY, WINDOW_KEY
from lanewatch.storage import materialize

TEST_FRACTION = 0.3
SEED = 42
# Each label's rows are ranked in 2 ** _HASH_BITS separate hash buckets.
_HASH_BITS = 10


def count_labels(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the total ``windows``, ``negatives`` and ``positives`` in each group."""
    require_columns(df, [LABEL_COLUMN], "the risk windows")
    return df.groupBy(*by).agg(
        F.count("*").alias("windows"),
        F.count_if(F.col(LABEL_COLUMN) == 0).alias("negatives"),
        F.count_if(F.col(LABEL_COLUMN) == 1).alias("positives"),
    )


def require_both_labels(df: DataFrame, minimum: int) -> tuple[int, int]:
    """Return the label counts. Raise unless all labels are 0 or 1 and each occurs at least ``minimum`` times."""
    total, negatives, positives = count_labels(df).first()
    if negatives + positives != total:
        raise InputError(
            f"{total - negatives - positives} windows have a {LABEL_COLUMN} other than 0 or 1"
        )
    if min(negatives, positives) < minimum:
        raise InputError(
            f"Each {LABEL_COLUMN} needs at least {minimum} window(s), but there are {negatives} safe and {positives} risky"
        )
    return negatives, positives


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _test_row_count(count: Column, fraction: float) -> Column:
    """Compute ``ceil(count * fraction)`` in integer arithmetic, since floating-point error could add an extra row."""
    if not 0 < fraction < 1:
        raise InputError(f"The held-out share must lie between 0 and 1, not {fraction}")
    ratio = Fraction(fraction).limit_denominator(1_000_000)
    return _int_div(
        count * ratio.numerator + (ratio.denominator - 1), F.lit(ratio.denominator)
    )


def shuffle_key(seed: int) -> Column:
    """Return a pseudo-random sort key that depends only on the seed and the window key."""
    return F.xxhash64(F.lit(seed), *WINDOW_KEY)


def _shuffle_bucket(seed: int) -> Column:
    return F.shiftright(shuffle_key(seed), 64 - _HASH_BITS)


def _with_random_rank(df: DataFrame, seed: int, by: Sequence[str] = ()) -> DataFrame:
    """Add ``_drawn``, each row's 1-based rank within its label in a seeded random order."""
    return with_rank(
        df,
        "_drawn",
        [*by, LABEL_COLUMN],
        [shuffle_key(seed), *WINDOW_KEY],
        block=_shuffle_bucket(seed),
    )


def stratified_sample(
    df: DataFrame, label_counts: tuple[int, int], max_rows: int, seed: int = SEED
) -> tuple[DataFrame, tuple[int, int]]:
    """Sample at most ``max_rows`` rows in the ratio of ``label_counts``, keeping at least one row per label.

    Returns the sample and its label counts.
    """
    if sum(label_counts) <= max_rows:
        return df, label_counts
    positives = min(
        max(round(max_rows * label_counts[1] / sum(label_counts)), 1), max_rows - 1
    )
    quota = F.when(F.col(LABEL_COLUMN) == 1, positives).otherwise(max_rows - positives)
    sampled = _with_random_rank(df, seed + 1).filter(F.col("_drawn") <= quota)
    return sampled.select(*map(named, df.columns)), (max_rows - positives, positives)


def stratified_subsamples(
    df: DataFrame, plan: DataFrame, seed: int = SEED, by: Sequence[str] = ()
) -> DataFrame:
    """Replicate rows into equal-sized random subsamples that may overlap. Adds ``share`` (subsample id) and ``place`` (rank).

    For each label, ``plan`` gives the number of ``rows`` to use (the same rows :func:`stratified_sample` selects), the
    number of subsamples (``shares``) and the rows per subsample (``quota``). The quotas must sum to at least ``rows``.
    Subsamples are evenly spaced rank ranges that wrap around, so every selected row is covered.
    """
    rank = F.col("place")
    num_rows = F.col("rows")
    num_subsamples = F.col("shares")
    ranked = join_lookup(
        _with_random_rank(df, seed + 1, by).withColumnRenamed("_drawn", "place"),
        plan,
        [*by, LABEL_COLUMN],
    )
    subsample_ids = F.sequence(
        _int_div(rank * num_subsamples, num_rows),
        _int_div((rank + F.col("quota")) * num_subsamples, num_rows) - 1,
    )
    replicated = ranked.filter(rank <= num_rows).withColumn(
        "share", F.explode(subsample_ids)
    )
    return replicated.withColumn("share", F.col("share") % num_subsamples)


def _compute_split_boundaries(
    df: DataFrame, test_fraction: float, seed: int, by: Sequence[str]
) -> DataFrame:
    """For each label, find the hash bucket containing the train/test boundary and the number of test rows in it."""
    count = F.col("count")
    group_window = Window.partitionBy(*by)
    num_rows = F.col("windows")
    positives = F.col("positives")
    test_size = _test_row_count(num_rows, test_fraction)
    numerator = test_size.cast("decimal(19, 0)") * positives.cast("decimal(18, 0)")
    test_positives = _int_div(numerator, num_rows) + (
        2 * (numerator % num_rows) > num_rows
    ).cast("int")
    quota = F.when(F.col(LABEL_COLUMN) == 1, test_positives).when(
        F.col(LABEL_COLUMN) == 0, test_size - test_positives
    )
    preceding_count = (
        F.sum(count).over(Window.partitionBy(*by, LABEL_COLUMN).orderBy("_border"))
        - count
    )
    totals = {
        "windows": F.sum(count),
        "positives": F.sum(F.when(F.col(LABEL_COLUMN) == 1, count).otherwise(0)),
    }
    require_columns(df, [LABEL_COLUMN], "the risk windows")
    return (
        df.groupBy(*by, LABEL_COLUMN, _shuffle_bucket(seed).alias("_border"))
        .count()
        .withColumns({name: total.over(group_window) for name, total in totals.items()})
        .withColumn("_left", quota - preceding_count)
        .filter(F.col("_left") >= 0)
        .groupBy(*by, LABEL_COLUMN)
        .agg(F.max("_border").alias("_border"), F.min("_left").alias("_left"))
    )


def stratified_split(
    df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``is_test``, true for exactly ``test_fraction`` of the rows (rounded up), preserving the label ratio.

    Test rows are allocated to labels by largest remainder, with ties going to label 0. The split is independent of row
    order and partitioning. With ``by``, each group is split separately. Only the rows in each label's boundary hash
    bucket are ranked, which avoids shuffling the rest.
    """
    joined = join_lookup(
        df,
        materialize(_compute_split_boundaries(df, test_fraction, seed, by)),
        [*by, LABEL_COLUMN],
    )
    columns = list(map(named, df.columns))
    bucket = _shuffle_bucket(seed)
    boundary = F.col("_border")
    rank = F.row_number().over(
        Window.partitionBy(*by, LABEL_COLUMN).orderBy(shuffle_key(seed), *WINDOW_KEY)
    )
    non_boundary = joined.filter(bucket != boundary).select(
        *columns, (bucket < boundary).alias("is_test")
    )
    return non_boundary.union(
        joined.filter(bucket == boundary).select(
            *columns, (rank <= F.col("_left")).alias("is_test")
        )
    )


def compute_class_weights(split_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class weights that give both labels the same total weight in the training set."""
    counts = split_df.groupBy(*by, LABEL_COLUMN).agg(
        F.count_if(~F.col("is_test")).alias("train_rows"),
        F.count_if("is_test").alias("test_rows"),
    )
    label_counts = F.collect_list(F.struct(LABEL_COLUMN, "train_rows", "test_rows"))
    totals = counts.groupBy(*by).agg(
        F.sum("train_rows").alias("all_rows"), label_counts.alias("labels")
    )
    per_label = totals.select(*by, F.inline("labels"), "all_rows")
    return per_label.withColumn(
        "weight", F.try_divide("all_rows", 2 * F.col("train_rows"))
    ).drop("all_rows")


def with_balanced_weights(split_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the training rows with their class ``weight``."""
    weights = compute_class_weights(split_df, by).select(*by, LABEL_COLUMN, "weight")
    train_df = split_df.filter(~F.col("is_test"))
    return join_lookup(train_df, weights, [*by, LABEL_COLUMN]).select(
        *map(named, split_df.columns), "weight"
    )


def chronological_split(
    df: DataFrame, videos: DataFrame, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Add ``is_test``, true for all rows of the most recently started recordings. Drops rows with no match in ``videos``."""
    recordings = (
        df.select(*RECORDING_KEY)
        .distinct()
        .join(videos.select("video_path", "started_at"), "video_path")
    )
    latest_first = [F.desc(name) for name in ("started_at", "video_path", "camera_id")]
    test_size = recordings.agg(_test_row_count(F.count("*"), test_fraction)).scalar()
    assignments = with_rank(recordings, "age", [], latest_first).select(
        *RECORDING_KEY, (F.col("age") <= test_size).alias("is_test")
    )
    return join_lookup(df, materialize(assignments), RECORDING_KEY)


def assign_camera_folds(df: DataFrame, num_folds: int) -> DataFrame:
    """Add ``fold``, assigning cameras to folds round-robin in ``camera_id`` order."""
    if num_folds < 2:
        raise InputError(f"Cross-validation needs at least 2 folds, not {num_folds}")
    cameras = with_rank(df.select("camera_id").distinct(), "number", [], ["camera_id"])
    fold = ((F.col("number") - 1) % num_folds).cast("int")
    return join_lookup(
        df, materialize(cameras.select("camera_id", fold.alias("fold"))), "camera_id"
    )
