"""Distributed gradient boosting with squared-error loss. Trees are trained strictly sequentially.

Examples are binned map-side, and only the serialized blocks are shuffled into shards of bounded size. For each
tree level, every shard computes partial histograms, which are merged to choose the splits. If the cluster can hold
all shards of a fit at once, they process the levels synchronously in a single barrier stage. Otherwise each level
takes one Spark pass, shared by all folds. If no fit needs more than one shard, there is nothing to merge and each
task trains independently. Histogram sums are exact, so the model does not depend on the number of shards.
"""

import math
from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote, urlparse

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, get, lit, percentile_approx, split

from panelcast.functions.names import quote_identifier
from panelcast.functions.reshape import stack_records
from panelcast.models import histograms, lockstep
from panelcast.models.histograms import BLOCK_SCHEMA, TREES_SCHEMA, Binning, Booster
from panelcast.models.targets import FitSpec
from panelcast.models.trees import Tree, TreeModel, TreeSettings
from panelcast.operators.joins import get_max_parallelism
from panelcast.operators.labels import EXAMPLE_KEY, WEIGHT, label_column_name
from panelcast.sources import files
from panelcast.workspace import (
    CODEGEN_LIMIT_SETTINGS,
    session_settings,
    ensure_checkpoint_dir,
)

# Number of quantiles, computed over all training rows, from which a feature's bin edges are chosen.
EDGE_CANDIDATES = 1_024

# Spark's quantile sketch has a high per-value cost, so tasks downsample large fits first. At least OUTLINE_ROWS
# values are kept per feature, each representing at most MAX_STRIDE consecutive ranks.
OUTLINE_ROWS, MAX_STRIDE = 32_768, 128

# Roughly the shard size at which aggregating a level starts to take longer than scheduling its job.
SHARD_ROWS_SETTING = "spark.panelcast.shardRows"
DEFAULT_SHARD_ROWS = 500_000

# Shards may shrink to this size when cores would otherwise be idle.
MIN_SHARD_ROWS = 50_000

# A barrier task keeps at most this many shards' worth of rows in memory: 140 MB with the default features.
SHARDS_PER_SLOT = 4

# Maximum number of shards whose histograms are merged by one task or collected to the driver.
MERGE_FAN_IN = 32

# Completed trees are reapplied on every pass until the cached residuals are updated. Shards are periodically
# checkpointed to shared storage to limit recomputation after an executor is lost.
TREES_PER_CACHE, TREES_PER_CHECKPOINT = 5, 50

# A fit's weighted sum of absolute labels spans this many bits of the quantization grid, leaving headroom in a double.
GRID_BITS = 46


def fit_tree_models(
    examples_df: DataFrame, fits: Sequence[FitSpec], settings: TreeSettings
) -> list[TreeModel]:
    """Train all ``fits`` together. Rows are sampled by key, so sampling is deterministic across task retries."""
    if not fits:
        return []
    with session_settings(examples_df.sparkSession, CODEGEN_LIMIT_SETTINGS):
        return _fit_batch(examples_df, fits, settings)


def _fit_batch(
    examples_df: DataFrame, fits: Sequence[FitSpec], settings: TreeSettings
) -> list[TreeModel]:
    columns = list(
        dict.fromkeys(column for fit in fits for column in _get_fit_expressions(fit))
    )
    indices_by_fit = [
        list(map(columns.index, _get_fit_expressions(fit))) for fit in fits
    ]
    values_df = examples_df.selectExpr(
        f"{EXAMPLE_KEY} AS key", f"array({', '.join(columns)}) AS numbers"
    )
    label_stats = _compute_label_stats(
        _expand_rows_by_fit(examples_df, fits, "label"), fits
    )
    binnings = []
    boosters = []
    sizes = [stats["size"] for stats in label_stats]
    strides = [min(max(size // OUTLINE_ROWS, 1), MAX_STRIDE) for size in sizes]
    if max(strides) > 1:
        inputs_df = values_df.mapInArrow(
            partial(histograms.sketch_features, indices_by_fit, strides),
            "fit INT, inputs ARRAY<DOUBLE>",
        )
    else:
        inputs_df = _expand_rows_by_fit(examples_df, fits, "inputs")
    for column_indices, stats, fit_quantiles in zip(
        indices_by_fit, label_stats, _compute_quantiles(inputs_df, fits)
    ):
        edges = np.array(
            [
                _choose_bin_edges(np.array(values), settings.max_bins)
                for values in fit_quantiles
                if values
            ]
        )
        binnings.append(Binning(column_indices, edges, stats["mean"]))
        boosters.append(
            Booster(
                settings, len(edges), 2.0 ** (math.frexp(stats["mass"])[1] - GRID_BITS)
            )
        )

    shard_rows = int(
        examples_df.sparkSession.conf.get(SHARD_ROWS_SETTING, str(DEFAULT_SHARD_ROWS))
    )
    if max(sizes) > shard_rows:
        _grow_across_shards(values_df, binnings, sizes, boosters, shard_rows)
    else:
        _grow_within_shards(_build_binned_blocks(values_df, binnings), boosters)
    return list(map(_build_model, fits, binnings, boosters))


def _get_fit_expressions(fit: FitSpec) -> list[str]:
    """Return the SQL expressions for a fit's weight, label and features."""
    column_names = (label_column_name(fit.target.name), *fit.target.features)
    return [
        f"double(if({fit.where}, {WEIGHT}, 0))",
        *map(quote_identifier, column_names),
    ]


def _expand_rows_by_fit(
    examples_df: DataFrame, fits: Sequence[FitSpec], value_col: str
) -> DataFrame:
    """Return one row per example and ``fit`` that uses it, with ``weight`` and ``value_col`` ('label' or 'inputs')."""
    records = (
        {
            "fit": str(fit_idx),
            "weight": weight,
            "label": label,
            "inputs": f"array({', '.join(inputs)})",
        }
        for fit_idx, (weight, label, *inputs) in enumerate(
            map(_get_fit_expressions, fits)
        )
    )
    projected = (
        {name: record[name] for name in ("fit", "weight", value_col)}
        for record in records
    )
    return stack_records(
        examples_df.coalesce(get_max_parallelism(examples_df)), projected
    ).filter("weight > 0")


def _compute_quantiles(rows: DataFrame, fits: Sequence[FitSpec]) -> list[list]:
    """Compute approximate quantiles of every feature for each fit."""
    probs = split(
        lit(" ".join(map(str, np.arange(EDGE_CANDIDATES) / EDGE_CANDIDATES))), " "
    ).cast("array<double>")
    feature_indices = range(max(len(fit.target.features) for fit in fits))
    quantiles = (
        percentile_approx(get("inputs", i), probs, 4 * EDGE_CANDIDATES)
        for i in feature_indices
    )
    quantiles_df = (
        rows.coalesce(get_max_parallelism(rows))
        .groupBy("fit")
        .agg(array(*quantiles).alias("quantiles"))
    )
    return quantiles_df.toArrow().sort_by("fit")["quantiles"].to_pylist()


def _compute_label_stats(rows: DataFrame, fits: Sequence[FitSpec]) -> list[dict]:
    """Compute each fit's row count, weighted label mean and weighted sum of absolute labels."""
    stats_df = rows.groupBy("fit").agg(
        expr("count(*) AS size"),
        expr("sum(weight * label) / sum(weight) AS mean"),
        expr("sum(weight * abs(label)) AS mass"),
    )
    stats_by_fit = {stats["fit"]: stats for stats in stats_df.toArrow().to_pylist()}
    for fit_idx, fit in enumerate(fits):
        if fit_idx not in stats_by_fit:
            raise ValueError(f"There are no training rows for {fit.target.name}")
    return [stats_by_fit[fit_idx] for fit_idx in range(len(fits))]


def _choose_bin_edges(quantiles: np.ndarray, max_bins: int) -> np.ndarray:
    """Blend equal-frequency and equal-width binning to resolve long tails without wasting bins on ties."""
    cumulative_distance = np.append(0.0, np.sqrt(np.abs(np.diff(quantiles))).cumsum())
    cut_points = np.linspace(0.0, cumulative_distance[-1], max_bins - 1)
    return np.append(
        quantiles[np.searchsorted(cumulative_distance, cut_points)], np.inf
    )


def _build_binned_blocks(numbers: DataFrame, binnings: Sequence[Binning]) -> DataFrame:
    return numbers.mapInArrow(partial(histograms.bin_rows, binnings), BLOCK_SCHEMA)


def _grow_across_shards(
    numbers: DataFrame,
    binnings: Sequence[Binning],
    sizes: Sequence[int],
    boosters: Sequence[Booster],
    shard_rows: int,
) -> None:
    """Train as many fits per barrier stage as capacity allows. Oversized fits use one Spark pass per level."""
    slots = _barrier_slots(numbers.sparkSession)
    capacity = slots * SHARDS_PER_SLOT * shard_rows
    for group in _group_fits_by_size(sizes, capacity):
        group_binnings, group_sizes, group_boosters = (
            [seq[i] for i in group] for seq in (binnings, sizes, boosters)
        )
        blocks_df = _build_binned_blocks(numbers, group_binnings)
        total_rows = sum(group_sizes)
        if total_rows <= capacity:
            _grow_in_step(
                numbers.sparkSession,
                _build_shards(blocks_df, group_sizes, shard_rows, slots),
                group_boosters,
            )
        else:
            _grow_in_passes(
                _build_shards(blocks_df, group_sizes, shard_rows),
                total_rows,
                group_boosters,
                group_boosters[0].settings,
            )


def _barrier_slots(spark: SparkSession) -> int:
    """Return the number of barrier task slots, or 0 without static allocation and a mounted checkpoint directory."""
    is_dynamic = (
        spark.sparkContext.getConf()
        .get("spark.dynamicAllocation.enabled", "false")
        .lower()
        == "true"
    )
    if (
        is_dynamic
        or urlparse(files.full_uri(spark, ensure_checkpoint_dir(spark))).scheme
        != "file"
    ):
        return 0
    # Default parallelism can be set to any value, and a barrier stage with more tasks than slots would never start.
    jvm_context = spark.sparkContext._jsc.sc()
    return jvm_context.maxNumConcurrentTasks(
        jvm_context.resourceProfileManager().defaultResourceProfile()
    )


def _group_fits_by_size(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack fit indices into groups of at most ``capacity`` rows, plus one group for all oversized fits."""
    groups: list[list[int]] = []
    for fit_idx in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        candidates = (
            group
            for group in groups
            if sizes[fit_idx] > capacity
            or sum(sizes[i] for i in (*group, fit_idx)) <= capacity
        )
        if group := next(candidates, None):
            group.append(fit_idx)
        else:
            groups.append([fit_idx])
    return groups


def _build_shards(
    blocks_df: DataFrame,
    sizes: Sequence[int],
    shard_rows: int,
    max_shards: float = math.inf,
) -> RDD:
    """Range-partition blocks in fit order into balanced shards, so each shard emits histograms for only a few fits.

    Returns an RDD because training runs many short passes, where query planning would cost more than execution.
    """
    total_rows = sum(sizes)
    cores = blocks_df.sparkSession.sparkContext.defaultParallelism
    min_shards = math.ceil(total_rows / shard_rows)
    n_shards = min(
        max(
            min_shards,
            min(math.ceil(min_shards / cores) * cores, total_rows // MIN_SHARD_ROWS),
        ),
        max_shards,
    )
    fit_offset, fit_size = (
        lit(list(map(float, seq)))[col("fit")]
        for seq in (np.cumsum([0, *sizes]), sizes)
    )
    shard_id = ((fit_offset + col("place") * fit_size) * (n_shards / total_rows)).cast(
        "int"
    )
    ensure_checkpoint_dir(blocks_df.sparkSession)
    return (
        blocks_df.repartitionById(n_shards, shard_id)
        .sortWithinPartitions("fit")
        .drop("place")
        .rdd.map(tuple)
    )


def _grow_in_step(
    spark: SparkSession, shards: RDD, boosters: Sequence[Booster]
) -> None:
    temp_dir = files.TemporaryFolder(spark, ensure_checkpoint_dir(spark))
    try:
        shared_dir = unquote(urlparse(files.full_uri(spark, temp_dir.path)).path)
        _update_boosters(
            boosters,
            shards.barrier()
            .mapPartitions(partial(lockstep.grow_trees, shared_dir, boosters))
            .collect(),
        )
    finally:
        temp_dir.release()


def _grow_in_passes(
    shards: RDD, n_rows: int, boosters: Sequence[Booster], settings: TreeSettings
) -> None:
    cached_rdds = []
    shard_rows = n_rows // shards.getNumPartitions()
    try:
        for n_applied in range(0, settings.n_trees, TREES_PER_CACHE):
            if n_applied:
                trees = [booster.trees[-TREES_PER_CACHE:] for booster in boosters]
                shards = shards.mapPartitions(partial(histograms.apply_trees, trees))
            cached_rdds.append(shards.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if n_applied % TREES_PER_CHECKPOINT == 0:
                shards.checkpoint()
            for _ in range(
                min(TREES_PER_CACHE, settings.n_trees - n_applied) * settings.max_depth
            ):
                trees, levels = zip(
                    *(
                        (booster.trees[n_applied:], booster.level)
                        for booster in boosters
                    )
                )
                sums = shards.mapPartitions(
                    partial(
                        histograms.compute_level_histograms,
                        trees,
                        levels,
                        settings,
                        shard_rows,
                    )
                )
                for fit_idx, merged_sums in _collect_sums(sums):
                    boosters[fit_idx].split(merged_sums)
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
    finally:
        for rdd in reversed(cached_rdds):
            rdd.unpersist()


def _collect_sums(sums: RDD) -> list[tuple[int, np.ndarray]]:
    fan_in = MERGE_FAN_IN
    while (n_partitions := sums.getNumPartitions()) > fan_in:
        keyed_sums = sums.mapPartitionsWithIndex(
            lambda index, items: ((index // fan_in, item) for item in items)
        )
        sums = (
            keyed_sums.partitionBy(math.ceil(n_partitions / fan_in), int)
            .values()
            .mapPartitions(histograms.merge_sums)
        )
    return histograms.merge_sums(sums.collect())


def _grow_within_shards(blocks_df: DataFrame, boosters: Sequence[Booster]) -> None:
    shards_df = blocks_df.drop("place").repartitionById(len(boosters), "fit")
    _update_boosters(
        boosters,
        shards_df.mapInArrow(
            partial(histograms.grow_single_shard, boosters), TREES_SCHEMA
        ).collect(),
    )


def _update_boosters(boosters: Sequence[Booster], results: Sequence[tuple]) -> None:
    for fit_idx, gains, trees in results:
        boosters[fit_idx].gains, boosters[fit_idx].trees = np.array(gains), [
            Tree(*map(np.array, tree)) for tree in trees
        ]


def _build_model(fit: FitSpec, binning: Binning, booster: Booster) -> TreeModel:
    """Build the final model, converting split thresholds from bin indices to feature values."""
    trees = tuple(
        tree._replace(cuts=binning.edges[tree.features, tree.cuts])
        for tree in booster.trees
    )
    return TreeModel(
        fit.target.features, binning.mean, trees, tuple(booster.gains.tolist())
    )
