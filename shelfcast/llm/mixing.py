"""Mixing sources to target weights by entropy balancing (Hainmueller 2012).

Each document gets a sampling rate, its expected number of copies. The rates minimise the
token-weighted relative entropy to their priors, subject to the token constraints. The solution is
an exponential tilt, `prior * exp(source tilt + stratum tilt)`, capped at the maximum number of
copies. The tilts minimise the convex dual: Spark aggregates its value, gradient and Hessian over
all documents, and Newton's method runs on the driver.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    broadcast,
    col,
    desc,
    exp,
    floor,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm.corpus import documents, word_count
from shelfcast.llm.skew import with_prefix_sum
from shelfcast.sources.scratch import materialize

# The settings table has one row per source and is broadcast, so more sources raise an error.
MAX_SOURCES = 1_000_000
# The largest strata get a constraint each, and all others share one.
MAX_DISTINCT_STRATA = 31
# A stratum may miss its target by this fraction per unit of tilt, so source targets take priority.
STRATUM_TOLERANCE = 0.1
# Large enough to saturate any rate at its cap, or at zero when negated.
MAX_TILT = 1500.0
TOLERANCE, MAX_PASSES, MAX_STEP = 1e-6, 60, 2.0
DOCUMENTS_PER_SLICE = 200_000
MIN_SLICES = 256

log = logging.getLogger(__name__)

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_copies: int = 4,
    size: Column | None = None,
    prior: Column | None = None,
    hold_shares_of: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample so that sources match their `weights`.

    The token budget, `total_share` times the total token count, is split across sources by weight.
    Each target is capped at `max_copies` times its source's size, and the excess is redistributed.
    `weights` maps sources to weights (0 if absent), or is called with all sources in code point
    order, null last. `size` is the token count, defaulting to the word count. A positive `prior`
    weights documents within their source. The strata given by `hold_shares_of`, such as languages,
    keep their token shares as far as the source targets allow.

    Returns `doc_id`, `source`, `size`, `source_size`, `target`, `rate`, `copies` and `taken`
    (copies times size). Each source is within half a document of its target, and the result is
    deterministic for a given `seed`.

    Null is a valid source and stratum. Null or empty text has size 0, and a prior that is null or
    not a positive number defaults to 1. Duplicate ids and extra columns are handled as in
    `shelfcast.llm.corpus`. Empty input returns no rows.
    """
    if max_copies < 1 or total_share < 0:
        raise ValueError("max_copies is at least 1, and total_share is not negative")
    df = materialize(_with_sizes(docs, size, prior, hold_shares_of), "sizes")
    source_names, source_sizes, prior_sizes = _collect_source_totals(df)
    source_weights = (
        weights(source_names)
        if callable(weights)
        else [weights.get(name, 0) for name in source_names]
    )
    caps = max_copies * source_sizes.astype(float)
    targets = allocate_with_caps(
        total_share * source_sizes.sum(), np.array(source_weights, float), caps
    )

    settings = {
        "name": pa.array(source_names, pa.string()),
        "source_size": source_sizes,
        "target": targets,
    }
    source_lookup = _build_index_lookup(df, "source_no", settings)
    df = df.join(source_lookup, col("source").eqNullSafe(col("name"))).drop("name")
    df, stratum_sizes = _with_strata(df)
    stratum_targets = stratum_sizes * (targets.sum() / max(source_sizes.sum(), 1))

    is_free = (targets > 0) & (targets < caps)
    initial_tilts = np.where(targets > 0, MAX_TILT, -MAX_TILT)
    initial_tilts[is_free] = np.log(targets[is_free] / prior_sizes[is_free])
    dual = DualProblem(df, targets, stratum_targets, is_free, max_copies)
    tilts = dual.minimise(
        np.concatenate([initial_tilts, np.zeros(len(stratum_targets))])
    )
    return _round_sampling_rates(dual.with_rates(tilts), seed).select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies", "taken"
    )


def allocate_with_caps(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Split `total` by weight, capping each allocation and redistributing the excess if possible."""
    if (weights < 0).any():
        raise ValueError("Weights are not negative")
    is_capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum() or 1
        allocations = np.where(
            is_capped, caps, (total - caps[is_capped].sum()) * weights / uncapped_weight
        )
        if not (exceeds_cap := allocations > caps).any():
            return allocations
        is_capped |= exceeds_cap


class DualEvaluation(NamedTuple):
    """The dual objective's value, gradient and Newton step at a given set of tilts."""

    value: float
    gradient: np.ndarray
    step: np.ndarray


class DualProblem(NamedTuple):
    """The dual problem. Its variables are the source tilts followed by the stratum tilts."""

    rows: DataFrame
    targets: np.ndarray
    shares: np.ndarray
    free: np.ndarray
    max_copies: int

    def minimise(self, tilts: np.ndarray) -> np.ndarray:
        """Run Newton's method with backtracking line search. Each trial is one pass over the data."""
        tolerances = TOLERANCE * (np.concatenate([self.targets, self.shares]) + 1)
        current, step_size = self.at(tilts), 1.0
        for _ in range(MAX_PASSES):
            if (np.abs(current.gradient) <= tolerances).all():
                return tilts
            trial_tilts = tilts + step_size * current.step
            trial = self.at(trial_tilts)
            if trial.value <= current.value + 1e-12 * self.targets.sum():
                tilts = trial_tilts
                current = trial
                step_size = 1.0
            else:
                step_size /= 2
        log.warning(
            "The mix still misses a constraint by %g tokens",
            np.abs(current.gradient).max(),
        )
        return tilts

    def with_rates(self, tilts: np.ndarray) -> DataFrame:
        source_tilts, stratum_tilts = np.split(tilts, [len(self.targets)])
        df = self.rows.join(
            _build_index_lookup(self.rows, "source_no", {"tilt": source_tilts}),
            "source_no",
        )
        log_rate = (
            F.log("prior")
            + col("tilt")
            + lit(stratum_tilts.tolist())[col("stratum_no")]
        )
        rate = least(exp(log_rate), lit(float(self.max_copies)))
        return df.withColumns({"log_rate": log_rate, "rate": rate})

    def at(self, tilts: np.ndarray) -> DualEvaluation:
        tokens = col("size") * col("rate")
        log_excess = col("log_rate") - np.log(self.max_copies)
        # Above the cap a document's term is linear. Subtract MAX_TILT for saturated sources,
        # where it would only add a huge constant.
        constant = when(col("tilt") == MAX_TILT, MAX_TILT).otherwise(0)
        linear_term = greatest(log_excess, lit(0.0)) - constant
        totals = (
            self.with_rates(tilts)
            .groupBy("source_no", "stratum_no")
            .agg(
                F.sum(tokens * (1 + linear_term)),
                F.sum(tokens),
                F.sum(when(log_excess < 0, tokens).otherwise(0)),
            )
        )
        source, stratum, terms, expected_tokens, curvature = (
            c.to_numpy() for c in totals.toArrow().columns
        )
        source_tilts, stratum_tilts = np.split(tilts, [len(self.targets)])
        slack = STRATUM_TOLERANCE * self.shares + TOLERANCE
        value = terms.sum() - source_tilts @ (self.free * self.targets)
        value += stratum_tilts @ (slack * stratum_tilts / 2 - self.shares)
        source_grad = self.free * (
            np.bincount(source, expected_tokens, len(self.targets)) - self.targets
        )
        stratum_grad = (
            np.bincount(stratum, expected_tokens, len(slack))
            - self.shares
            + slack * stratum_tilts
        )

        # The Hessian's source block is diagonal, so only the strata need a linear solve.
        coupling = np.zeros((len(self.targets), len(slack)))
        coupling[source, stratum] = curvature
        diagonal = (
            np.maximum(coupling.sum(1), np.abs(source_grad) / MAX_STEP) + TOLERANCE
        )
        scaled_coupling = coupling / diagonal[:, None]
        schur_complement = (
            np.diag(coupling.sum(0) + slack) - coupling.T @ scaled_coupling
        )
        stratum_step = np.linalg.solve(
            schur_complement, scaled_coupling.T @ source_grad - stratum_grad
        )
        step = np.concatenate(
            [-source_grad / diagonal - scaled_coupling @ stratum_step, stratum_step]
        )
        step /= max(1, np.abs(step).max() / MAX_STEP)
        return DualEvaluation(value, np.concatenate([source_grad, stratum_grad]), step)


def _with_sizes(
    docs: DataFrame, size: Column | None, prior: Column | None, stratum: Column | None
) -> DataFrame:
    prior = lit(1.0) if prior is None else prior.cast("double")
    return documents(
        docs,
        source=col("source").cast("string"),
        size=(
            word_count("text") if size is None else greatest(size, lit(0)).cast("long")
        ),
        prior=when((prior > 0) & (prior < np.inf), prior).otherwise(1.0),
        stratum=(lit(None) if stratum is None else stratum).cast("string"),
    ).drop("text")


def _collect_source_totals(
    df: DataFrame,
) -> tuple[list[Source], np.ndarray, np.ndarray]:
    """Collect the sorted source names with their raw and prior-weighted token counts."""
    totals = df.groupBy("source").agg(F.sum("size"), F.sum(col("size") * col("prior")))
    table = totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
    if len(table) > MAX_SOURCES:
        raise ValueError(f"A mix has at most {MAX_SOURCES} sources")
    return table[0].to_pylist(), table[1].to_numpy(), table[2].to_numpy()


def _with_strata(df: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Index the largest strata from 1 and all others as 0, and count the tokens per index."""
    totals = (
        df.dropna(subset="stratum").groupBy("stratum").agg(F.sum("size").alias("size"))
    )
    largest = (
        totals.orderBy(desc("size"), "stratum").limit(MAX_DISTINCT_STRATA).collect()
    )
    names = lit([row.stratum for row in largest]).cast("array<string>")
    sizes = [row.size for row in largest]
    remaining_size = (df.agg(F.sum("size")).first()[0] or 0) - sum(sizes)
    stratum_index = zeroifnull(array_position(names, col("stratum")))
    return df.withColumn("stratum_no", stratum_index), np.array(
        [remaining_size, *sizes], float
    )


def _build_index_lookup(df: DataFrame, index_col: str, columns: dict) -> DataFrame:
    table = pa.table(columns)
    table = table.append_column(index_col, pa.array(np.arange(len(table))))
    return broadcast(df.sparkSession.createDataFrame(table))


def _round_sampling_rates(df: DataFrame, seed: int) -> DataFrame:
    """Round rates down, then round up in random order until each source reaches its target.

    The sort key is a uniform draw minus the fractional part of the rate. A cutoff at 0 would round
    each document up with probability equal to that fraction; the target shifts it only slightly.
    """
    base_copies = floor("rate")
    fraction = col("rate") - base_copies
    sort_key = pmod(xxhash64("doc_id", lit(seed)), 2**53) / 2**53 - F.round(fraction, 6)
    n_slices = max(MIN_SLICES, df.count() // DOCUMENTS_PER_SLICE)
    df = df.withColumns(
        {
            "turn": sort_key,
            "slice": floor(sort_key * n_slices),
            "on_offer": when(fraction > 0, col("size")).otherwise(0),
        }
    )
    base_totals = df.groupBy("source_no").agg(
        F.sum(base_copies * col("size")).alias("sure")
    )
    cumulative = with_prefix_sum(
        df, ["source_no"], "slice", ["turn", "doc_id"], "on_offer"
    )
    is_below_target = col("sure") + col("before") + col("size") / 2 <= col("target")
    copies = base_copies + ((fraction > 0) & is_below_target).cast("long")
    return cumulative.join(broadcast(base_totals), "source_no").withColumns(
        {"copies": copies, "taken": copies * col("size")}
    )
