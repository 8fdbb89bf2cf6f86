"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is r times its word count, it first contributes floor(r) full copies of every
document. The remainder is sampled without replacement: each document gets a uniform random value
u and is ranked by the odds of u divided by the odds of its inclusion probability, and the lowest
ranks are selected. Like the targets, the sample size is measured in words, so the sample deviates
from it by at most half a document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.llm.ordering import with_exclusive_running_total
from caselake.llm.words import WORD_PATTERN, sanitize_text
from caselake.operators.lookup import materialize_lookup, join_null_safe
from caselake.session import create_local_df
from caselake.storage import materialize

_MIX_COLUMNS = ("size", "source_size", "target", "copies")


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    `weights` maps sources to weights, and unlisted sources get 0. A sequence is instead assigned
    cyclically to the sources in code point order, nulls last. The total word budget is `volume`
    times the corpus word count. Each source is capped at `max_copies` times its own word count,
    and any excess is redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0 or self.max_copies < 1:
            raise ValueError(
                "expected weights and a volume of at least 0, and at least one copy"
            )


def plan_mix(
    documents: DataFrame,
    config: MixConfig,
    priority: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add `size` (word count), per-source `source_size` and `target`, and the `copies` to emit.

    Within a source, inclusion probabilities are proportional to `priority` (e.g. a quality score)
    and capped at 1. The default, ln(2 + size), slightly downweights very short documents. Rows
    with a null or non-positive priority rank last.

    A null source is treated as its own source. Null, empty and blank texts have size 0 and are
    never selected, and long texts are never truncated. Random values are hashes of the id, text
    and seed, so results are deterministic, and rows that match on all three tie and are selected
    together. All rows are preserved, and existing columns with the four output names are
    overwritten. `documents` is scanned twice.
    """
    text = sanitize_text(text_column)
    random_bits = F.shiftrightunsigned(
        F.xxhash64(id_column, text, F.lit(config.seed)), 12
    )
    rows = documents.select(
        F.struct("*").dropFields(*_MIX_COLUMNS).alias("document"),
        F.col(source_column).cast("string").alias("source"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("size"),
        ((random_bits + 0.5) / 2**52).alias("draw"),
        (F.lit(None) if priority is None else priority)
        .cast("double")
        .alias("priority"),
    )
    raw_priority = (
        F.log(F.col("size") + 2)
        if priority is None
        else F.nanvl("priority", F.lit(0.0))
    )
    rows = rows.withColumn("priority", F.greatest(raw_priority, F.lit(1e-12)))

    doc_stats = materialize(rows.drop("document"))
    sources = _with_targets(doc_stats, config)
    cutoffs = _compute_rank_cutoffs(
        join_null_safe(doc_stats.filter(F.col("size") > 0), sources, ["source"])
    )
    with_cutoffs = join_null_safe(
        join_null_safe(rows, sources, ["source"]), cutoffs, ["source"]
    )
    is_sampled = F.coalesce(_pareto_rank() <= F.col("cutoff"), F.lit(False))
    copies = F.when(
        F.col("size") > 0, F.col("whole_copies") + is_sampled.cast("int")
    ).otherwise(0)
    return with_cutoffs.withColumn("copies", copies).select("document.*", *_MIX_COLUMNS)


def mix(documents: DataFrame, config: MixConfig, **options) -> DataFrame:
    """Run `plan_mix` and repeat each row `copies` times, keeping the added columns."""
    plan = plan_mix(documents, config, **options)
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return plan.select(F.struct("*").alias("row"), repeats).select("row.*")


def _with_targets(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with its word target, split into full copies and a sample size."""
    source_stats = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        # Sum as decimal so the result is exact and independent of row order.
        F.sum((F.col("size") * F.col("priority")).cast("decimal(38,12)")).alias("mass"),
    )
    sources = materialize(_with_weight(materialize(source_stats), config.weights))
    size = F.col("source_size")
    target = F.least(
        size * config.max_copies,
        F.col("weight") * _solve_words_per_weight(sources, config),
    )
    whole_copies = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    return materialize_lookup(
        sources.select(
            "source",
            "source_size",
            F.col("mass").cast("double"),
            target.alias("target"),
            whole_copies.cast("int").alias("whole_copies"),
            (target - whole_copies * size).alias("sample_size"),
        )
    )


def _with_weight(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [
            {"source": source, "weight": float(w)} for source, w in weights.items()
        ]
        lookup = create_local_df(
            sources.sparkSession, weight_rows, "source string, weight double"
        )
        return join_null_safe(sources, F.broadcast(lookup), ["source"]).fillna(
            {"weight": 0.0}
        )
    sort_key = F.struct(F.col("source").isNull().alias("unnamed"), "source")
    numbered = with_exclusive_running_total(sources, "number", F.lit(1), sort_key)
    cycle = F.array(*(F.lit(float(weight)) for weight in weights))
    return numbered.withColumn(
        "weight", cycle[(F.col("number") % len(weights)).cast("int")]
    )


def _solve_words_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Solve for the words per unit weight at which the capped targets sum to the word budget.

    Sources reach their caps in order of size-to-weight ratio. For each source, assuming that only
    the preceding sources are capped gives a lower bound on the solution. The bound is exact for
    one source, so the solution is the maximum.
    """
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    if not total_weight:
        return 0.0
    cap_order = F.struct(
        (F.col("source_size") / F.col("weight")).alias("ratio"), "source"
    )
    ordered = sources.filter(F.col("weight") > 0).select(
        "source", "source_size", "weight"
    )
    ordered = with_exclusive_running_total(
        ordered, "size_before", F.col("source_size"), cap_order
    )
    ordered = with_exclusive_running_total(
        ordered, "weight_before", F.col("weight"), cap_order
    )
    remaining_words = config.volume * total_words - config.max_copies * F.col(
        "size_before"
    )
    remaining_weight = F.greatest(total_weight - F.col("weight_before"), "weight")
    return ordered.agg(F.max(remaining_words / remaining_weight)).first()[0]


def _pareto_rank() -> Column:
    """Build the Pareto rank. An inclusion probability of 1 gives rank 0, and `draw` breaks ties."""
    draw = F.col("draw")
    probability = F.least(
        F.try_divide(F.col("priority") * F.col("sample_size"), "mass"), F.lit(1.0)
    )
    odds_ratio = F.try_divide(draw * (1 - probability), (1 - draw) * probability)
    return F.struct(odds_ratio.alias("odds"), draw)


def _compute_rank_cutoffs(candidates: DataFrame) -> DataFrame:
    """Return each source's highest rank whose documents bring the sample closer to its target."""
    ranked = (
        candidates.filter(F.col("sample_size") > 0)
        .groupBy("source", "sample_size", _pareto_rank().alias("rank"))
        .agg(F.sum("size").alias("size"))
    )
    cumulative = with_exclusive_running_total(
        ranked, "before", F.col("size"), F.col("rank"), F.col("source")
    )
    selected = cumulative.filter(
        F.col("before") + F.col("size") / 2 <= F.col("sample_size")
    )
    return materialize_lookup(
        selected.groupBy("source").agg(F.max("rank").alias("cutoff"))
    )
