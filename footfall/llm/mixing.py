"""Sample sources according to target mixture weights, with exact word budgets."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import rechunk_batches
from footfall.llm.ordering import RangeSort, with_prefix_sums
from footfall.llm.tables import checkpoint_and_count, build_lookup
from footfall.llm.words import TokenizedTexts
from footfall.plans.workspace import materialize_with_metrics

# Maps a source's name and index to its weight. Sources are sorted by code point, nulls last.
Weights = Callable[[Column, Column], Column]

_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def weights_by_name(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources are excluded from the mixture."""
    return lambda source, _: F.coalesce(
        *(F.when(source.eqNullSafe(name), weight) for name, weight in weights.items()),
        F.lit(0)
    )


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign ``weights`` round-robin to the sources sorted by code point, nulls last."""
    return lambda _, index: F.lit(list(map(float, weights)))[index % len(weights)]


def plan_mixture(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each row of ``doc_id``, ``text`` and ``source``.

    The total budget is ``share`` times the corpus word count, allocated by ``weights``. Each source
    is capped at ``max_epochs`` times its own word count, and any excess is redistributed to the
    others by weight. Each source is read in seeded hash order for as many epochs as its target
    requires, and truncated at the word that reaches the rounded target.

    Returns the input row as the struct ``document``, with its ``size`` in words, ``source_size``,
    ``target`` and ``taken``. A null or blank text has size 0, null is treated as its own source,
    and duplicate rows count separately. Empty input returns an empty result.
    """
    sized_docs = documents.select(
        F.struct("*").alias("document"),
        "source",
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        F.arrow_udf(_count_words, "long")("text").alias("size"),
    )
    source_order = [F.isnull("source"), "source"]
    metadata, row_count = checkpoint_and_count(sized_docs.drop("document"))
    aggregations = [F.sum("size").alias("source_size"), F.count("*").alias("rows")]
    totals, source_count = checkpoint_and_count(
        metadata.groupBy("source").agg(*aggregations)
    )
    sums = {"place": F.lit(1), "source_start": F.col("source_size")}
    weight = F.greatest(
        weights(F.col("source"), F.col("place")).cast("double"), F.lit(0.0)
    )
    sources, metrics = materialize_with_metrics(
        with_prefix_sums(totals, source_order, sums, source_count).withColumn(
            "weight", weight
        ),
        words=F.sum("source_size"),
    )
    target = _allocate_budget(
        sources, share * (metrics["words"] or 0), max_epochs
    ).alias("target")
    targets = build_lookup(
        sources.select("source", "source_size", "source_start", target)
    )

    order = [*source_order, "draw", "size"]
    shuffled = RangeSort(metadata, order, {"before": F.col("size")}, row_count).apply(
        sized_docs
    )
    skewed_sources = sources.filter(F.col("rows") * 1000 > row_count)
    hot_keys = [row[0] for row in skewed_sources.select(F.xxhash64("source")).collect()]
    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    full_epochs = F.call_function("div", budget, epoch_size)
    remaining = budget % epoch_size - (F.col("before") - F.col("source_start"))
    sampled_words = full_epochs * F.col("size") + F.least(
        "size", F.greatest(remaining, F.lit(0))
    )
    return targets.join(shuffled, ["source"], hot=hot_keys).select(
        "document", "size", "source_size", "target", sampled_words.alias("taken")
    )


def apply_mixture_plan(plan: DataFrame) -> DataFrame:
    """Apply a `plan_mixture` result, emitting each document once per epoch that samples it.

    The document that exhausts a source's budget is truncated after the last sampled word. All other
    columns are unchanged. Documents without words are dropped.
    """
    remaining = F.explode(F.sequence("taken", F.lit(1), -F.col("size")))
    copies = plan.filter("taken > 0").select(
        "document", "size", remaining.alias("left")
    )
    text = F.col("document.text")
    max_words = F.col("left").cast("int")
    prefix = F.array_join(
        F.slice(F.split(text, F.lit(_WORD_END), max_words + 1), 1, max_words), ""
    )
    truncated = F.when(F.col("left") < F.col("size"), prefix).otherwise(text)
    return copies.select(
        F.col("document").withField("text", truncated).alias("row")
    ).select("row.*")


def _count_words(texts: pa.Array) -> pa.Array:
    batches = rechunk_batches([pa.record_batch({"text": texts})])
    return pa.array(
        np.concatenate(
            [np.diff(TokenizedTexts(batch["text"]).offsets) for batch in batches]
        )
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> Column:
    """Allocate the word budget across sources by water-filling.

    Raises the words per unit of weight until the budget is met or every weighted source is capped.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, prev_capped_count = 0.0, -1
    while True:
        is_capped = cap <= weight * level
        capped_count, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return F.least(cap, weight * level)
        level = max(level, (budget - (capped_words or 0)) / uncapped_weight)
        prev_capped_count = capped_count
