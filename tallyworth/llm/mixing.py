"""Mix data sources to target weights with hierarchical token budgets, using only DataFrame operations.

A token budget is allocated top-down through a hierarchy, such as domain, language and source. Each node splits its
budget among its children by weight, capped at what each child's documents can supply. A child's excess is
redistributed to its siblings, and moves up to an ancestor's siblings only when the whole subtree is at capacity.

Each leaf then samples its documents in epochs, each with its own seeded order, until its budget is met. Only the
cutoff in the final epoch has to be computed, using ids and token counts. The texts are never sorted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    desc,
    element_at,
    expr,
    floor,
    least,
    lit,
    octet_length,
    posexplode,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from tallyworth.llm.documents import (
    identity_columns,
    pack_rows,
    sanitize_text,
    unpack_rows,
    word_count,
)
from tallyworth.operators.joins import MAX_BROADCAST_BYTES
from tallyworth.sources.scratch import materialize

UNKNOWN = "unknown"

# Approximate hash table overhead per leaf, excluding the names in its path.
_BYTES_PER_LEAF = 160


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture hierarchy.

    Attributes:
        column: The column that assigns a document to a node at this level. Nulls map to 'unknown'.
        weights: Node weights relative to their siblings, keyed by name or by the full path from the root as a tuple.
        groups: Optional mapping from column value to node name. If set, unmapped values become 'unknown'.
        default_weight: The weight of nodes not listed in ``weights``. A node with weight 0 gets no budget.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    groups: Mapping[str, str] = field(default_factory=dict)
    default_weight: float = 1.0

    def node(self) -> Column:
        value = col(self.column).cast("string")
        if self.groups:
            value = create_map(
                *(lit(name) for pair in self.groups.items() for name in pair)
            )[value]
        return coalesce(value, lit(UNKNOWN))

    def weight(self, path: Column) -> Column:
        def path_matches(name: str | tuple[str, ...]) -> Column:
            return (
                element_at(path, -1) == name
                if isinstance(name, str)
                else path == lit(list(name))
            )

        full_paths_first = sorted(self.weights, key=lambda name: isinstance(name, str))
        weight_cases = [
            when(path_matches(name), float(self.weights[name]))
            for name in full_paths_first
        ]
        return coalesce(*weight_cases, lit(float(self.default_weight)))


@dataclass(frozen=True)
class MixtureRecipe:
    """Configuration for a data mixture.

    Attributes:
        levels: The levels of the hierarchy, from root to leaf.
        total_tokens: The total token budget. Defaults to the token count of the corpus.
        max_epochs: The maximum number of passes over a leaf; may be fractional.
        seed: The random seed for the document order in each epoch.
        token_column: The column holding each document's token count. Defaults to counting words.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    max_epochs: float = 2.0
    seed: int = 0
    token_column: str | None = None

    def __post_init__(self) -> None:
        weights = [
            weight
            for level in self.levels
            for weight in (level.default_weight, *level.weights.values())
        ]
        if (
            not self.levels
            or min(*weights, self.max_epochs, self.total_tokens or 0) < 0
        ):
            raise ValueError(
                "a recipe needs a level, and its weights, epochs and budget cannot be negative"
            )


def _leaf_assignment_columns(recipe: MixtureRecipe) -> list[Column]:
    tokens = (
        col(recipe.token_column).cast("long")
        if recipe.token_column
        else word_count(sanitize_text())
    )
    return [
        array(*(level.node() for level in recipe.levels)).alias("leaf"),
        identity_columns()[1],
        tokens.alias("tokens"),
    ]


def _filter_nonempty_docs(docs: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    return docs.filter(
        col(recipe.token_column) > 0
        if recipe.token_column
        else sanitize_text().rlike(r"\S")
    )


def _allocate_budgets(doc_sizes: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    leaves = materialize(
        doc_sizes.groupBy("leaf").agg(
            count("*").alias("documents"), F.sum("tokens").alias("available")
        )
    )
    total = (
        leaves.agg(F.sum("available")).first()[0]
        if recipe.total_tokens is None
        else recipe.total_tokens
    )
    levels = list(enumerate(recipe.levels, start=1))
    has_positive_weight = (
        array_min(
            array(*(level.weight(F.slice("leaf", 1, depth)) for depth, level in levels))
        )
        > 0
    )
    eligible_leaves = leaves.filter(has_positive_weight).withColumn(
        "capacity", floor(col("available") * recipe.max_epochs)
    )

    # Water-filling: assuming the first k children to saturate are at capacity, `rate` is the budget per unit of weight
    # for the others. Only the correct k uses the whole budget, so the correct rate is the maximum over all k.
    capacity = col("capacity")
    weight = col("weight")
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(capacity / weight, "node")
    preceding_capacity = (
        F.sum(capacity).over(asc_window.rowsBetween(Window.unboundedPreceding, 0))
        - capacity
    )
    desc_window = sibling_window.orderBy((capacity / weight).desc(), desc("node"))
    rate = (col("budget") - preceding_capacity) / F.sum(weight).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )

    parents = None
    for depth, level in levels:
        nodes = eligible_leaves.groupBy(F.slice("leaf", 1, depth).alias("node")).agg(
            F.sum(capacity).alias("capacity")
        )
        nodes = nodes.withColumns(
            {
                "parent": F.slice("node", 1, depth - 1),
                "weight": level.weight(col("node")),
            }
        )
        nodes = (
            nodes.join(parents, "parent")
            if depth > 1
            else nodes.withColumn("budget", lit(float(total or 0)))
        )
        allocation = least(capacity, weight * F.max("rate").over(sibling_window))
        parents = (
            nodes.withColumn("rate", rate)
            .select("node", allocation)
            .toDF("parent", "budget")
        )

    budgets = leaves.join(parents.toDF("leaf", "budget"), "leaf", "left")
    return materialize(
        budgets.withColumn("budget", coalesce(F.round("budget").cast("long"), lit(0)))
    )


def _join_per_leaf(rows: DataFrame, leaf_lookup: DataFrame) -> DataFrame:
    """Join a materialized per-leaf lookup: broadcast it if small, else sort-merge so skewed partitions can be split."""
    estimated_bytes = (
        leaf_lookup.agg(
            F.sum(octet_length(array_join("leaf", "")) + _BYTES_PER_LEAF)
        ).first()[0]
        or 0
    )
    return rows.join(
        (
            broadcast(leaf_lookup)
            if estimated_bytes <= MAX_BROADCAST_BYTES
            else leaf_lookup.hint("merge")
        ),
        "leaf",
    )


def _epoch_sort_key(recipe: MixtureRecipe, epoch: str) -> Column:
    """Return a seeded, non-negative sort key that orders documents within an epoch."""
    return shiftrightunsigned(
        xxhash64(lit(recipe.seed), col(epoch).cast("long"), "key"), 1
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Per leaf, find the ``order_col`` group where cumulative tokens reach ``rest``, and the budget left at its start."""
    totals = df.groupBy("leaf", "rest", order_col).agg(F.sum("tokens").alias("tokens"))
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - col("tokens")
    remaining = totals.withColumn("rest", col("rest") - preceding_tokens)
    return remaining.filter(col("rest").between(1, col("tokens"))).select(
        "leaf", order_col, "rest"
    )


def _build_sampling_plan(doc_sizes: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Compute each leaf's ``whole_epochs`` and ``last_draw``, the cutoff sort key of its partial epoch, if any.

    A leaf's n documents are bucketed into about sqrt(n) sort key ranges. The token totals per range identify the
    range that contains the cutoff, and only that range is sorted, so no task sorts more than about sqrt(n) rows.
    """
    epochs = _allocate_budgets(doc_sizes, recipe).select(
        "leaf",
        expr("budget div available").alias("whole_epochs"),
        (col("budget") % col("available")).alias("rest"),
        ceil(sqrt("documents")).alias("stretches"),
    )
    keyed_docs = _join_per_leaf(doc_sizes, epochs).withColumn(
        "last_draw", _epoch_sort_key(recipe, "whole_epochs")
    )
    keyed_docs = keyed_docs.withColumn(
        "stretch", floor(col("last_draw") / 2.0**63 * col("stretches"))
    )
    cutoff_ranges = _find_budget_cutoff(keyed_docs, "stretch")
    cutoff_keys = _find_budget_cutoff(
        keyed_docs.drop("rest").join(cutoff_ranges, ["leaf", "stretch"]), "last_draw"
    )
    return materialize(
        epochs.join(cutoff_keys, "leaf", "left").select(
            "leaf", "whole_epochs", "last_draw"
        )
    )


def compute_leaf_budgets(docs: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Return, per ``leaf``, the ``documents`` count, ``available`` tokens and ``budget`` used by ``build_mixture``."""
    return _allocate_budgets(
        _filter_nonempty_docs(docs, recipe).select(_leaf_assignment_columns(recipe)),
        recipe,
    )


def build_mixture(docs: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Sample documents according to the recipe, returning one row per sampled document and epoch.

    Adds ``leaf`` (the path from the root), ``n_tokens``, the zero-based ``epoch``, and ``draw`` (the sort key within
    a leaf and epoch). Documents are never truncated, so the last one may exceed a leaf's budget. Documents with no
    tokens are excluded. Duplicate rows each count towards the budget and are included or excluded together. If the
    corpus cannot fill the budget, every leaf with positive weights along its path is sampled ``max_epochs`` times.
    """
    nonempty_docs = _filter_nonempty_docs(docs, recipe)
    plan = _build_sampling_plan(
        materialize(nonempty_docs.select(_leaf_assignment_columns(recipe))), recipe
    )
    extra_epoch = when(
        _epoch_sort_key(recipe, "whole_epochs") <= col("last_draw"), 1
    ).otherwise(0)
    repetitions = array_repeat(
        lit(True), (col("whole_epochs") + extra_epoch).cast("int")
    )
    rows = _join_per_leaf(
        pack_rows(nonempty_docs, *_leaf_assignment_columns(recipe)), plan
    )
    return unpack_rows(
        rows.select("*", posexplode(repetitions).alias("epoch", "is_read")),
        leaf=col("leaf"),
        n_tokens=col("tokens"),
        epoch=col("epoch"),
        draw=_epoch_sort_key(recipe, "epoch"),
    )
