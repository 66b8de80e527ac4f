"""Selection, crossover and mutation for plans of any size, implemented as joins and aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshift.cluster import materialize_small, run_concurrently
from shelfshift.functions import columns, draws
from shelfshift.operators.ranking import with_row_number
from shelfshift.plans import pricing
from shelfshift.plans.pricing import Routes
from shelfshift.plans.repair import allocate_in_order, repair_transfers, with_gap_limits
from shelfshift.settings import SEED, SettingError
from shelfshift.sources.tables import ROUTE_KEY

_TRANSFER_COLUMNS = ["transfer_id", *ROUTE_KEY, "product_id", "units"]
_MUTANT_KEY = ["plan_id", "kind"]


def run_tournaments(
    scored_plans: DataFrame, size: int = 3, seed: int = SEED
) -> DataFrame:
    """Run as many tournaments as there are plans. Each selects the lowest `fitness` among `size` sampled plans."""
    if size < 1:
        raise SettingError("A tournament needs at least one entrant.")
    plans = with_row_number(
        scored_plans.select("plan_id", "fitness"), ["plan_id"], name="slot"
    )
    entrants_expr = (
        f"explode({draws.sample_distinct_ints(size, 'population', seed, 'slot')})"
    )
    return (
        plans.withColumn("population", _count_subquery(plans))
        .select("slot", *columns(entrant=entrants_expr))
        .join(plans.withColumnRenamed("slot", "entrant"), "entrant")
        .groupBy("slot")
        .agg(
            *columns(
                entrants="sort_array(collect_list(plan_id))",
                winner_plan_id="min_by(plan_id, struct(fitness, plan_id))",
                winner_fitness="min(fitness)",
            )
        )
    )


def crossover(transfers: DataFrame, gaps: DataFrame, seed: int = SEED) -> DataFrame:
    """Pair plans in ID order, apply single-point crossover at a random `cut`, and repair both children."""
    numbered_transfers, parent_pairs = run_concurrently(
        transfers.sparkSession,
        lambda: with_row_number(
            transfers.select("plan_id", *_TRANSFER_COLUMNS),
            ["transfer_id"],
            per=["plan_id"],
            name="place",
        ),
        lambda: materialize_small(_pair_parents(transfers, seed)),
    )
    parents = parent_pairs.selectExpr(
        "*", "stack(2, parent_a, 1L, parent_b, 2L) AS (plan_id, own_child)"
    )
    child_key = ["parent_a", "child"]
    children = numbered_transfers.join(parents, "plan_id").selectExpr(
        *parent_pairs.columns,
        "IF(place <= cut, own_child, 3 - own_child) AS child",
        "place",
        *_TRANSFER_COLUMNS,
    )
    repaired = with_row_number(
        repair_transfers(children, gaps, per=child_key, order=["place"]),
        ["place"],
        per=child_key,
    )
    return repaired.select(
        "parent_a", "parent_b", "child", "cut", "position", *_TRANSFER_COLUMNS
    )


def mutate_plans(
    plans: DataFrame, gaps: DataFrame, routes: Routes, seed: int = SEED
) -> DataFrame:
    """Apply each kind of mutation to each feasible plan, then repair and score the result.

    A mutation affects a single product, so only that product's transfers are repaired again. The other
    products contribute their unchanged totals.
    """
    mutations = materialize_small(
        _apply_mutations(_pick_mutation_targets(plans, gaps, seed), gaps, seed)
    )
    mutation_keys = mutations.selectExpr(
        *_MUTANT_KEY, "product_id AS changed_product", "transfer_id AS changed_id"
    )
    product_transfers = plans.join(
        mutation_keys.withColumnRenamed("changed_product", "product_id"),
        ["plan_id", "product_id"],
    )
    affected = (
        product_transfers.filter("NOT transfer_id <=> changed_id")
        .select(*mutations.columns)
        .union(mutations)
    )
    repaired = allocate_in_order(
        with_gap_limits(affected, gaps),
        _MUTANT_KEY,
        ["transfer_id IS NULL", "transfer_id"],
    )
    baseline_fitness = pricing.fitness(plans, routes, ["plan_id", "product_id"]).join(
        mutation_keys, "plan_id"
    )
    totals = (
        pricing.fitness(repaired.filter("units > 0"), routes, _MUTANT_KEY)
        .unionByName(
            baseline_fitness.filter("product_id != changed_product"),
            allowMissingColumns=True,
        )
        .groupBy(*_MUTANT_KEY)
        .agg(*columns(transfers="sum(transfers)", fitness="sum(fitness)"))
    )
    return mutations.join(totals, _MUTANT_KEY)


def _count_subquery(df: DataFrame) -> Column:
    return df.agg(F.expr("count(*)")).scalar()


def _pair_parents(transfers: DataFrame, seed: int) -> DataFrame:
    """Pair consecutive plans and draw a crossover point per pair. An odd last plan is paired with the first."""
    lengths = transfers.groupBy("plan_id").agg(*columns(length="count(*)"))
    plans = with_row_number(lengths, ["plan_id"])
    cut_expr = draws.random_int(
        "greatest(least(length_a, length_b) - 1, 1)", seed, "parent_a", "parent_b"
    )
    return (
        plans.withColumn("population", _count_subquery(plans))
        .filter("position % 2 = 1")
        .selectExpr(
            "plan_id AS parent_a",
            "length AS length_a",
            "position % population + 1 AS position",
        )
        .join(
            plans.selectExpr("plan_id AS parent_b", "length AS length_b", "position"),
            "position",
        )
        .select("parent_a", "parent_b", *columns(cut=cut_expr))
    )


def _pick_mutation_targets(plans: DataFrame, gaps: DataFrame, seed: int) -> DataFrame:
    """Sample the transfer to mutate for each plan and mutation kind. For 'add', only the product is chosen here."""

    def sample_transfer_expr(kind: str) -> str:
        return f"min_by(struct('{kind}' AS kind, {', '.join(_TRANSFER_COLUMNS)}), {draws.random_key(seed, repr(kind), 'transfer_id')})"

    targets_expr = f"array({', '.join(map(sample_transfer_expr, ('quantity', 'remove', 'reroute')))})"
    per_plan = plans.groupBy("plan_id").agg(
        *columns(length="count(*)", picks=targets_expr)
    )
    product_flags = gaps.groupBy("product_id").agg(
        *columns(tradable="min(is_source) != max(is_source)")
    )
    products = with_row_number(
        product_flags.filter("tradable").select("product_id"), ["product_id"]
    )
    additions = (
        per_plan.withColumn("products", _count_subquery(products))
        .select(
            "plan_id",
            *columns(
                kind="'add'",
                position=draws.random_int("products", seed, "'add'", "plan_id"),
            ),
        )
        .join(products, "position")
        .drop("position")
    )
    return per_plan.selectExpr("plan_id", "length", "inline(picks)").unionByName(
        additions, allowMissingColumns=True
    )


def _apply_mutations(targets: DataFrame, gaps: DataFrame, seed: int) -> DataFrame:
    """Return the target transfers with their mutations applied."""
    # Each endpoint is the top-ranked store on that side (source or destination) for the product. The current store
    # ranks first if the endpoint is unchanged. Otherwise the others rank randomly and it is only a fallback.
    should_reassign = f"kind = 'add' OR (kind = 'reroute' AND is_source = ({draws.random_int('2', seed, 'plan_id', 'kind')} = 1))"
    is_current_store = "store_id <=> IF(is_source, from_store_id, to_store_id)"
    sort_key = f"struct(({is_current_store}) = ({should_reassign}), {draws.random_key(seed, 'plan_id', 'kind', 'store_id')})"
    endpoint_expr = f"min_by(struct(store_id, gap_units), {sort_key})"
    random_units = draws.random_int(
        "least(source.gap_units, target.gap_units)", seed, "'units'", "plan_id", "kind"
    )
    units_expr = f"""CASE WHEN kind IN ('quantity', 'add') THEN {random_units}
        WHEN kind = 'remove' AND length > 1 THEN 0 ELSE units END"""
    return (
        targets.join(gaps, "product_id")
        .groupBy(*_MUTANT_KEY, "length", "transfer_id", "product_id", "units")
        .agg(
            *columns(
                source=f"{endpoint_expr} FILTER (WHERE is_source)",
                target=f"{endpoint_expr} FILTER (WHERE NOT is_source)",
            )
        )
        .select(
            *_MUTANT_KEY,
            "transfer_id",
            *columns(from_store_id="source.store_id", to_store_id="target.store_id"),
            "product_id",
            *columns(units=units_expr),
        )
    )
