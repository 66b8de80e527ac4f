"""Stock gaps, the input shared by all planners: a store's excess or shortage of a product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.cluster import get_num_partitions
from shelfshift.functions import bloom, columns
from shelfshift.sources.tables import ROUTE_KEY

# A product's needs are salted into blocks of about this size, so no single task builds all its source-need pairs.
NEEDS_PER_BLOCK = 100

# Size in words of the Bloom filter of tradable products, which bounds the broadcast size. Up to 2 million
# products, the false positive rate is about 5% or less; beyond that, it keeps rising.
BLOOM_FILTER_WORDS = 1 << 18

# The rule-based planner's sort orders for a product's needs and for the sources that can reach each need.
NEED_ORDER = ["-need", "to_store_id"]
SOURCE_ORDER = ["distance_km IS NULL", "distance_km", "-excess", "from_store_id"]


def get_open_gaps(items: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return items with positive `excess_units` (`is_source`) or `needed_units`, with the amount as `gap_units`."""
    return items.filter("excess_units > 0 OR needed_units > 0").select(
        *scope,
        "product_id",
        "store_id",
        *columns(
            is_source="excess_units > 0",
            gap_units="greatest(excess_units, needed_units)",
        ),
    )


def select_sources(gaps: DataFrame) -> DataFrame:
    """Select the gaps with excess stock, as `from_store_id` and `excess`."""
    column_mapping = {"store_id": "from_store_id", "gap_units": "excess"}
    return gaps.filter("is_source").drop("is_source").withColumnsRenamed(column_mapping)


def select_needs(gaps: DataFrame) -> DataFrame:
    """Select the gaps with a shortage, as `to_store_id` and `need`."""
    column_mapping = {"store_id": "to_store_id", "gap_units": "need"}
    return (
        gaps.filter("NOT is_source")
        .drop("is_source")
        .withColumnsRenamed(column_mapping)
    )


def prefilter_tradable_gaps(
    gaps: DataFrame, words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return all tradable gaps plus a few false positives. The input is scanned twice but not shuffled.

    One pass builds a Bloom filter of the products with excess and one of those with need, and intersects them.
    """
    word_index = bloom.word("product_id", words)
    bit_mask = bloom.bits("product_id")
    intersection = (
        f"bit_or(IF(is_source, {bit_mask}, 0)) & bit_or(IF(is_source, 0, {bit_mask}))"
    )
    bloom_filter = (
        gaps.groupBy(*columns(filter_word=word_index))
        .agg(*columns(filter_bits=intersection))
        .filter("filter_bits != 0")
    )
    join_condition = F.expr(
        f"{word_index} = filter_word AND {bloom.might_hold('filter_bits', 'product_id')}"
    )
    return gaps.join(F.broadcast(bloom_filter), join_condition, "left_semi")


def filter_tradable_gaps(gaps: DataFrame, words: int = BLOOM_FILTER_WORDS) -> DataFrame:
    """Keep the gaps of products with excess in one store and a shortage in another. Materialize `gaps` first."""
    product_window = "OVER (PARTITION BY product_id)"
    is_tradable = columns(
        both_sides=f"min(is_source) {product_window} != max(is_source) {product_window}"
    )
    # Repartition here rather than later: this shuffle must not be coalesced when a downstream search reuses it.
    repartitioned = prefilter_tradable_gaps(gaps, words).repartition(
        get_num_partitions(gaps.sparkSession), "product_id"
    )
    return (
        repartitioned.select("*", *is_tradable).filter("both_sides").drop("both_sides")
    )


def along_routes(
    sources: DataFrame, needs: DataFrame, routes: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join `sources` to `needs` for the same product, keeping the pairs that have a route in `routes`.

    Joining on product first avoids generating rows for stores with no excess to send.
    """
    product_key = [*scope, "product_id"]
    num_blocks = f"ceil(count(*) OVER (PARTITION BY {', '.join(product_key)}) / {NEEDS_PER_BLOCK})"
    needs = needs.select(
        "*", *columns(block=f"pmod(xxhash64(to_store_id), {num_blocks})")
    )
    sources = sources.join(needs.select(*product_key, "block").distinct(), product_key)
    num_partitions = get_num_partitions(needs.sparkSession)
    needs, sources = (
        df.repartition(num_partitions, *product_key, "block") for df in (needs, sources)
    )
    pairs = needs.join(sources.hint("merge"), [*product_key, "block"]).drop("block")
    return pairs.join(routes, [*scope, *ROUTE_KEY])
