"""Build text reports as rows of `line_no` and `line_text`. Number formatting is locale-independent."""

from pyspark.sql import DataFrame

from shelfshift.functions import columns, literal, total
from shelfshift.operators import network

_GENERATED_AT_LINE = (
    "'Report Generated: ' || date_format(current_timestamp(), 'yyyy-MM-dd HH:mm:ss')"
)
_BLANK_LINE = "''"

# Sort keys for the output of `format_result_summary`, `format_transfer_summary` and `format_network_summary`.
LINE_ORDER = ["part", "entry", "line_no"]


def format_plan_lines(
    plans: DataFrame, name_expr: str = "'Plan ' || plan_id"
) -> DataFrame:
    """Format one paragraph per scored plan, using the SQL expression `name_expr` as its heading."""
    metric_lines = [
        "'Transfers Generated: ' || transfers",
        f"'Total Transport Cost: ' || {_format_money('total_cost')}",
        "'Total Units to Transfer: ' || format_number(total_units, 0)",
        "'Average Units per Transfer: ' || format_number(total_units / transfers, '0.0')",
        "'Inventory Improvement: ' || balanced_gain || ' items'",
    ]
    return _explode_lines(
        plans,
        f"IF(best_by_points, '[BEST] ', '') || {name_expr} || ':'",
        "IF(transfers > 0, 'Status: [OK] Completed Successfully', 'Status: [FAILED] No transfers generated')",
        *(f"IF(transfers > 0, {line}, NULL)" for line in metric_lines),
        plan_id="plan_id",
    )


def format_result_summary(
    plans: DataFrame, name_expr: str = "'Plan ' || plan_id"
) -> DataFrame:
    """Combine a title, the `format_plan_lines` output and a recommendation of the plan with the highest points score."""
    title = _explode_lines(
        _single_row_df(plans),
        *_format_heading("Stock rebalancing results"),
        _GENERATED_AT_LINE,
        _BLANK_LINE,
        part="1",
        entry="0L",
    )
    paragraphs = format_plan_lines(plans, name_expr).selectExpr(
        "2", "plan_id", "line_no", "line_text"
    )
    recommendation = _explode_lines(
        plans.filter("best_by_points"),
        _BLANK_LINE,
        *_format_heading("Recommendation"),
        f"'Recommended: ' || {name_expr}",
        "'Transfers: ' || transfers",
        f"'Total Cost: ' || {_format_money('total_cost')}",
        "'Total Units: ' || format_number(total_units, 0)",
        part="3",
        entry="0L",
    )
    return title.union(paragraphs).union(recommendation)


def format_executive_summary(summary: DataFrame) -> DataFrame:
    """Format the single-row executive summary as text, with a fallback message if no plan is recommended."""
    return _explode_lines(
        summary,
        *_format_heading("Executive summary"),
        _GENERATED_AT_LINE,
        _BLANK_LINE,
        *_format_heading("Current situation"),
        "'Stores: ' || total_stores",
        "'Products: ' || total_products",
        "'Items in excess: ' || excess_items || coalesce(' (' || format_number(excess_percentage, 1) || '%)', '')",
        "'Items running short: ' || needed_items",
        "'Items in balance: ' || balanced_items",
        "'Imbalance severity: ' || imbalance_severity",
        _BLANK_LINE,
        *_format_heading("Recommended action"),
        "coalesce('Carry out plan ' || recommended_plan_id || '.', 'There is no plan to recommend.')",
        "'Transfers: ' || recommended_transfers",
        f"'Estimated transport cost: ' || {_format_money('estimated_cost')}",
        "'Items brought into balance: ' || inventory_improvement",
    )


def format_transfer_summary(work_list: DataFrame, top_n: int = 5) -> DataFrame:
    """Format the totals and averages of one plan's work list, followed by its `top_n` transfers by priority."""
    metrics = work_list.agg(
        *columns(
            transfers="count(*)",
            cost=total("transport_cost"),
            avg_cost="avg(transport_cost)",
            units=total("units"),
            avg_km="avg(distance_km)",
        )
    )
    header_lines = _explode_lines(
        metrics,
        *_format_heading("Transfer summary"),
        "'Transfers: ' || transfers",
        f"'Total transport cost: ' || {_format_money('cost')}",
        f"'Average cost per transfer: ' || {_coalesce_na(_format_money('avg_cost'))}",
        "'Units: ' || format_number(units, 0)",
        f"""'Average distance: ' || {_coalesce_na("format_number(avg_km, 1) || ' km'")}""",
        _BLANK_LINE,
        *_format_heading(f"Top {top_n} transfers"),
        part="1",
        entry="0L",
    )
    source, target, product = map(
        _coalesce_na, ("from_store", "to_store", "product_name")
    )
    transfer_lines = _explode_lines(
        work_list.filter(f"priority <= {top_n}"),
        f"priority || '. ' || {source} || ' -> ' || {target}",
        f"'   ' || units || ' x ' || {product} || ' for ' || {_coalesce_na(_format_money('transport_cost'))}",
        part="2",
        entry="priority",
    )
    return header_lines.union(transfer_lines)


def format_network_summary(edges: DataFrame, stores: DataFrame) -> DataFrame:
    """Format each plan's network size and its top stores and routes by units transferred."""
    overview = network.overview(edges)
    ranking_titles = dict(
        total=f"Top {network.TOP_STORES} stores by total units",
        outgoing=f"Top {network.TOP_STORES} stores by outgoing units",
        incoming=f"Top {network.TOP_STORES} stores by incoming units",
        edge=f"Top {network.TOP_EDGES} routes",
    )
    paragraphs = [
        [
            "'Transfer network of plan ' || plan_id",
            _BLANK_LINE,
            "'Stores: ' || node_count",
            "'Routes: ' || edge_count",
            "'Density: ' || format_number(density, 4)",
            "'Average degree: ' || format_number(avg_degree, 2)",
        ],
        *([_BLANK_LINE, *_format_heading(title)] for title in ranking_titles.values()),
    ]
    paragraph_arrays = ", ".join(f"array({', '.join(lines)})" for lines in paragraphs)
    header_lines = overview.selectExpr(
        "plan_id", f"posexplode(array({paragraph_arrays})) AS (part, lines)"
    ).selectExpr(
        "plan_id",
        "bigint(part) AS part",
        "0L AS entry",
        "posexplode(lines) AS (line_no, line_text)",
    )
    top_flows = (
        network.rank_top_flows(edges)
        .join(stores.selectExpr("store_id", "store_name"), "store_id", "left")
        .join(
            stores.selectExpr("store_id AS to_store_id", "store_name AS to_store_name"),
            "to_store_id",
            "left",
        )
    )
    source, target = (
        f"coalesce({prefix}_name, 'Store') || ' [' || {prefix}_id || ']'"
        for prefix in ("store", "to_store")
    )
    ranking_lines = _explode_lines(
        top_flows,
        f"""lpad(position, 2) || '. ' || concat_ws(' -> ', {source}, {target}) || ': ' || format_number(units, 0)
            || ' units' || coalesce(', products: ' || number_of_products, '')""",
        plan_id="plan_id",
        part=f"array_position(array({', '.join(map(literal, ranking_titles))}), board)",
        entry="position",
    )
    return header_lines.union(ranking_lines)


def _explode_lines(df: DataFrame, *line_exprs: str, **key_exprs: str) -> DataFrame:
    """Explode each row into its non-null `line_exprs`, numbered from 1 and preceded by the `key_exprs` columns."""
    aliased_keys = [f"{expr} AS {name}" for name, expr in key_exprs.items()]
    exploded = df.selectExpr(
        *aliased_keys,
        f"posexplode(array_compact(array({', '.join(line_exprs)}))) AS (place, line_text)",
    )
    return exploded.selectExpr(*key_exprs, "place + 1L AS line_no", "line_text")


def _single_row_df(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(1, numPartitions=1)


def _format_heading(title: str) -> tuple[str, str]:
    return literal(title), literal("-" * len(title))


def _format_money(amount_expr: str) -> str:
    return f"'$' || format_number({amount_expr}, 2)"


def _coalesce_na(text: str) -> str:
    return f"coalesce({text}, 'n/a')"
