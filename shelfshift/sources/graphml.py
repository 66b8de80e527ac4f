"""Transfer networks as GraphML: one document per plan, at `plan_id=<id>/network.graphml`."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.cluster import materialize
from shelfshift.functions import columns, literal
from shelfshift.sources import files
from shelfshift.sources.records import RecordSyntax, read_record_chunks
from shelfshift.sources.results import ResultsFolder
from shelfshift.sources.tables import InputError, create_empty_df

DOCUMENT_NAME = "network.graphml"

NODE_ATTRIBUTES = dict(
    store_id="long",
    store_name="string",
    total_units_in="long",
    total_units_out="long",
    total_units="long",
    products_sent_count="long",
    products_received_count="long",
    products_sent_list="string",
    products_received_list="string",
    store_name_hex="string",
)
EDGE_ATTRIBUTES = dict(
    units_transferred="long",
    number_of_products="long",
    product_list="string",
    total_transport_cost="double",
    avg_distance_km="double",
    weight="long",
)

# Characters that are invalid in XML 1.0 even when escaped. They are replaced with U+FFFD.
_INVALID_XML_CHARS = r"r'[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]'"

# Names that contain invalid characters or only whitespace (which XML parsers drop) are also hex-encoded
# as `store_name_hex`, so that the reader can restore them.
_HEX_NAME_EXPR = rf"IF(store_name RLIKE {_INVALID_XML_CHARS} OR store_name RLIKE r'\A\s+\z', hex(store_name), NULL)"

_XML_ESCAPES = (
    ("&", "&amp;"),
    ("<", "&lt;"),
    (">", "&gt;"),
    ("\r", "&#13;"),
    ("\n", "&#10;"),
)

_TAGS = ("key", "node", "edge")
_ELEMENT_SCHEMA = """_id STRING, `_attr.name` STRING, _source STRING, _target STRING,
    data ARRAY<STRUCT<_key STRING, _VALUE STRING>>"""

# Minimal XML grammar for finding key, node and edge boundaries outside comments and CDATA sections.
_TAG_PATTERN = "|".join(_TAGS)
_ATTRIBUTES_PATTERN = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+"""
_COMMENT_OR_CDATA_PATTERN = r"<!--(?s:.*?)-->|<!\[CDATA\[(?s:.*?)\]\]>"
_END_TAG_PATTERN = (
    rf"</(?:{_TAG_PATTERN})\s*+>|<(?:{_TAG_PATTERN})\s{_ATTRIBUTES_PATTERN}(?<=/)>"
)
_CONTENT_PATTERN = (
    rf"(?:[^<]+|{_COMMENT_OR_CDATA_PATTERN}|(?!{_END_TAG_PATTERN}|<!--|<!\[CDATA\[)<)*+"
)
GRAPHML_SYNTAX = RecordSyntax(
    separator=">",
    body=_CONTENT_PATTERN,
    end=_END_TAG_PATTERN,
    openers=("<!--", "<![CDATA["),
)

# Matches a complete element, the start of an unclosed element, or the document's closing tag.
_MARKUP_PATTERN = rf"{_COMMENT_OR_CDATA_PATTERN}|<({_TAG_PATTERN})\b(?:{_ATTRIBUTES_PATTERN}(?:(?<=/)>|>{_CONTENT_PATTERN}</\1\s*+>))?|</graphml\s*+>"
_MARKUP_KIND_EXPR = "CASE WHEN markup LIKE '</%' THEN 'end' WHEN markup LIKE '%>' THEN regexp_extract(markup, '[a-z]+', 0) END"


def write_graphml(
    results: ResultsFolder, name: str, nodes: DataFrame, edges: DataFrame
) -> str:
    """Write each plan's nodes and edges as a directed graph, and return the output folder.

    Each document is rendered, sorted and written in parallel, and is indented for readability.
    """
    key_elements = [
        f'  <key id="{attribute}" for="{element}" attr.name="{attribute}" attr.type="{dtype}"/>'
        for element, attributes in (
            ("node", NODE_ATTRIBUTES),
            ("edge", EDGE_ATTRIBUTES),
        )
        for attribute, dtype in attributes.items()
    ]
    header = "\n".join(
        [
            '<?xml version="1.0" encoding="UTF-8"?>',
            '<graphml xmlns="http://graphml.graphdrawing.org/xmlns">',
            *key_elements,
            '  <graph edgedefault="directed">',
        ]
    )
    footer = "  </graph>\n</graphml>"
    header_footer_expr = (
        f"stack(2, 0, {literal(header)}, 3, {literal(footer)}) AS (part, line_text)"
    )
    node_expr = f"""concat('    <node id="', store_id, '">', {_data_elements_expr(NODE_ATTRIBUTES)}, '\\n    </node>')"""
    edge_expr = f"""concat('    <edge source="', from_store_id, '" target="', to_store_id, '">',
        {_data_elements_expr(EDGE_ATTRIBUTES)}, '\\n    </edge>')"""
    nodes = nodes.withColumn("store_name_hex", F.expr(_HEX_NAME_EXPR))
    lines = (
        nodes.select("plan_id")
        .distinct()
        .selectExpr("plan_id", header_footer_expr, "0L AS first", "0L AS second")
        .union(nodes.selectExpr("plan_id", "1", node_expr, "store_id", "0"))
        .union(
            edges.selectExpr("plan_id", "2", edge_expr, "from_store_id", "to_store_id")
        )
    )
    results.write_documents(
        name, lines, ["part", "first", "second"], "plan_id", DOCUMENT_NAME
    )
    return results.path_of(name)


def read_graphml(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the nodes and edges from all documents in a folder, or from a single `.graphml` file as plan 1.

    Attributes are looked up by their declared names and edges are resolved through their nodes'
    `store_id`, so documents from other tools, with different key and node IDs, are also supported.
    Each document is parsed once, with parallelism that scales with its size regardless of line breaks.
    """
    documents = [
        files.child(plan_folder, DOCUMENT_NAME)
        for plan_folder in _list_plan_folders(spark, path)
    ]
    if missing_paths := [
        expected for expected in (path, *documents) if not files.exists(spark, expected)
    ]:
        raise InputError(
            f"GraphML not found: {', '.join(missing_paths)}. Export the networks first."
        )
    if path.endswith(".graphml"):
        elements = _read_elements(spark, [path], "1L")
    else:
        elements = _read_elements(
            spark, documents, "bigint(regexp_extract(file, '(-?[0-9]+)/[^/]+$', 1))"
        )
    attribute_names = (
        elements.filter("tag = 'key'")
        .groupBy("document")
        .agg(
            *columns(names="map_from_entries(collect_list(struct(_id, `_attr.name`)))")
        )
    )

    def extract_attributes(
        tag: str, id_columns: list[str], attributes: Mapping[str, str]
    ) -> DataFrame:
        column_exprs = {
            name: f"CAST(try_element_at(data, '{name}') AS {dtype})"
            for name, dtype in attributes.items()
        }
        attribute_map_expr = "map_from_entries(transform(data, datum -> struct(names[datum._key], datum._VALUE)))"
        return (
            elements.filter(elements.tag == tag)
            .join(attribute_names, "document")
            .select("plan_id", *id_columns, *columns(data=attribute_map_expr))
            .select("plan_id", *id_columns, *columns(**column_exprs))
        )

    nodes = materialize(
        extract_attributes("node", ["_id"], NODE_ATTRIBUTES)
        .withColumn(
            "store_name", F.expr("coalesce(string(unhex(store_name_hex)), store_name)")
        )
        .drop("store_name_hex")
    )
    edges = (
        extract_attributes("edge", ["_source", "_target"], EDGE_ATTRIBUTES)
        .join(
            nodes.selectExpr("plan_id", "_id AS _source", "store_id AS from_store_id"),
            ["plan_id", "_source"],
        )
        .join(
            nodes.selectExpr("plan_id", "_id AS _target", "store_id AS to_store_id"),
            ["plan_id", "_target"],
        )
    )
    return nodes.drop("_id"), edges.select(
        "plan_id", "from_store_id", "to_store_id", *EDGE_ATTRIBUTES
    )


def _data_elements_expr(attributes: Mapping[str, str]) -> str:
    """Build a SQL expression that renders the `data` elements of a node or edge, omitting null attributes."""

    def format_value_expr(attribute: str, dtype: str) -> str:
        if dtype == "double":
            return f"format_number({attribute}, '0.0#')"
        if dtype == "long":
            return attribute
        escaped = f"regexp_replace({attribute}, {_INVALID_XML_CHARS}, '\\uFFFD')"
        for char, entity in _XML_ESCAPES:
            escaped = f"replace({escaped}, '{char}', '{entity}')"
        return escaped

    element_exprs = (
        f"""concat('\\n      <data key="{attribute}">', {format_value_expr(attribute, dtype)}, '</data>')"""
        for attribute, dtype in attributes.items()
    )
    return f"concat_ws('', {', '.join(element_exprs)})"


def _list_plan_folders(spark: SparkSession, folder: str) -> list[str]:
    return [
        files.child(folder, name)
        for name in files.list_names(spark, folder)
        if name.startswith("plan_id=")
    ]


def _read_elements(
    spark: SparkSession, documents: list[str], plan_id: str
) -> DataFrame:
    """Parse the documents' key, node and edge elements, adding `tag`, `plan_id` and `document` columns."""
    if not documents:
        return create_empty_df(
            spark, f"{_ELEMENT_SCHEMA}, plan_id BIGINT, document STRING, tag STRING"
        )
    markup = F.explode(F.regexp_extract_all("text", F.lit(_MARKUP_PATTERN), 0)).alias(
        "markup"
    )
    fragments = read_record_chunks(spark, documents, GRAPHML_SYNTAX).select(
        *columns(plan_id=plan_id, document="file"), markup
    )
    options = dict(ignoreSurroundingSpaces="false", mode="FAILFAST")
    element = F.when(
        F.col("tag").isin(*_TAGS), F.from_xml("markup", _ELEMENT_SCHEMA, options)
    )
    tagged = fragments.filter("markup NOT LIKE '<!%'").select(
        "*", *columns(tag=_MARKUP_KIND_EXPR)
    )
    parsed = materialize(
        tagged.select("tag", "plan_id", "document", element.alias("element"))
    )
    unclosed_count, end_tag_count = parsed.selectExpr(
        "count_if(tag IS NULL)", "count_if(tag = 'end')"
    ).first()
    if unclosed_count or end_tag_count != len(documents):
        raise InputError(
            f"A GraphML document is cut short, or has nested or unclosed elements: {', '.join(documents)}"
        )
    return parsed.select("element.*", "plan_id", "document", "tag")
