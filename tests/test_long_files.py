"""Tests that large CSV and GraphML files are read and written in parallel, without passing their content through the driver."""

import csv
import io
import pickle
import random
import re
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock
from xml.etree import ElementTree

import pyarrow as pa
import pytest

from shelfshift.jobs import network, sql
from shelfshift.operators.batches import PIECE_BYTES
from shelfshift.operators.ranking import with_offsets
from shelfshift.sources import files, graphml, records, results
from shelfshift.sources.csv_files import read_csv
from shelfshift.sources.documents import PieceWriter, write_pieces
from shelfshift.sources.graphml import read_graphml
from shelfshift.sources.tables import DRAFTS, PRODUCTS, InputError
from tests.support import assert_matches_sql, assert_same_rows

# Synthetic names that could be mistaken for field delimiters, record delimiters or entire records.
CSV_EDGE_CASES = [
    "a\nb",
    '"\n"',
    'x",\n7,"y',
    "\n\n",
    "cr\r\nlf",
    "1,plain\n2,rows\n" * 700,
    ",",
    '""',
    "é\n🙂",
    "plain",
]


def read_graphml_files(folder):
    return {
        path.parent.name: path.read_bytes()
        for path in Path(folder).glob("networks/*/network.graphml")
    }


def make_chunk_batch(*rows):
    return pa.record_batch(list(zip(*rows)), names=["document", "offset", "content"])


@pytest.fixture(scope="module")
def by_one_task(spark, odd_folder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("networks")
    network.network_export(spark, odd_folder, str(folder))
    return folder


@pytest.mark.parametrize("store", ["mounted", "joining", "plain"])
def test_large_documents_are_identical_across_file_systems(
    spark, odd_folder, by_one_task, tmp_path, monkeypatch, store
):
    session = spark.newSession()
    fs_spies = []
    original_open = files._open
    session.conf.set("spark.sql.shuffle.partitions", 9)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)

    def open_with_spy(spark, path):
        # The raw local file system (no checksums) supports file concatenation, as HDFS does.
        fs, location = original_open(spark, path)
        fs_spies.append(Mock(wraps=fs.getRawFileSystem() if store == "joining" else fs))
        return fs_spies[-1], location

    monkeypatch.setattr(files, "_open", open_with_spy)
    monkeypatch.setattr(results, "TASK_DOCUMENT_BYTES", 1000)
    monkeypatch.setattr(
        results, "write_pieces", write_pieces_spy := Mock(wraps=write_pieces)
    )
    monkeypatch.setattr(
        files, "join_parts", join_parts_spy := Mock(wraps=files.join_parts)
    )
    if store == "mounted":
        results.ResultsFolder(session, str(tmp_path)).write_text(
            "networks",
            session.sql("SELECT 77 AS plan_id, 'earlier run' AS line_text"),
            [],
            ["plan_id"],
        )
    else:
        monkeypatch.setattr(files, "mounted", lambda *_: None)
    edges_df = network.network_export(session, odd_folder, str(tmp_path))

    assert_matches_sql(edges_df, odd_folder, sql.load_statement("network_export"))
    assert read_graphml_files(tmp_path) == read_graphml_files(by_one_task) and not list(
        tmp_path.glob("networks/*/part-*")
    )
    assert all(
        len(ElementTree.fromstring(document))
        for document in read_graphml_files(tmp_path).values()
    )
    assert not any(fs.open.called for fs in fs_spies)
    if store == "mounted":
        partition_ids_df = (
            write_pieces_spy.call_args.args[0]
            .filter("plan_id = 1")
            .selectExpr("spark_partition_id()")
            .distinct()
        )
        assert partition_ids_df.count() > 1 and not join_parts_spy.called
    else:
        assert (
            max(len(call.args[1]) for call in join_parts_spy.call_args_list) > 1
        ) == (store == "joining")


def test_long_lines_are_sent_to_python_in_bounded_batches(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    monkeypatch.setattr(results, "TASK_DOCUMENT_BYTES", 1000)
    monkeypatch.setattr(
        results, "write_pieces", write_pieces_spy := Mock(wraps=write_pieces)
    )
    lines = [f"<data>{'é🙂, x' * 150 * (n % 20)}</data>" for n in range(60)]
    lines_df = session.createDataFrame(
        [(1, *line) for line in enumerate(lines)],
        "plan_id LONG, n LONG, line_text STRING",
    )
    results.ResultsFolder(session, str(tmp_path)).write_documents(
        "lists", lines_df, ["n"], "plan_id", "list.xml"
    )
    document = tmp_path / "lists" / "plan_id=1" / "list.xml"
    assert document.read_text(encoding="utf-8").splitlines() == lines
    assert (
        write_pieces_spy.call_args.args[0].selectExpr("max(length(content))").first()[0]
        <= PIECE_BYTES
    )

    blocks = [
        bytes(row.text)
        for row in sorted(
            records._read_blocks(
                session, str(document), graphml.GRAPHML_SYNTAX
            ).collect()
        )
    ]
    assert b"".join(blocks) == document.read_bytes() + b">" and all(
        block.endswith(b">") for block in blocks
    )
    assert max(map(len, blocks)) <= 20 * PIECE_BYTES + len(lines[-1].encode())


def test_commit_messages_are_small_and_task_retries_are_idempotent(tmp_path):
    writer = PieceWriter(tmp_path)
    payload = b"x" * 100_000
    batches = [
        make_chunk_batch(
            ("a/doc", 2, payload), ("a/doc", 100_002, b"!"), ("b", 0, b"b")
        ),
        make_chunk_batch(("a/doc", 0, b"<>")),
    ]
    writer.write([batches[0]])
    messages = [writer.write([batch]) for batch in batches]
    assert len(pickle.dumps(messages)) < 200 and not (tmp_path / "a").exists()
    writer.commit(messages)
    assert (tmp_path / "a" / "doc").read_bytes() == b"<>" + payload + b"!"
    with pytest.raises(FileNotFoundError):
        writer.write([batches[1]])
    assert sorted(path.name for path in tmp_path.iterdir()) == ["a", "b"]


def test_non_contiguous_chunks_abort_write_without_output(spark, tmp_path):
    rows = [("whole", 0, b"ab"), ("holed", 0, b"ab"), ("holed", 3, b"d")]
    with pytest.raises(Exception, match="holed overlap or leave a hole"):
        write_pieces(
            spark.createDataFrame(rows, "document STRING, offset LONG, content BINARY"),
            str(tmp_path),
        )
    assert list(tmp_path.iterdir()) == []


def test_offsets_accumulate_across_batches_and_partitions(spark, many_partitions):
    df = spark.range(70_000).selectExpr("id", "nullif(id DIV 30000, 1) AS part")
    offsets = (
        with_offsets(df, "id % 7", ["id"], ["part"])
        .orderBy("id")
        .toArrow()["offset"]
        .to_pylist()
    )
    parts = [
        range(start, min(start + 30_000, 70_000))[:-1] for start in (0, 30_000, 60_000)
    ]
    assert offsets == [
        offset
        for part in parts
        for offset in accumulate((n % 7 for n in part), initial=0)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_fields_are_parsed_across_split_boundaries(
    small_splits, tmp_path, line_end
):
    small_splits.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng, expected = random.Random(1), {}
    for filename in ("a.csv", "b.csv"):
        buffer = io.StringIO()
        names = [
            (rng.randrange(250), name)
            for name in rng.choices(
                CSV_EDGE_CASES, [len(n) ** -0.6 for n in CSV_EDGE_CASES], k=300
            )
        ]
        csv.writer(buffer, lineterminator=line_end).writerows(
            [("product_id", "name"), (), *names, (0, CSV_EDGE_CASES[5])]
        )
        (tmp_path / filename).write_text(
            f'{buffer.getvalue()}900,12" pan{line_end}901,"no\nend"', newline=""
        )
        expected |= dict(names) | {0: CSV_EDGE_CASES[5], 900: '12" pan', 901: "no\nend"}
    assert {
        row[0]: row[1]
        for row in read_csv(small_splits, str(tmp_path), PRODUCTS).collect()
    } == expected


def test_multiline_csv_preserves_row_order_and_rejects_unclosed_quote(
    small_splits, tmp_path
):
    lines = [
        f'1,2,5,{units},"{"line" + chr(10) * (units % 3)}"' for units in range(900)
    ]
    (tmp_path / "plan.csv").write_text(
        "\n".join(["from_store_id,to_store_id,product_id,units,note", *lines])
    )
    plan_df = read_csv(small_splits, str(tmp_path / "plan.csv"), DRAFTS)
    assert [row.units for row in sorted(plan_df.collect())] == list(range(900))

    (tmp_path / "cut.csv").write_text('product_id,name\n1,"never closed\n2,Tea\n')
    with pytest.raises(InputError, match="cut.csv is cut short"):
        read_csv(small_splits, str(tmp_path / "cut.csv"), PRODUCTS).collect()


def test_indented_graphml_is_parsed_once_in_parallel(
    small_splits, odd_folder, by_one_task, monkeypatch
):
    monkeypatch.setattr(
        graphml, "materialize", materialize_spy := Mock(wraps=graphml.materialize)
    )
    _, edges_df = read_graphml(
        small_splits, str(by_one_task / "networks" / "plan_id=1" / "network.graphml")
    )
    partition_counts_df = (
        materialize_spy.call_args_list[0]
        .args[0]
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert partition_counts_df.count() > 5 and not edges_df.inputFiles()
    exported_rows = (
        network.network_export(small_splits, odd_folder).filter("plan_id = 1").collect()
    )
    sanitized_rows = [
        (*row[:5], re.sub("[\x00\x07]", "�", row.product_list).strip())
        for row in exported_rows
    ]
    assert_same_rows(
        ((*row[:5], (row.product_list or "").strip()) for row in edges_df.collect()),
        sanitized_rows,
    )


def test_markup_in_comments_cdata_and_attributes_is_not_parsed_as_elements(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    embedded_markup = (
        '<node id="no"><data key="i">0</data></node> <edge source="no" target="no"/>'
    )
    nodes = [
        f'<!-- {embedded_markup * (n % 3)} <![CDATA[ --><node\nid="a/>{n}"><data key="i">{n}</data>'
        f'<data key="n"><![CDATA[{embedded_markup * (n % 2)}<!--{n}]]></data></node >'
        for n in range(40)
    ]
    edges = [f"<edge source='a/>{n}' target='a/>{n + 1}'/>" for n in range(39)]
    keys = '<key id="i" attr.name="store_id"><default>0</default></key><key id="n" attr.name="store_name"/>'
    document = f"<graphml>{keys}<graph>{''.join(nodes + edges)}</graph></graphml>"
    (tmp_path / "plan.graphml").write_text(document)
    nodes_df, edges_df = read_graphml(session, str(tmp_path / "plan.graphml"))
    expected = [
        (1, int(node[0].text), node[1].text)
        for node in ElementTree.fromstring(document).iter("node")
    ]
    assert sorted(row[:3] for row in nodes_df.collect()) == expected
    assert sorted(row[1:3] for row in edges_df.collect()) == [
        (n, n + 1) for n in range(39)
    ]

    for name, malformed in dict(
        cut=document[:-30], unclosed=document.replace("</node >", "</edge>", 1)
    ).items():
        (tmp_path / f"{name}.graphml").write_text(malformed)
        with pytest.raises(InputError, match="cut short"):
            read_graphml(spark, str(tmp_path / f"{name}.graphml"))
