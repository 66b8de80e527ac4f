"""Tests that token files store the reference tokenizer's ids at the minimum bit width and support random access."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from shelfshift.llm.encoder import Encoder
from shelfshift.llm.token_files import TokenFolder, pack_ids, unpack_ids, write_tokens
from tests.llm.corpus import (
    documents,
    generate_overlapping_documents,
    generate_text,
    tokenizer_file,
)

BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"
WHITESPACE_CHARS = " \n\t\x1c\x85\xa0\u1680\u2003\u2028\u3000"

fragments = st.sampled_from(
    [*WHITESPACE_CHARS, *"'.1aZé×汉", "'s", "'ll", "  ", "<|endoftext|>"]
)
texts = st.lists(st.one_of(fragments, fragments, st.text(max_size=4)), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(
        Tokenizer.from_file(tokenizer_file(BYTE_LEVEL_TOKENIZER_FILE)).to_str()
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(texts, min_size=1, max_size=4))
def test_splitting_at_word_boundaries_preserves_token_ids(encoder, batch):
    ids, offsets = encoder.encode(pa.array(batch))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in batch
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_encoder_matches_reference_tokenizer_on_low_code_points(encoder):
    text = "".join(f" a{chr(code)}b {chr(code)}\n{chr(code)}" for code in range(0x900))
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_packs_ids_least_significant_bit_first():
    assert pack_ids(np.array([0b101, 0b010, 0b111], np.uint32), 3) == bytes(
        [0b11_010_101, 0b1]
    )


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_round_trips_with_random_access(width):
    rng = np.random.default_rng(width)
    ids = np.append(rng.integers(0, 2**width, 200 + width), 2**width - 1).astype(
        np.uint32
    )
    payload = pack_ids(ids, width)
    indices = rng.permutation(len(ids))
    assert len(payload) == -(-len(ids) * width // 8)
    assert unpack_ids(payload, width, indices).tolist() == ids[indices].tolist()


@pytest.mark.parametrize(
    ("name", "end_id", "width"),
    [(BYTE_LEVEL_TOKENIZER_FILE, 0, 16), ("word_bpe_49k.json", 70_000, 17)],
)
def test_documents_and_token_ranges_round_trip(
    spark, tmp_path, many_partitions, name, end_id, width
):
    docs = generate_overlapping_documents(1, 60)
    docs += [docs[0], docs[0], (None, "no id"), (5000, generate_text(1, 30_000))]
    write_tokens(
        documents(spark, docs),
        str(tmp_path),
        tokenizer_file(name),
        end_id,
        block_ids=500,
    )
    folder = TokenFolder(spark, str(tmp_path))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))

    stream, expected = [], []
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        expected.append((doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += ids
    assert list(map(tuple, folder.documents().orderBy("start").collect())) == expected
    assert (len(folder), {part.width for part in folder.parts}) == (
        len(stream),
        {width},
    )
    for start, stop in [
        (0, 1),
        (777, 5000),
        (900, 900),
        (len(stream) - 3, len(stream) + 5),
    ]:
        assert folder.read(start, stop).tolist() == stream[start:stop]


def test_empty_input_writes_empty_stream_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    folder = write_tokens(
        documents(spark, []),
        str(tmp_path),
        tokenizer_file(BYTE_LEVEL_TOKENIZER_FILE),
        0,
    )
    assert (len(folder), folder.documents().count(), folder.read(0, 5).tolist()) == (
        0,
        0,
        [],
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_tokens(
            documents(spark, [(1, "text")]),
            str(tmp_path),
            tokenizer_file(BYTE_LEVEL_TOKENIZER_FILE),
            0,
        )
