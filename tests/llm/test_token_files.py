from __future__ import annotations

from itertools import accumulate
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stridelake.llm import pfor
from stridelake.llm.queries import vocabulary_path
from stridelake.llm.token_files import TextEncoder, read_token_files, write_token_files
from stridelake.storage.files import Folder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

NO_DOCUMENTS = np.zeros(0, pfor.DOCUMENT_DTYPE)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(vocabulary_path("word_bpe_49k.json"), by_word=True)


@pytest.fixture(params=["local disk", "store that only Spark opens"])
def store(request, spark, tmp_path):
    if request.param == "local disk":
        return str(tmp_path)
    mount_table = f"mounts{uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"


@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**32 - 1)),
    st.integers(1, 60),
    st.integers(1, 100),
    st.data(),
)
def test_pfor_round_trips_any_token_range(values, repeats, percentile, data):
    ids = values * repeats
    token_file = pfor.TokenFile(
        pfor.pack(NO_DOCUMENTS, np.array(ids, np.uint32), percentile)
    )
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    assert (
        token_file.ids().tolist() == ids
        and token_file.ids(start, end).tolist() == ids[start:end]
    )


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    ids = 70_000 + np.arange(1280, dtype=np.uint32) % 8
    ids[5::128] = 2**31
    index = pfor.TokenFile(pfor.pack(NO_DOCUMENTS, ids, 90)).index
    assert set(np.diff(index["first_plane"])) == {3} and set(
        np.diff(index["first_exception"])
    ) == {1}
    assert set(index["minimum"][:-1]) == {70_000}


def test_rejects_invalid_and_truncated_files():
    content = pfor.pack(NO_DOCUMENTS, np.arange(999, dtype=np.uint32), 90)
    for invalid_content in (b"x" * 100, content[:-9]):
        with pytest.raises(ValueError):
            pfor.TokenFile(invalid_content)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_including_cached_words(name, by_word):
    text_encoder = TextEncoder(vocabulary_path(name), by_word)
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    for texts in (
        [""],
        [*EDGE_CASE_TEXTS[1:], generate_text(1, 300)],
        [generate_text(2, 300), *EDGE_CASE_TEXTS[1:]],
    ):
        ids, offsets = text_encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_round_trip_preserves_row_order_and_ignores_orphan_files(
    shuffling_spark, encoder, store
):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, -3),
        (40, "twice"),
        (40, "twice"),
        (40, "zebra"),
    ]
    rows += [(50 + i, generate_text(i, 200, "de")) for i in range(40)] + [
        (2**62, generate_text("long", 60_000))
    ]
    output_dir = f"{store}/token files"
    manifest_df = write_token_files(
        documents(shuffling_spark, rows[::-1]),
        output_dir,
        encoder,
        end_id=2,
        file_ids=1000,
    )
    Folder(shuffling_spark, output_dir).add_file(
        "ids-0000000-000000-lost.pfor", b"left by a lost attempt"
    )

    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    expected = zip(
        (row[0] for row in rows),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        ids,
    )
    actual = read_token_files(shuffling_spark, output_dir).collect()
    assert sorted(map(tuple, actual), key=lambda row: row[1]) == list(expected)
    assert manifest_df.count() > 8
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(shuffling_spark, rows), output_dir, encoder, end_id=2
        )


def test_empty_input_writes_no_token_files(spark, encoder, store):
    assert write_token_files(documents(spark, []), store, encoder, end_id=2).isEmpty()
    assert read_token_files(spark, store).isEmpty()
