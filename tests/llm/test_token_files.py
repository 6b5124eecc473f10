import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import tokenizing
from shelfcast.llm.rans import BLOCK_TOKENS, CorruptFileError, TokenFile, encode_file
from shelfcast.llm.token_files import read_token_files, write_token_files
from shelfcast.llm.tokenizing import Encoder
from tests.llm.by_hand import make_docs_df

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x85",
    "\x1c",
    "a",
    "'s",
    "7",
    "é",
    "語",
    "<",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def byte_bpe() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_single_document(ids: np.ndarray) -> bytes:
    return encode_file(np.array([1]), np.array([len(ids)]), ids)


@pytest.mark.parametrize("n", [0, 1, 17, BLOCK_TOKENS, 3 * BLOCK_TOKENS + 5])
@pytest.mark.parametrize("vocabulary", [1, 200_000])
def test_token_ids_round_trip_for_full_and_range_reads(n, vocabulary):
    ids = np.random.default_rng(n).zipf(1.1, n) % vocabulary
    file = TokenFile.parse(encode_single_document(ids))
    assert file.ids().tolist() == ids.tolist()
    assert file.ids(n // 2, n // 2 + 9).tolist() == ids[n // 2 : n // 2 + 9].tolist()


def test_compressed_size_is_close_to_entropy_bound():
    ids = np.random.default_rng(0).zipf(1.3, 500_000) % 500
    counts = np.unique(ids, return_counts=True)[1]
    assert (
        len(encode_single_document(ids))
        < 1.03 * -(counts * np.log2(counts / len(ids))).sum() / 8
    )


def test_corruption_is_detected_and_isolated_to_its_block():
    ids = np.random.default_rng(0).integers(300, size=2 * BLOCK_TOKENS)
    content = encode_single_document(ids)

    # Simulate corruption by flipping one bit or truncating the file.
    def flip_bit(offset: int) -> bytes:
        return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]

    for corrupted in (
        flip_bit(0),
        flip_bit(100),
        flip_bit(len(content) - 500),
        content[:90],
        content[:-40],
    ):
        with pytest.raises(CorruptFileError):
            TokenFile.parse(corrupted).ids()
    assert (
        TokenFile.parse(flip_bit(len(content) - 500)).ids(0, 50).tolist()
        == ids[:50].tolist()
    )


@pytest.mark.parametrize(
    ("name", "memory"),
    [
        ("byte_bpe_50k.json", 2**20),
        ("byte_bpe_50k.json", 300),
        ("word_bpe_49k.json", 0),
    ],
)
def test_encoder_matches_reference_tokenizer(byte_bpe, monkeypatch, name, memory):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", memory)
    tokenizer_json = byte_bpe.with_name(name).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=200, database=None)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def assert_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, counts.cumsum()[:-1])
        ] == expected

    assert_ids_match()


def test_files_contain_every_document_in_id_order(spark, tmp_path, byte_bpe):
    texts = {
        i * 7 % 101: f"Text {i} of a made-up corpus, naïve as it is." * (i % 5)
        for i in range(100)
    }
    texts |= {-3: None, 500: "long " * 60_000}
    docs = make_docs_df(spark, [*texts.items(), (7, texts[7]), (None, "x")])
    output_dir = tmp_path / "a b"
    manifest = write_token_files(
        docs, str(output_dir), byte_bpe, file_tokens=700, task_bytes=110_000
    )
    stored = sorted(read_token_files(spark, str(output_dir)).collect())

    tokenizer = Tokenizer.from_file(str(byte_bpe))
    start = 0
    assert [row.doc_id for row in stored] == sorted(texts)
    for row in stored:
        ids = [
            *tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids,
            0,
        ]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        start += len(ids)
    files = [
        TokenFile.parse(path.read_bytes()) for path in sorted(output_dir.glob("*.rans"))
    ]
    assert len(files) == manifest.count() > 3
    assert [doc_id for file in files for doc_id in file.documents["doc_id"]] == sorted(
        texts
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), byte_bpe)


def test_empty_input_returns_no_rows(spark, tmp_path, byte_bpe):
    write_token_files(make_docs_df(spark, {}), str(tmp_path), byte_bpe)
    assert read_token_files(spark, str(tmp_path)).collect() == []
