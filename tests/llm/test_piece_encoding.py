"""Tests for encoding and decoding against the sentencepiece library."""

import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tallylake.errors import DataError
from tallylake.llm.piece_encoding import Decoder, Encoder, decode_pieces, encode_pieces
from tallylake.llm.piece_model import load_piece_model
from tallylake.llm.queries import PIECE_MODEL_FILE, load_corpus_piece_model
from tallylake.runtime import create_literal_df
from tests.llm.corpus import documents

EDGE_CASE_TEXTS = [
    *(" " * count + suffix for count in range(70) for suffix in ("", "a", "\n")),
    *(
        "<s>",
        "<unk> </s>",
        "<0x41>",
        "▁",
        "▁▁x ▁",
        "\0\t\r\n",
        "\ufffd\ufeff",
        "é é",
        "👩‍👩‍👧 𠜎 梦",
    ),
    *(
        "a" * 20_001,
        "-" * 777,
        "ab" * 500 + "ing",
        " " * 5000 + "x",
        "0123456789" * 30,
        "\U0010ffff",
    ),
]


@pytest.fixture(scope="module")
def model():
    return load_corpus_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE))
    )


def test_encoder_matches_sentencepiece_on_batched_and_individual_edge_cases(
    model, library
):
    encode = Encoder(model)
    texts = [text.encode() for text in EDGE_CASE_TEXTS]
    assert encode(texts).to_pylist() == library.encode(EDGE_CASE_TEXTS)
    assert [encode([text]).to_pylist()[0] for text in texts] == library.encode(
        EDGE_CASE_TEXTS
    )


def test_encoder_matches_sentencepiece_on_vocabulary_and_random_sequences(
    model, library
):
    rng = Random(8)
    concatenated = [
        "".join(rng.choices(model.pieces[: rng.choice([1500, 32_000])], k=8))
        for _ in range(10_000)
    ]
    texts = [
        *model.pieces,
        *concatenated,
        *(text.replace("▁", "") for text in concatenated),
    ]
    assert Encoder(model)(
        [text.encode() for text in texts]
    ).to_pylist() == library.encode(texts)


def test_decoder_matches_sentencepiece_on_random_ids(model, library):
    rng = Random(9)
    special_ids = [
        0,
        1,
        2,
        259,
        library.piece_to_id("▁"),
        3 + ord(" "),
        *(3 + byte for byte in "▁é😀".encode()),
    ]
    id_pools = [special_ids, range(300), range(32_000)]
    id_lists = [
        [rng.choice(rng.choice(id_pools)) for _ in range(rng.randrange(7))]
        for _ in range(10_000)
    ]
    id_lists += [rng.choices(special_ids, k=4) for _ in range(10_000)]
    assert Decoder(model)(pa.array(id_lists)).to_pylist() == [
        library.decode(ids) for ids in id_lists
    ]


def test_spark_round_trip_matches_sentencepiece(spark, model, library):
    texts = dict(
        enumerate([None, *EDGE_CASE_TEXTS, "Long texts are encoded whole. " * 80_000])
    )
    encoded_df = encode_pieces(documents(spark, texts), model)
    single_pass_df = encode_pieces(documents(spark, texts), model, decode_again=True)
    for result_df in (decode_pieces(encoded_df, model), single_pass_df):
        rows = result_df.toArrow().to_pylist()
        assert len(rows) == len(texts)
        for row in rows:
            assert row["ids"] == library.encode(row["text"] or "")
            assert row["decoded"] == library.decode(row["ids"])


def test_null_arrays_and_null_ids_decode_to_empty_strings(spark, model):
    ids_df = create_literal_df(spark, [[None], [[None, 272]]], "ids array<bigint>")
    assert [row.decoded for row in decode_pieces(ids_df, model).collect()] == [
        "",
        "the",
    ]


def test_rejects_unsupported_model_type(tmp_path):
    (tmp_path / "empty.model").write_bytes(b"")
    with pytest.raises(DataError, match="not of the merge type"):
        load_piece_model(tmp_path / "empty.model")
