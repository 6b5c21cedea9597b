import hashlib
import struct

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crewtally.llm import bpe, queries
from crewtally.llm.support.tokenizer_files import read_tokenizer, tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_random_words


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request):
    path = tokenizer_path(request.param)
    spec = read_tokenizer(path)
    return path, Tokenizer.from_file(path), bpe.Encoder(spec), bpe.Decoder(spec)


@settings(max_examples=150, deadline=None, database=None)
@given(texts=st.lists(st.text() | st.text("aAsé't \n\xa01!<|>ÿµ\xad"), max_size=6))
def test_encode_and_decode_match_reference_tokenizer(vocabulary, texts):
    _, reference, encoder, decoder = vocabulary
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert decoder.decode(ids).to_pylist() == reference.decode_batch(expected, False)


def test_handles_edge_case_and_very_long_texts(vocabulary, documents):
    path, reference, *_ = vocabulary
    long_texts = [
        "a" * 50_001,
        "".join(make_random_words(1, 3_000)),
        " ".join(make_random_words(2, 60_000)),
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS + long_texts), (None, "no id"), (3, "one")]
    result = bpe.decode(bpe.encode(documents(rows), path), path).collect()
    assert len(result) == len(rows)
    for row in result:
        assert (
            row.token_ids
            == reference.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded_text == reference.decode(
            row.token_ids, skip_special_tokens=False
        )
    columns = ["doc_id", "token_ids", "decoded_text"]
    round_trip_rows = bpe.round_trip(documents(rows), path).select(*columns).collect()
    assert_same_rows(
        round_trip_rows, [[row[name] for name in columns] for row in result]
    )
    assert bpe.decode(bpe.encode(documents([]), path), path).collect() == []


def test_unmergeable_bytes_force_token_boundary(vocabulary):
    _, _, encoder, _ = vocabulary
    boundaries = encoder.forced_cuts(np.frombuffer(b"the\x01", np.uint8))
    assert boundaries.tolist() == [False, False, True, True]


def test_decode_skips_unknown_and_null_ids(vocabulary):
    *_, decoder = vocabulary
    ids = pa.array([None, [], [None, 0, -5, 10**6]], pa.list_(pa.int32()))
    assert decoder.decode(ids).to_pylist() == ["", "", "!"]


def test_rejects_unsupported_tokenizer_config(vocabulary):
    spec = read_tokenizer(vocabulary[0]) | {"normalizer": {"type": "NFKC"}}
    with pytest.raises(ValueError, match="not supported"):
        bpe.Encoder(spec)


def test_query_hashes_token_ids_and_decoded_text(spark, data_dir):
    reference = Tokenizer.from_file(tokenizer_path(queries.BPE_TOKENIZER))
    expected = []
    for doc in pq.read_table(data_dir / "sf0.001/documents.parquet").to_pylist():
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_same_rows(
        queries.bpe_round_trip(spark, str(data_dir / "sf0.001")).collect(), expected
    )
