"""Test the BPE transducer against a reference implementation and tiktoken, and check lossless round trips."""

import codecs
import hashlib
from itertools import pairwise

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import to_sorted_tuples
from tests.comparing import get_executed_plan
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)
from wattvane.errors import ConfigurationError
from wattvane.llm import queries
from wattvane.llm.bpe import (
    Encoder,
    Vocabulary,
    decode_documents,
    decode_stream,
    encode_documents,
)
from wattvane.llm.transducer import MergeTransducer


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_rank_file(queries.RANK_FILE)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def library_encode(vocabulary):
    options = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


def reference_bpe_encode(data, ranks):
    parts = [bytes([byte]) for byte in data]
    while pairs := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    st.lists(st.text("abc", max_size=40)),
)
def test_transducer_matches_reference_bpe_even_with_low_memory_limits(tokens, texts):
    ranks = {
        token.encode(): rank for rank, token in enumerate(["a", "b", "c", *tokens])
    }
    expected = [reference_bpe_encode(text.encode(), ranks) for text in texts]
    assert (
        MergeTransducer(ranks).encode(pa.array(texts * 64, pa.string())).to_pylist()
        == expected * 64
    )
    bounded_transducer = MergeTransducer(ranks, max_transitions=18)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("wattvane.llm.transducer._BYTES_AT_ONCE", 7)
        assert (
            bounded_transducer.encode(pa.array(texts, pa.string())).to_pylist()
            == expected
        )
    assert bounded_transducer.transitions <= 25


def test_very_long_word_keeps_transitions_and_lookahead_bounded(vocabulary):
    transducer = MergeTransducer(vocabulary.ranks)
    transducer.encode(pa.array(["abracadabra" * 20_000]))
    assert transducer.transitions < 100 and transducer.lookahead < 20


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.sampled_from(
            [" ", "  ", "\n", "'s", "'LL", "\x1c", "\x85", "<|endoftext|>", "12"]
        )
    )
)
def test_encoder_matches_tiktoken(encoder, library_encode, parts):
    texts = [*parts, "".join(parts), " ".join(parts)]
    assert encoder.encode(pa.array(texts)).to_pylist() == list(
        map(library_encode, texts)
    )


def test_decode_stream_emits_character_on_its_last_byte():
    assert list(decode_stream(bytes([byte]) for byte in "a😀é".encode())) == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
        "é",
        "",
    ]


@given(
    st.lists(
        st.binary(max_size=4)
        | st.sampled_from([b"\xf0", b"\x9f\x98", b"\x80", b"\xe6", b"\xc3"])
    )
)
def test_decode_stream_matches_one_shot_decode_on_malformed_input(chunks):
    assert "".join(decode_stream(chunks)) == codecs.decode(
        b"".join(chunks), errors="replace"
    )


def test_round_trip_handles_edge_cases_and_empty_input(
    spark, vocabulary, library_encode
):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    rows = decode_documents(encode_documents(docs, vocabulary), vocabulary).collect()
    assert [(row.decoded, row.key) for row in rows] == [
        (row[1] or "", "mine") for row in EDGE_CASE_ROWS
    ]
    assert all(
        row.token_ids == library_encode(row.decoded) for row in rows if row.doc_id != 8
    )
    assert decode_documents(
        encode_documents(make_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_unknown_ids_decode_to_replacement_characters(spark, vocabulary):
    df = spark.createDataFrame(
        [([vocabulary.ranks[b"a"], None, -1, 10**6],), (None,)], "token_ids array<int>"
    )
    assert to_sorted_tuples(decode_documents(df, vocabulary), "decoded") == [
        ("",),
        ("a" + 3 * "\N{REPLACEMENT CHARACTER}",),
    ]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ConfigurationError):
        Vocabulary({b"a": 0})


def test_token_round_trip_query_on_sample_corpus(
    spark, corpus_folder, sample_documents, library_encode
):
    expected = []
    for doc in sample_documents:
        ids = library_encode(doc["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"])
        ]
        expected.append((doc["doc_id"], len(ids), *digests))
    df = queries.token_round_trip(spark, corpus_folder)
    assert (
        get_executed_plan(df).count("ArrowEvalPython"),
        get_executed_plan(df).count("bpe_encode"),
    ) == (1, 1)
    assert to_sorted_tuples(df) == expected
