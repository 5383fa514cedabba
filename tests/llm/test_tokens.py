"""Test token counting, encoding and decoding against the SentencePiece library."""

import random
import struct

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql.functions import lit

from crowdtone.llm import queries
from crowdtone.llm.tokens.codec import decode_tokens, encode_texts
from crowdtone.llm.tokens.counts import TokenCounter, count_tokens
from crowdtone.llm.tokens.merges import find_reachable_tokens
from crowdtone.llm.tokens.viterbi import Segmenter
from crowdtone.llm.tokens.vocabulary import Vocabulary
from tests.comparison import collect_sorted_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text

UNIGRAM, BPE = 1, 2


def write_model(path, scores, model_type, squeeze_spaces=False):
    """Write a SentencePiece model protobuf directly from the given scores, without training."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        payload = encode_field(1, text.encode()) + b"\x15" + struct.pack("<f", score)
        return encode_field(1, payload + bytes([0x18, piece_type]))

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [
        encode_piece(text.replace(" ", "▁"), score, 1) for text, score in scores.items()
    ]
    trainer_spec = encode_field(2, bytes([0x18, model_type]) + b"\x98\x02\x01")
    path.write_bytes(
        b"".join(pieces) + trainer_spec + encode_field(3, bytes([0x20, squeeze_spaces]))
    )
    return Vocabulary.read(path), sentencepiece.SentencePieceProcessor(
        model_file=str(path)
    )


def segment(vocabulary, texts):
    return Segmenter(vocabulary)(pa.array([f" {text}" for text in texts])).to_pylist()


def test_corpus_token_counts_match_sentencepiece(spark, data_dir, corpus, library):
    counts = [len(ids) for ids in library.encode([row["text"] for row in corpus])]
    assert collect_sorted_tuples(queries.token_counts(spark, data_dir)) == sorted(
        (row["doc_id"], len(row["text"].encode()), count, count > 4096)
        for row, count in zip(corpus, counts)
    )


def test_corpus_encoding_matches_sentencepiece_and_round_trips(
    spark, data_dir, corpus, library
):
    encoded_df = queries.encoded_documents(spark, data_dir)
    assert collect_sorted_tuples(
        encoded_df, "doc_id", "token_ids", "round_trip"
    ) == sorted((row["doc_id"], library.encode(row["text"]), True) for row in corpus)


def test_handles_edge_cases_duplicates_long_texts_and_column_name_collisions(
    spark, vocabulary, library
):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 60_000), "ab" * 20_000]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    docs = documents(spark, rows).withColumns(
        {"n_tokens": lit("x"), "token_ids": lit(1)}
    )
    encoded_df = encode_texts(count_tokens(docs, vocabulary), vocabulary)
    result = decode_tokens(encoded_df, vocabulary, into="lang").collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.token_ids == library.encode(row.text or "")
        assert (row.n_tokens, row.lang) == (len(row.token_ids), row.text or "")


def test_literal_space_marker_counts_as_space_but_round_trips(
    spark, vocabulary, library
):
    docs = count_tokens(documents(spark, [(1, "▁a▁ b")]), vocabulary)
    row = decode_tokens(encode_texts(docs, vocabulary), vocabulary).first()
    assert row.n_tokens == len(library.encode("▁a▁ b"))
    assert row.text == library.decode(row.token_ids) == "▁a▁ b"


def test_decodes_valid_null_and_out_of_range_ids(spark, vocabulary, library):
    valid_sequences = [
        [],
        [1, 272, 2],
        [0, 272],
        [35, 272],
        [259, 272],
        [3 + 0xC3, 272],
        [1],
    ]
    sequences = [*valid_sequences, None, [272, None, -5, 32_000]]
    df = spark.createDataFrame(enumerate(sequences), "place int, token_ids array<int>")
    assert [
        text
        for _, text in collect_sorted_tuples(
            decode_tokens(df, vocabulary), "place", "text"
        )
    ] == [
        *map(library.decode, valid_sequences),
        "",
        "the ⁇  ⁇  ⁇ ",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    docs = encode_texts(count_tokens(documents(spark, []), vocabulary), vocabulary)
    assert decode_tokens(docs, vocabulary).collect() == []


def test_random_piece_sequences_match_sentencepiece(vocabulary, library):
    rng = random.Random(0)
    pieces = list(vocabulary.ids)
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 20))) for _ in range(2_000)]
    texts += [
        "".join(rng.choices("ab  -=e*", k=rng.randint(1, 150))) for _ in range(300)
    ]
    expected = library.encode(texts)
    assert segment(vocabulary, texts[-600:]) == expected[-600:]
    assert TokenCounter(vocabulary)(pa.array(texts)).to_pylist() == list(
        map(len, expected)
    )


def test_unreachable_bpe_piece_is_not_encoded_as_single_token(tmp_path):
    scores = {"bc": -1, "ab": -2, "cd": -3, "abcd": -4, **dict.fromkeys(" abcd", -9)}
    vocabulary, processor = write_model(tmp_path / "model", scores, BPE)
    assert set(dict(find_reachable_tokens(vocabulary))) == set(scores) - {"abcd"}
    assert TokenCounter(vocabulary)(pa.array(["abcd"])).to_pylist() == [4]
    assert segment(vocabulary, ["abcd"]) == [processor.encode("abcd")]


@pytest.mark.parametrize("model_type", [BPE, UNIGRAM])
@pytest.mark.parametrize("seed", range(4))
def test_models_with_tied_and_unordered_scores(tmp_path, model_type, seed):
    rng = random.Random(seed)
    pieces = [
        *" abc",
        *("".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(90)),
    ]
    scores = {piece: -rng.randint(1, 12) for piece in pieces}
    vocabulary, processor = write_model(tmp_path / "model", scores, model_type)
    texts = [
        "".join(rng.choices("aaabbbccé ", k=rng.randint(1, 70))) for _ in range(300)
    ]
    expected = processor.encode(texts)
    assert segment(vocabulary, texts) == expected
    if model_type == BPE:
        assert TokenCounter(vocabulary)(pa.array(texts)).to_pylist() == list(
            map(len, expected)
        )


def test_rejects_model_with_text_normalization(tmp_path):
    with pytest.raises(ValueError, match="rewrites text"):
        write_model(tmp_path / "model", {"a": -1}, BPE, squeeze_spaces=True)
