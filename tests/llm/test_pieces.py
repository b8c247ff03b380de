import io

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from daybook.llm.pieces import UNIGRAM, decode_pieces, encode_pieces, encoder, read_model

TEXTS = [
    "", " ", "   ", "Hello  world", " a  b ", "x\ny\tz", "é中😀\x00a", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "1234 5,678",
    "é Å ½ ﬁ", "a" * 5000, "中文" * 2000, "the     quick\r\nbrown", "-----====>>>>", "https://www.example.com/a_b?c=d&e=%20",
]


def as_unigram(model):
    """The same pieces and scores, to be searched for the best total score."""
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    spec.trainer_spec.model_type = UNIGRAM
    return spec.SerializeToString()


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return TEXTS + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]


def split(coder, texts):
    ids, ends = coder.encode(texts)
    return [ids[a:b].tolist() for a, b in zip(ends, ends[1:])]


def test_merged_vocabulary_gives_the_ids_of_its_merges(texts):
    model = read_model()
    ours = split(encoder(model), texts)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert ours == library.encode(texts)


def test_unigram_vocabulary_gives_the_best_score(texts):
    model = as_unigram(read_model())
    coder = encoder(model)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    total = lambda ids: sum(coder.vocabulary.scores[i] for i in ids if i >= 259)
    for text, ids, theirs in zip(texts, split(coder, texts), library.encode(texts)):
        assert ids == theirs or total(ids) >= total(theirs) - 1e-3 * abs(total(theirs)), text[:80]


def test_round_trip_with_odd_rows(spark):
    model = read_model()
    rows = list(enumerate([*TEXTS, None, "a▁b", "same", "same", "▁"]))
    docs = spark.createDataFrame(rows, "token_ids long, text string")
    docs = docs.selectExpr("token_ids as n", "text", "'x' as token_ids")
    back = decode_pieces(encode_pieces(docs, model).drop("text"), model).collect()
    assert sorted((r.n, r.text) for r in back) == rows
    assert encode_pieces(docs.limit(0), model).collect() == []
