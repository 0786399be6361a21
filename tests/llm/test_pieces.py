import sentencepiece
import pytest

from geotrend.llm.pieces import PieceEncoder, decode_pieces, encode_pieces

from tests.llm.conftest import ODD_TEXTS

SCHEMA = "ids string, doc_id bigint, text string"


def as_unigram(model_file):
    """The same pieces and scores, read by the library as a unigram model.

    Field 2 of the model is the trainer's settings, and their field 3 the kind of model (1: unigram).
    """
    data = open(model_file, "rb").read()

    def number(at):
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 128:
                return value, at

    at = 0
    while at < len(data):
        key, body = number(at)
        size, body = number(body)
        if key >> 3 == 2:
            inner = body
            while inner < body + size:
                field, value_at = number(inner)
                if field == 3 << 3:
                    return data[:value_at] + b"\x01" + data[value_at + 1 :]
                inner = number(value_at)[1] if field & 7 == 0 else value_at + 4 if field & 7 == 5 else sum(number(value_at))
        at = body + size
    raise AssertionError("the model names no kind")


@pytest.fixture(scope="module")
def model_file(tokenizers_dir):
    return f"{tokenizers_dir}/piece_bpe_32k.model"


def test_equals_the_library_on_the_same_pieces(spark, model_file):
    texts = [t for t in ODD_TEXTS if t] + ["The quick brown fox's  internationalisation,\nüber-große Straßen", "x" * 500 + " y", "12345 ☃ ▒ ﷽"]
    library = sentencepiece.SentencePieceProcessor(model_proto=as_unigram(model_file))
    got = encode_pieces(spark.createDataFrame([("", i, t) for i, t in enumerate(texts)], SCHEMA), model_file).collect()
    for row in got:
        assert row.ids == library.encode(texts[row.doc_id]), texts[row.doc_id]


def test_round_trip(spark, model_file):
    texts = ODD_TEXTS + ["the long text goes on. " * 5000, "日本語" * 2000, "one", "one"]
    docs = spark.createDataFrame([("", i, t) for i, t in enumerate(texts)] + [(None, None, "no id")], SCHEMA)
    back = decode_pieces(encode_pieces(docs, model_file), model_file).collect()
    assert {r.doc_id: r.text for r in back} == {None: "no id"} | {i: t or "" for i, t in enumerate(texts)}
    assert sorted(map(str, encode_pieces(docs, model_file, read_back=True).collect())) == sorted(map(str, back))
    assert encode_pieces(docs.limit(0), model_file).collect() == []


def test_no_piece_holds_a_line_end(model_file):
    encoder = PieceEncoder(model_file)
    assert not any(b"\n" in encoder.bytes_of[i] or b" " in encoder.bytes_of[i].lstrip(b" ") for i in encoder.ids)
