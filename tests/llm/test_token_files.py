
import numpy as np
import pytest
from tokenizers import Tokenizer

from geotrend.llm import token_files as files
from geotrend.llm.token_files import read_token_files, write_token_files
from geotrend.session import scratch_path

from tests.llm.conftest import ODD_TEXTS

SCHEMA = "lang string, doc_id bigint, text string, start int"


def test_files_hold_the_ids_of_whole_texts_in_order_of_id(spark, tokenizers_dir):
    tokenizer_file = f"{tokenizers_dir}/byte_bpe_50k.json"
    texts = ODD_TEXTS + ["the same words again and again. " * 3000, "one"]
    rows = [("en", 7 * i % 23, text, 0) for i, text in enumerate(texts)] + [(None, None, "no id", 1)]
    path = scratch_path(spark, "token-files")
    write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(3), path, tokenizer_file, 2)
    got = read_token_files(spark, path).orderBy("start").collect()
    plain = Tokenizer.from_file(tokenizer_file)
    start = 0
    for row, (_, doc_id, text, _) in zip(got, sorted(rows, key=lambda r: -1 if r[1] is None else r[1]), strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_empty_table(spark, tokenizers_dir):
    path = scratch_path(spark, "token-files")
    write_token_files(spark.createDataFrame([], SCHEMA), path, f"{tokenizers_dir}/byte_bpe_50k.json", 2)
    assert read_token_files(spark, path).collect() == []


@pytest.mark.parametrize("count", [1, 5, 1024, 5000])
def test_blocks_decode_alone_and_damage_is_found(count, monkeypatch):
    monkeypatch.setattr(files, "BLOCK_TOKENS", 2000)
    rng = np.random.default_rng(count)
    tokens = (rng.zipf(1.3, count) % 50_000).astype(np.uint32)
    segment = files.encode_segment(0, 0, files.pa.array([1]), np.array([count]), tokens)
    assert (files.decode_segment(segment) == tokens).all()
    last = len(segment["blocks"]) - 1
    assert (files.decode_segment(segment, last) == tokens[2000 * last :]).all()
    damaged = bytearray(segment["payload"])
    damaged[-1] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        files.decode_segment(segment | {"payload": bytes(damaged)})


def test_frequencies_of_many_rare_ids_fill_the_table():
    table = files.FrequencyTable.of(np.append(np.arange(200_000), np.zeros(9_000_000, int)))
    assert table.frequencies.sum() == 1 << files.TABLE_BITS and table.frequencies.min() == 1
