import os
import time

import numpy as np
import pytest

from clickloom.llm.packing import encoded_pieces, pack, packed_bins
from clickloom.llm.tokens import vocabulary_file, word_ids


def _library(plain):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    if plain:
        tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def reference():
    return _library(plain=False)


# Made-up texts: white space of all kinds, contractions, other scripts, a special token's name.
ODD = ["", " ", "a", " a", "a ", "a  b", "a \nb", "a\n b", "\n a b \n", "it 's a'll  x y", "\x1c a\x1c b \x85 q", "\xa0x \xa0 y", "<|endoftext|> x", "a <|endoftext|><|endoftext|>b c <|endoftext|>", "日本語 テキスト", "🙂 é é"]


def test_ids_equal_the_tokenizers_library(reference):
    encoder = word_ids(vocabulary_file())
    plain = _library(plain=True)
    for text in ODD:
        assert np.frombuffer(encoder.encode_document(text), "<u4").tolist() == reference(text), text
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain(text), text


def test_pieces_rebuild_every_document_and_fill_sequences(spark, reference):
    texts = [*ODD, None, "long word " * 3000, "x" * 5000, *["same text again"] * 40]
    rows = [(i if i != 3 else None, t, "x", 1) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, offset string, piece int").repartition(3)
    got = pack(encoded_pieces(documents)).collect()
    by_document, by_sequence = {}, {}
    for r in got:
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc_id, text, *_ in rows:
        pieces = sorted(by_document[doc_id], key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in pieces), "<u4").tolist()
        assert ids == [*reference(text or ""), 2]
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert all(p.length == 1024 for p in pieces[1:])
    for places in by_sequence.values():
        places.sort(key=lambda r: r.offset)
        assert [p.offset for p in places] == [sum(q.length for q in places[:k]) for k in range(len(places))]
        assert sum(p.length for p in places) <= 1024
    assert len(by_sequence) == -(-sum(r.length for r in got) // 1024)


def test_empty_table(spark):
    assert pack(encoded_pieces(spark.createDataFrame([], "doc_id bigint, text string"))).count() == 0


def test_few_more_bins_than_the_total_needs():
    rng = np.random.default_rng(1)
    for _ in range(200):
        lengths = rng.integers(1, 60, 40)
        bins = packed_bins(lengths, 100)
        fill = np.bincount(bins, lengths)
        assert fill.max() <= 100 and fill.min() > 0
        assert len(fill) <= -(-lengths.sum() // 100) + 1


def test_too_long_rows_raise():
    with pytest.raises(ValueError):
        packed_bins(np.array([5, 11]), 10)


def test_even_lengths_take_no_longer_than_mixed_ones():
    """Bins that hold the same lengths are searched once, not one by one."""
    for lengths, bins in ((np.full(100_000, 600), 100_000), (np.full(100_000, 400), 50_000)):
        start = time.process_time()
        assert len(np.unique(packed_bins(lengths, 1024))) == bins
        assert time.process_time() - start < 20


def test_packing_tasks_get_only_numbers_and_lengths(spark):
    """They hold a whole block at once, so token ids must not come along."""
    packed = pack(encoded_pieces(spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")))
    plan = packed._jdf.queryExecution().optimizedPlan().toString().splitlines()
    (step,) = [line for line in plan if "MapInArrow" in line]
    assert "length#" in step and "ids#" not in step
