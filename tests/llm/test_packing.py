import json
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerloom.llm import packing
from ledgerloom.llm.token_ids import load_encoding, token_ids
from tests.llm.rows import SCHEMA, documents, odd_documents


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_those_of_the_tokenizers_library(vocabulary):
    theirs = Tokenizer.from_file(vocabulary)
    ours = load_encoding(vocabulary)
    parts = [*" \n\t abcd'srtéßж中👍,.!?0129<|>  ", "  ", "'s", "the", "<|endoftext|>", "\r\n", " ing", " "]
    draw = random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 25)))
        assert token_ids(ours, text).tolist() == theirs.encode(text, add_special_tokens=False).ids, json.dumps(text)


def check(rows, texts, vocabulary):
    """Every document comes back whole from its pieces, and sequences have no gaps."""
    encoding = load_encoding(vocabulary)
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(np.array(r.ids, dtype="<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        whole[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text in texts.items():
        ids = [i for _, part, _ in sorted(whole[doc]) for i in part]
        assert ids == [*token_ids(encoding, text).tolist(), 0] and {t for _, _, t in whole[doc]} == {len(ids)}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.WINDOW
    return sum(r.length for r in rows) / (packing.WINDOW * len(sequences))


def test_round_trip_with_little_padding(spark, vocabulary):
    draw = random.Random(5)
    texts = [" ".join(draw.choice(["alpha", "beta", "gamma."]) for _ in range(draw.randint(0, 900))) for _ in range(400)]
    df = documents(spark, texts).coalesce(2)
    rows = packing.pack_documents(df, vocabulary).collect()
    assert check(rows, dict(enumerate(texts)), vocabulary) > 0.98


def test_odd_rows(spark, vocabulary):
    df = odd_documents(spark).where("doc_id is null or doc_id <> 5")
    rows = packing.pack_documents(df, vocabulary).collect()
    check(rows, {r.doc_id: r.text for r in df.collect()}, vocabulary)
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), vocabulary).count() == 0


def test_sequences_follow_the_written_order(spark, scratch):
    """Files of unequal size, the smallest first; every document fills one sequence."""
    text = F.concat(F.repeat(F.lit(" a"), packing.WINDOW - 2), F.lit(" b"))
    for number, (first, end) in enumerate([(0, 2), (2, 12), (12, 15), (15, 75), (75, 76)]):
        spark.range(first, end, 1, 1).select(F.col("id").alias("doc_id"), text.alias("text")).write.parquet(f"{scratch}/{number}")
        (part,) = (name for name in os.listdir(f"{scratch}/{number}") if name.startswith("part-"))
        os.makedirs(f"{scratch}/all", exist_ok=True)
        os.link(f"{scratch}/{number}/{part}", f"{scratch}/all/part-{number:05d}-{part[11:]}")
    rows = corpus_pipeline.packed(spark, spark.read.parquet(f"{scratch}/all"), scratch).collect()
    assert [r.doc_id for r in sorted(rows, key=lambda r: r.sequence_id)] == list(range(76))


def test_level_choice_is_the_one_with_the_smallest_sum_of_squares():
    draw = random.Random(2)
    packer = packing.Packer(window=16)
    for i in range(500):
        size = draw.randint(1, 15)

        def after(level, size=size):
            counts = packer.levels.copy()
            counts[level] -= level > 0
            counts[level + size] += 1
            return int((counts[1:-1] ** 2).sum())

        possible = [h for h in range(0, 17 - size) if h == 0 or packer.levels[h]]
        assert after(packer.best_level(size)) == min(map(after, possible))
        packer.add(packing.Piece(i, 0, np.zeros(size, dtype="<u4"), size))


def test_open_windows_are_bounded():
    packer = packing.Packer(window=16, max_open=20)
    for i in range(1000):
        packer.add(packing.Piece(i, 0, np.full(9, i, dtype="<u4"), 9))
        assert packer.count <= 20
    packer.pour()
    assert sum(len(p.ids) for w in packer.done for p in w) == 9000
    assert len(packer.done) < 9000 / 16 * 1.06
