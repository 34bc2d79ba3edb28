"""Token counts, ids and decoded texts equal those of the tokenizers library."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagtrends.llm import bpe
from tagtrends.llm.queries import tokenizer_path
from tagtrends.llm.token_counts import LONG_PIECE, count_after_merges, count_tokens, piece_counter
from tagtrends.llm.tokenizer_files import read_tokenizer

from .rows import SCHEMA, documents, odd_documents, prose


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    letters = "ab  \n\t\x1c é中'sT12½²_.,! \0Z"
    made = ["".join(r.choice(letters) for _ in range(r.randrange(40))) for _ in range(400)]
    return [None, "", " ", "  a", "a  ", "\n x", "a\n\n x", "a   b", "it's we'LL", "aaaa" * 900, "ababab" * 200,
            " <|endoftext|> <|endoftext|>x", prose(1, 300), *made]


def test_counts_and_ids_match_the_library(spark, texts):
    library = Tokenizer.from_file(tokenizer_path())
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    docs = documents(spark, texts)
    counted = {r.doc_id: r for r in count_tokens(docs, tokenizer_path()).collect()}
    encoded = bpe.encode(docs, tokenizer_path())
    rows = encoded.select("doc_id", "token_ids", bpe.ids_digest(F.col("token_ids")).alias("digest"),
                          bpe.decode(spark, F.col("token_ids"), tokenizer_path()).alias("decoded")).collect()
    for r in rows:
        ids, text = want[r.doc_id], texts[r.doc_id] or ""
        assert r.token_ids == ids and r.decoded == text == library.decode(ids, skip_special_tokens=False)
        assert r.digest == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert (counted[r.doc_id].n_tokens, counted[r.doc_id].n_bytes) == (len(ids), len(text.encode()))


def test_pieces_merged_together_count_as_one_by_one():
    tokenizer, r = read_tokenizer(tokenizer_path()), random.Random(5)
    start = [tokenizer.tokens[bytes([b])] for b in range(256)]
    pieces = {bytes(r.choice(letters) for _ in range(r.randrange(1, LONG_PIECE + 4)))
              for letters in (b"a", b"ab", b" etaoinshr", bytes(range(256))) for _ in range(500)}
    together = piece_counter(tokenizer).encode(pieces)
    assert together == {p: count_after_merges([start[b] for b in p], tokenizer.merges) for p in pieces}
    assert piece_counter(tokenizer).encode([]) == {}


def test_odd_rows_and_clashing_names(spark):
    docs = odd_documents(spark).withColumn("N_Tokens", F.lit("old")).withColumn("token_ids", F.lit(1))
    assert count_tokens(docs, tokenizer_path()).count() == bpe.encode(docs, tokenizer_path()).count() == docs.count()
    assert count_tokens(docs, tokenizer_path()).schema["n_tokens"].dataType.simpleString() == "bigint"
    empty = spark.createDataFrame([], SCHEMA)
    assert bpe.encode(empty, tokenizer_path()).count() == count_tokens(empty, tokenizer_path()).count() == 0


def test_other_kinds_of_tokenizer_are_refused(spark):
    with pytest.raises(ValueError):
        count_tokens(documents(spark, ["a"]), os.path.join(os.path.dirname(tokenizer_path()), "word_bpe_49k.json"))
