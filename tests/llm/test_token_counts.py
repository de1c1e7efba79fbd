"""Token counts against the tokenizer itself.  All texts are made up."""

from __future__ import annotations

import json
import random

import pytest
from tokenizers import Tokenizer

from tessera.llm import token_counts

ODD = [*" \t\n\r\x0b\x00\x85  ​'ab1Zsdlre.,<|>_-", "é", "中", "😀", "٠", "²", "'ll", "'S", "  ", "\n \n", "<|endoftext|>", " house"]


@pytest.fixture(scope="module")
def vocabulary():
    return token_counts.default_vocabulary()


def test_counts_equal_the_tokenizer(spark, vocabulary):
    draw = random.Random(5)
    texts = ["".join(draw.choices(ODD, k=draw.randint(0, 14))) for _ in range(20_000)] + ["a" * 30_000, "ab " * 40_000, " " * 5000]
    rows = [(i, t, "clash") for i, t in enumerate([None, *texts, texts[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    tokenizer = Tokenizer.from_file(vocabulary)
    want = [len(e.ids) for e in tokenizer.encode_batch([t or "" for _, t, _ in rows], add_special_tokens=False)]
    assert [r.n_tokens for r in token_counts.count_tokens(docs, vocabulary).orderBy("doc_id").collect()] == want
    assert token_counts.count_tokens(docs.limit(0), vocabulary).count() == 0


def test_whole_tokens_are_single_tokens(vocabulary):
    whole = token_counts.whole_tokens(vocabulary)
    tokenizer = Tokenizer.from_file(vocabulary)
    assert len(whole) > 40_000
    assert all(len(e.ids) == 1 for e in tokenizer.encode_batch(whole, add_special_tokens=False))


def test_other_tokenizers_are_refused(vocabulary, tmp_path):
    with open(vocabulary, encoding="utf-8") as file:
        settings = json.load(file)
    settings["pre_tokenizer"]["add_prefix_space"] = True
    other = tmp_path / "other.json"
    other.write_text(json.dumps(settings), encoding="utf-8")
    with pytest.raises(ValueError, match="plain byte-level"):
        token_counts.special_strings(str(other))
