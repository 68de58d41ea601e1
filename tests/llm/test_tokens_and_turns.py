"""Encoding, packing and chat formatting by exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wordmill.llm import bpe, chat, packing

#: Made up for the tests: white space of all kinds, letters, digits, marks and control strings.
LETTERS = [*"      \n\t\r\x0b\x1c\x85\xa0　​'sdtrevmlaAbé中1²9-", "<|endoftext|>", "\U0001f642"]
TURNS = r"<\turn> </turn> \</turn> <turn:text> <turn>"


def _texts(n: int) -> list[str | None]:
    rng = random.Random(5)
    return [None, "", " ", "a" * 5000, *("".join(rng.choices(LETTERS, k=rng.randint(1, 40))) for _ in range(n))]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = _texts(800)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    for row in bpe.decode_ids(bpe.encode_texts(df, ranks), ranks).collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_perfect_hash_knows_its_keys_only():
    table = {str(i).encode(): i for i in range(5000)}
    found = bpe.PerfectHash(table)
    assert all(found.get(k) == v for k, v in table.items()) and found.get(b"x") is None and None not in found.slots


def test_packing_places_every_id_once(spark):
    texts = _texts(600)
    vocabulary = packing.vocabulary_file()
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    rows = packing.pack_documents(df, vocabulary, size=64).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r["start"], np.frombuffer(r["ids"], np.int32)) for r in rows if r["doc_id"] == i)
        assert np.concatenate([p for _, p in pieces]).tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + len(r["ids"]) // 4
    assert max(ends.values()) == 64 and sum(v < 64 for v in ends.values()) <= 1


def test_layouts_become_the_same_turns(spark):
    # made up for the test
    said = [("user", TURNS), ("assistant", TURNS)]
    rows = [{"id": 1, "messages": [{"role": r, "content": t} for r, t in said]}, {"id": 2, "prompt": TURNS, "response": TURNS},
            {"id": 3, "conversations": [{"from": "human", "value": TURNS}, {"from": "gpt", "value": TURNS}]},
            {"id": 4, "instruction": TURNS, "output": TURNS}, {"id": 5, "other": "x"}]
    kinds = ("id long, messages array<struct<role string, content string>>, prompt string, response string, "
             "conversations array<struct<from string, value string>>, instruction string, output string, other string")
    names = [part.split()[0] for part in ("id", "messages", "prompt", "response", "conversations", "instruction", "output", "other")]
    data = [tuple([tuple(m.values()) for m in v] if isinstance(v := r.get(n), list) else v for n in names) for r in rows]
    done = chat.format_chat(chat.to_turns(spark.createDataFrame(data, kinds)))
    got = {r["id"]: r for r in done.select("id", "chat", chat.read_turns(F.col("formatted")).alias("back"),
                                           chat.trained_text(F.col("segments")).alias("loss")).collect()}
    for i in range(1, 5):
        assert [tuple(t) for t in got[i]["chat"]] == [tuple(t) for t in got[i]["back"]] == said
        assert got[i]["loss"] == TURNS
    assert got[5]["chat"] is None and got[5]["back"] is None
