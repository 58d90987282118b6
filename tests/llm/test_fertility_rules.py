"""Quality rules: counts against a plain version, and noise told from prose."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fxloom.llm.fertility_rules import fertility_measures, judged
from tests.llm.texts import documents, odd_texts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizers")


def _plain(text, model):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    tokens = [t for w in words for t in model.encode(w)]
    share = [n / len(tokens) for n in Counter(tokens).values()]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered),
            len(tokens), sum(map(model.is_byte, tokens)), round(-sum(p * math.log2(p) for p in share), 6))


def test_counts_equal_a_plain_version(spark):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    loop = "one two three four five six "
    rows = odd_texts() + [(1000, loop * 3), (1001, " a b\n\n a b\na b\r\n#x <|y|>\n \n "), (1002, "\x01𐎠 🙂 x " * 4), (1003, "a b c d e a b c d"), (None, "x")]
    got = fertility_measures(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        assert (*tuple(r)[2:9], round(r.token_entropy, 6) + 0.0) == pytest.approx(_plain(texts[r.doc_id], model), abs=2e-6)


def test_noise_is_rejected_and_prose_kept(spark):
    """Made-up prose of common words; every tenth text is random letters or characters outside the vocabulary."""
    rng = random.Random(3)
    common = "the house and water over small time people year way day thing world life hand part child eye place work week".split()
    rows = []
    for i in range(300):
        n = rng.randint(60, 110)
        noise = ["".join(rng.choice("qxzjvkw" if i % 20 else "𐎠𐎡𐎢𐎣") for _ in range(6)) for _ in range(n)]
        rows.append((i, " ".join(noise if i % 10 == 0 else [rng.choice(common) for _ in range(n)])))
    rows += [(500, None), (501, "too short"), (502, "again and again we say " * 9), (None, rows[1][1])]
    got = {r.doc_id: r for r in judged(fertility_measures(documents(spark, rows))).collect()}
    assert [i for i in range(300) if not got[i].kept] == list(range(0, 300, 10))
    assert all(got[i].base_failed and not got[i].kept for i in (500, 501, 502)) and got[None].kept
    nowhere = documents(spark, rows).withColumn("lang", F.lit(None).cast("string"))
    assert judged(fertility_measures(nowhere)).where("kept").count() == 271
    assert judged(fertility_measures(nowhere.limit(0))).count() == 0
