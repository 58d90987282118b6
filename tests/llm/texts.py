"""Small documents with odd cases, made up for tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, band long, text_sha256 string"


def documents(spark, rows):
    """Documents from (doc_id, text), with further columns whose names operators also use."""
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t), 1, "x") for i, t in rows], SCHEMA)


def odd_texts(seed: int = 0) -> list[tuple[int, str | None]]:
    """Prose with exact and near copies, null, empty, blank, short and very long texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    base, passage = prose(200), prose(30)
    near = base.split()
    near[50] = "changed"
    rows = [base, " ".join(near), base.upper(), base.replace(" ", "\n", 3), None, "", "  \t", "one", "two words", "one",
            prose(40) + " " + passage, prose(10) + " " + passage + " " + prose(20), passage + passage, "é" * 60 + "ß" * 60,
            "é" * 70, "a" * 5000, "a" * 4000, prose(9000)]
    rows += [prose(rng.randint(1, 120)) for _ in range(20)]
    return [(3 * k + 1, t) for k, t in enumerate(rows)]
