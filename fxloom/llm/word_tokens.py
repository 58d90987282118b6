"""Token ids of whole texts, encoding each distinct word once."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A run of marks between a letter or digit and white space is a token boundary for
# the tokenizer as well, so it can be cut off as a word of its own.
_CUT_MARKS = r"([\p{L}\p{N}])([.,!?*%$&#|:;]+)(\s|$)"
MEMORY_WORDS = 400_000


def tokenizer_path(path: str | None = None) -> str:
    """The given tokenizer file, or the 49k-word vocabulary in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The concatenated ranges [start, start + length)."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)


class WordTokens:
    """A tokenizer of lower-cased words separated by white space, with a bounded memory of words.

    Encoding a text equals encoding its words one by one, since such a tokenizer
    never joins characters across white space. Texts that may quote a special
    token (they hold ``<|``) are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}

    @staticmethod
    @lru_cache(maxsize=2)
    def of(path: str) -> "WordTokens":
        """The worker's own tokenizer for a file, kept between tasks."""
        return WordTokens(path)

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and n+1 offsets of the texts among them."""
        whole = pc.match_substring(texts, "<|")
        cut = pc.replace_substring_regex(pc.ascii_lower(texts), _CUT_MARKS, r"\1 \2\3")
        words = pc.ascii_split_whitespace(pc.if_else(whole, "", cut))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self._known) > MEMORY_WORDS:
            self._known.clear()
        new = [w for w in distinct if w not in self._known]
        self._known.update(zip(new, self._ids(new)))
        ids = [self._known[w] for w in distinct]
        size = np.fromiter((len(x) // 4 for x in ids), np.int64, len(ids))
        flat = np.frombuffer(b"".join(ids), "<u4")
        code = coded.indices.to_numpy()
        tokens = flat[ranges((np.cumsum(size) - size)[code], size[code])]
        at = np.concatenate(([0], np.cumsum(size[code])))[words.offsets.to_numpy() - words.offsets[0].as_py()]
        if pc.any(whole).as_py():
            rest = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
            own = dict(zip(rest.tolist(), self._ids([texts[int(i)].as_py() for i in rest])))
            parts = [np.frombuffer(own[i], "<u4") if i in own else tokens[at[i]:at[i + 1]] for i in range(len(texts))]
            tokens = np.concatenate(parts)
            at = np.concatenate(([0], np.cumsum([len(p) for p in parts])))
        return tokens, at
