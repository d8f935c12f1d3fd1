"""Encoding by a ranked byte-level vocabulary with the tiktoken library."""

from __future__ import annotations

import base64
import re

import numpy as np
from tiktoken import Encoding

#: How byte-level vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space as the pattern understands it.
_SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: White space from this length on may be too long for the pattern's look ahead.
LONG_RUN = 10_000


class RankedVocabulary:
    """Byte strings with ranks; can be sent to tasks, where it is built once."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self._build()

    @classmethod
    def from_file(cls, path: str) -> RankedVocabulary:
        """Read lines of a base64 string and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(piece): int(rank) for piece, rank in (x.split() for x in lines if x.strip())})

    def _build(self) -> None:
        self.encoding = Encoding("ranked", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        self.runs = Encoding("runs", pat_str=r"\s+", mergeable_ranks=self.ranks, special_tokens={})

    def __getstate__(self) -> dict[bytes, int]:
        return self.ranks

    def __setstate__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self._build()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; strings of special tokens are text."""
        try:
            return self.encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # white space too long for the pattern
            return self.encode_by_runs(text)

    def encode_by_runs(self, text: str, long_run: int = LONG_RUN) -> np.ndarray:
        """As :meth:`encode`, with long white space taken out and encoded as the one word it is.

        Its last character belongs to what follows, unless the text ends there.
        """
        out, done = [], 0
        for run in re.finditer(_SPACE + "{%d,}" % long_run, text):
            stop = run.end() if run.end() == len(text) else run.end() - 1
            out.append(self.encoding.encode_to_numpy(text[done:run.start()], disallowed_special=()))
            out.append(self.runs.encode_to_numpy(text[run.start():stop], disallowed_special=()))
            done = stop
        return np.concatenate([*out, self.encoding.encode_to_numpy(text[done:], disallowed_special=())])
