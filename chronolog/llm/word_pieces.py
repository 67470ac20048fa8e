"""Token ids of words, for tokenizers that drop white space.

Such a tokenizer treats the words of a text independently, so each distinct word is
encoded once and looked up after that. Words are cut at ASCII white space and between a
letter and a mark, and capitals don't count, so there are fewer distinct ones; what else
the tokenizer splits at, or special strings inside a word, it handles itself.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from chronolog.llm.text_arrays import BYTE_VALUES, LOWERED_VALUES, SPACED, Words, span_hashes

KEPT_WORDS = 600_000  # in memory per Python worker, some 25 MB; beyond that the rarer half goes
AT_A_TIME = 4096  # words encoded in one call
TOGETHER = 256  # words in one text of that call
BETWEEN = "|"  # a word between them, which must have one id
PROBE = "Ab  c1 .\nd's\t<e> | f (g, h -i :j;"
TOUCHING = "Ab  c1 .\nd's\t<e> | f(g, h-i:j;"  # which the tokenizer must cut as it does the probe

_letters = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_marks = np.isin(np.arange(256), [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"])


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def shared_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """The tokenizer file's text, read here and sent to every executor."""
    from tokenizers import Tokenizer

    with open(path or default_tokenizer(), encoding="utf-8") as f:
        text = f.read()
    encode = lambda x: Tokenizer.from_str(text).encode(x, add_special_tokens=False).ids
    single = [i for word in PROBE.lower().split() for i in encode(word)]
    if not encode(PROBE) == encode(TOUCHING) == single or len(encode(BETWEEN)) != 1:
        raise ValueError(f"{path}: this tokenizer doesn't encode words independently")
    return spark.sparkContext.broadcast(text)


def _with_special(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Indices of the words that may hold a special string such as <|endoftext|>."""
    opening = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    return np.unique(np.searchsorted(starts, opening, "right") - 1)


def _cuts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where a mark follows a letter, but for words with special strings."""
    found = np.flatnonzero(_letters[data[:-1]] & _marks[data[1:]]) + 1
    special = _with_special(data, starts)
    return found[~np.isin(np.searchsorted(starts, found, "right") - 1, special)] if len(special) else found


def words_of(texts: pa.Array) -> Words:
    """The words of a batch of texts, as this module cuts and compares them."""
    words = Words(texts, SPACED, LOWERED_VALUES, _cuts)
    special = _with_special(words.data, words.starts)
    if len(special):  # capitals count in special strings
        words.hashes[special] = span_hashes(words.data, BYTE_VALUES, words.starts[special], words.ends[special])
    return words


class WordPieces:
    """Encodes words, remembering those seen before."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.between = self._ids([BETWEEN])[0][0]
        self.known = np.empty(0, np.uint64)  # hashes, sorted
        self.slot = np.empty(0, np.int64)  # which of the encoded words each is
        self.uses = np.empty(0, np.int64)
        self.first = np.zeros(1, np.int64)  # where each encoded word's ids begin
        self.ids = np.empty(0, np.uint32)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget_rare(self) -> None:
        """Keep the half of the words that occurred in most slices of text."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: KEPT_WORDS // 2])
        self.ids, ends = self._gather(self.slot[kept])
        self.known, self.uses, self.slot, self.first = self.known[kept], self.uses[kept], np.arange(len(kept)), ends

    def _gather(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the encoded words ``slots``, and where each one's begin."""
        begin, count = self.first[slots], self.first[slots + 1] - self.first[slots]
        ends = np.concatenate([[0], np.cumsum(count)])
        return self.ids[np.repeat(begin - ends[:-1], count) + np.arange(ends[-1])], ends

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each word has.

        Words share a text, with ``BETWEEN`` after each but the last: a text costs the
        tokenizer more than a word. If a word has that id too, its text is taken apart."""
        parts, counts = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for i in range(0, len(words), AT_A_TIME):
            groups = [words[j : j + TOGETHER] for j in range(i, min(i + AT_A_TIME, len(words)), TOGETHER)]
            for group, found in zip(groups, self._ids([f" {BETWEEN} ".join(group) for group in groups])):
                ids = np.array(found, np.uint32)
                cuts = np.flatnonzero(ids == self.between)
                if len(cuts) == len(group) - 1:
                    parts.append(ids[ids != self.between])
                    counts.append(np.diff(cuts, prepend=-1, append=len(ids)) - 1)
                else:
                    single = self._ids(group)
                    parts.append(np.fromiter((x for ids in single for x in ids), np.uint32))
                    counts.append(np.array([len(ids) for ids in single]))
        return np.concatenate(parts), np.concatenate(counts)

    def texts(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and how many each text has."""
        if len(self.known) > KEPT_WORDS:
            self._forget_rare()
        distinct, example, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        old = at < len(self.known)
        old[old] = self.known[at[old]] == distinct[old]
        self.uses[at[old]] += 1
        slot = np.empty(len(distinct), np.int64)
        slot[old] = self.slot[at[old]]
        if not old.all():
            new = ~old
            ids, counts = self.encode(words.strings(example[new]).to_pylist())
            slot[new] = np.arange(len(counts)) + len(self.first) - 1
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)])
            self.ids = np.concatenate([self.ids, ids])
            self.known = np.insert(self.known, at[new], distinct[new])
            self.slot = np.insert(self.slot, at[new], slot[new])
            self.uses = np.insert(self.uses, at[new], 1)
        ids, ends = self._gather(slot[inverse])
        return ids, np.diff(ends[words.first])
