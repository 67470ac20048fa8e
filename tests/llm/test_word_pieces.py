"""Token ids from remembered words equal those of the tokenizer library."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from chronolog.llm.word_pieces import WordPieces, default_tokenizer, words_of

# Characters and strings that tokenizers treat differently side by side; the texts are made up.
PARTS = [*"aAbBsStTdl''.,;:!?()<>|-_=\"#&1 9é ÉÀ̸́ß İı\n\t  ", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "'s", "'LL", "don't", "…"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_ids_equal_the_library():
    from tokenizers import Tokenizer

    draw = random.Random(4)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 40))) for _ in range(8000)]
    with open(default_tokenizer(), encoding="utf-8") as f:
        pieces = WordPieces(f.read())
    ids, counts = pieces.texts(words_of(pa.array(texts)))
    expected = [x.ids for x in Tokenizer.from_file(default_tokenizer()).encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(x) for x in expected]
    assert ids.tolist() == [i for x in expected for i in x]
