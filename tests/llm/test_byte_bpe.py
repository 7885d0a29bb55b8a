"""Word merges against the tiktoken library with the same ranks."""

from __future__ import annotations

import os
import random

import regex
import tiktoken

from ledgerline.llm.byte_bpe import PATTERN, RANK_FILE, merge_word, read_ranks


def test_same_ids_as_tiktoken():
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    random.seed(4)
    texts = ["".join(random.choices("aabt \n\t'sé日😀12 ", k=200)) for _ in range(100)]
    for text in [*texts, "", "a" * 3000, " " * 300 + "x", "<|endoftext|>"]:
        ids = [i for word in regex.findall(PATTERN, text) for i in merge_word(word.encode(), ranks)]
        assert ids == library.encode_ordinary(text)
