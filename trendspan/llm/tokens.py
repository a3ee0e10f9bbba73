"""Token ids of whole texts with a public byte-level BPE vocabulary.

Words recur, so their ids are looked up; the vocabulary's own encoder sees each
word once for each task. Texts where a word's ids could depend on its
neighbours are encoded whole.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import tiktoken

#: How the vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Words that a task remembers before it starts afresh.
REMEMBERED = 600_000


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class WordIds:
    """Token ids of texts, as little-endian 32-bit numbers in bytes.

    A text is split at single spaces and line breaks. A word then has the ids
    that it has after a space, or after a line break, anywhere. ``None`` stands
    for words that touch more white space; their texts are encoded whole.
    """

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})
        self.line_break = ranks[b"\n"]
        self.known: dict[str, bytes | None] = {}

    def whole(self, text: str) -> bytes:
        """Ids of a text by itself; the end-of-text mark is one token."""
        ids = (self.encoding.encode(text, allowed_special="all") if END_OF_TEXT in text
               else self.encoding.encode_ordinary(text))
        return np.array(ids, "<u4").tobytes()

    def learn(self, words: list[str]) -> None:
        """Look up new words in one call, one to a line; a line's first word comes as ``\\n`` and the word."""
        plain = []
        for word in words:
            body = word[1:] if word[:1] == "\n" else word
            if not body or body[0].isspace() or body[-1].isspace():
                self.known[word] = None
            else:
                plain.append(word)
        if not plain:
            return
        text = "".join([w if w[0] == "\n" else "\n " + w for w in plain])
        ids = np.array(self.encoding.encode_ordinary(text), "<u4")
        starts = np.flatnonzero(ids == self.line_break)
        data, ends = ids.tobytes(), [*(starts[1:] * 4).tolist(), len(ids) * 4]
        for word, a, b in zip(plain, (starts * 4).tolist(), ends, strict=True):
            self.known[word] = data[a if word[0] == "\n" else a + 4:b]

    def of_all(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text."""
        split = [text.replace("\n", " \n").split(" ") for text in texts]
        new = set().union(*(words[1:] for words in split)) - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set().union(*(words[1:] for words in split))
        self.learn(list(new))
        for text, (first, *rest) in zip(texts, split, strict=True):
            ids = list(map(self.known.__getitem__, rest))
            if not first or first[-1].isspace() or END_OF_TEXT in text or None in ids:
                yield self.whole(text)
            else:
                yield self.whole(first) + b"".join(ids)


@cache
def word_ids(path: str) -> WordIds:
    """One encoder for each worker process."""
    return WordIds(path)
