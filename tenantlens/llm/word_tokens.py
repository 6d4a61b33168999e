"""Token ids of whole texts from a tokenizers file with word-wise BPE.

The tokenizers library encodes every distinct word once in each Python process;
texts are then put together from remembered words. Texts with characters beyond
Latin-1, or with the string of a special token, go to the library whole, because
their normalisation can depend on neighbouring characters.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

from tenantlens.llm.bpe_automaton import is_latin

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words whose ids a process remembers; beyond that its next batch starts again with none.
REMEMBERED_WORDS = 600_000
#: Lower-case words, single digits and runs of other characters, as the tokenizer splits texts within Latin-1.
_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff]+|[0-9\xb2\xb3\xb9\xbc-\xbe]"
                   r"|[^\t-\r \x85\xa0a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff0-9\xb2\xb3\xb9\xbc-\xbe]+")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        vocabulary = self.library.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, number in vocabulary.items():
            self.ends_word[number] = token.endswith("</w>")
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        ids = np.array(self.library.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        data, begin = ids.tobytes(), 0
        for word, end in zip(words, (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist(), strict=True):
            self.words[word] = data[begin:end]
            begin = end

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null texts have none."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        split, whole = [], {}
        for k, text in enumerate(texts):
            text = text or ""
            if not is_latin(text) or "<|" in text and any(s in text for s in self.special):
                whole[k] = np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
                text = ""
            split.append(_WORD.findall(text.lower()))
        new = set().union(*split).difference(self.words)
        if new:
            self._learn(sorted(new))
        return [whole[k] if k in whole else b"".join(map(self.words.__getitem__, words)) for k, words in enumerate(split)]


_loaded: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The encoder of a file, loaded once in each Python process."""
    if path not in _loaded:
        _loaded[path] = WordEncoder(path)
    return _loaded[path]
