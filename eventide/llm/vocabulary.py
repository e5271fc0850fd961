"""Pre-tokens of words for byte-pair vocabularies with word ends."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable

import numpy as np
import regex
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from eventide.llm.words import WordTable

#: Latin letters, digits and signs, one word after another. Every Unicode version classes them alike.
PLAIN = regex.compile(r"[!-~\u00a1-\u024f]+(?: [!-~\u00a1-\u024f]+)*")


class PreTokenizer:
    """Normalizes words and splits them as the ``tokenizers`` file ``vocabulary_file`` says.

    Only the form with canonical composition, lower case and a split pattern is supported. Latin
    words are split together; others one by one and by the library itself, whose tables of letters
    and digits differ from Python's.
    """

    def __init__(self, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as f:
            self.spec = json.load(f)
        split = next(p for p in self.spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"] + "| ")
        self.normalizer = Tokenizer.from_file(vocabulary_file).normalizer
        self.splitter = Split(Regex(split["pattern"]["Regex"]), "removed", invert=True)
        self.special = {t["content"]: t["id"] for t in self.spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def split(self, words: list[bytes]) -> tuple[list[str], np.ndarray]:
        """All pre-tokens and the word of each; special strings come whole and unchanged."""
        text = b" ".join(words).decode("utf-8", "replace")
        if self.cut and self.cut.search(text):
            return self._split_special(text.split(" "))
        if text and not PLAIN.fullmatch(text):
            return self._split_each(text.split(" "))
        found = self.pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        space = np.fromiter((t == " " for t in found), bool, len(found))
        return [t for t in found if t != " "], np.cumsum(space)[~space]

    def _split_each(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        plain = [i for i, word in enumerate(words) if PLAIN.fullmatch(word)]
        tokens, owner = self.split([words[i].encode() for i in plain]) if plain else ([], np.zeros(0, np.int64))
        owner = np.array(plain, np.int64)[owner]
        for i in sorted(set(range(len(words))) - set(plain)):
            found = [token for token, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(words[i]))]
            tokens += found
            owner = np.append(owner, np.full(len(found), i))
        order = np.argsort(owner, kind="stable")
        return [tokens[i] for i in order], owner[order]

    def _split_special(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        parts = [(i, part) for i, word in enumerate(words) for part in self.cut.split(word) if part]
        tokens, owner = [], []
        for i, part in parts:
            found = [part] if part in self.special else self.split([part.encode()])[0]
            tokens += found
            owner += [i] * len(found)
        return tokens, np.array(owner, np.int64)


def word_table(pre_tokenizer: PreTokenizer,
               values: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> WordTable:
    """A table of words whose values are those of their pre-tokens, each computed once."""
    inner = WordTable(values)

    def of_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        tokens, owner = pre_tokenizer.split(words)
        flat, at = inner.rows(inner.numbers_of(tokens))
        return flat, np.bincount(owner, np.diff(at), len(words)).astype(np.int64)
    return WordTable(of_words)


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one after U+00FF in turn."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(other)) for b in range(256)]
