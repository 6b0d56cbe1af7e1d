"""Split texts into the words of a lower-casing byte-pair vocabulary with word ends.

Such a vocabulary never merges across white space or between words, so what is
computed for a word holds wherever it occurs. ``WordTable`` uses that: it splits a
text into runs of non-space characters and remembers a value for each run.
"""

from __future__ import annotations

import json
import os
import unicodedata

import regex

WORD_VOCABULARY = "word_bpe_49k.json"
REMEMBERED = 200_000
# White space as the vocabulary's own pattern engine sees it; Python adds U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0  -     　"
ODD_SPACE = regex.compile("[\x1c-\x1f]")


def tokenizer_path(name: str = WORD_VOCABULARY, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordTable(dict):
    """Values by run of non-space characters; subclasses say what a word is worth and how to add up."""

    def __init__(self, definition: str):
        super().__init__()
        self.spec = json.loads(definition)
        split = next(p for p in self.spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"].replace(r"\s", SPACE))
        self.specials = {t["content"]: t["id"] for t in self.spec["added_tokens"]}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")")
        self.spaces = regex.compile(f"[{SPACE}]+")
        self.symbols = byte_symbols()

    def word(self, symbols: str):
        """Value of one word, given the symbols of its bytes."""
        raise NotImplementedError

    def total(self, values):
        """Value of a sequence of words or runs."""
        raise NotImplementedError

    def __missing__(self, run: str):
        if run.isalpha():
            words = [run]
        elif run[-1:] in ".,;:!?" and run[:-1].isalpha():
            words = [run[:-1], run[-1:]]
        else:
            words = self.pieces.findall(run)
        if len(words) > 1:
            value = self.total(map(self.__getitem__, words))
        elif words:
            plain = run.isascii() and run.isprintable()
            value = self.word(run if plain else "".join([self.symbols[b] for b in words[0].encode()]))
        else:
            value = self.total(())
        self[run] = value
        return value

    def plain(self, text: str):
        """Value of a text without special strings."""
        if not text.isascii():
            # Sigma has a second small form at word ends, which lower-casing single characters never gives.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        return self.total(map(self.__getitem__, self.spaces.split(text) if ODD_SPACE.search(text) else text.split()))

    def parts(self, text: str) -> list[str]:
        """The text cut at special strings, which are the parts at odd positions."""
        if len(self) > REMEMBERED:
            self.clear()
        return self.special.split(text) if "<|" in text else [text]


_tables: dict[tuple[type, int], WordTable] = {}


def word_table(kind: type[WordTable], definition: str) -> WordTable:
    """The worker's own table of this kind, kept from task to task."""
    name = (kind, hash(definition))
    if name not in _tables:
        _tables.clear()
        _tables[name] = kind(definition)
    return _tables[name]
