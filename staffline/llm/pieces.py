"""Encoding texts piece by piece with a public tokenizer, remembering pieces already seen.

A tokenizer that never joins characters across white space gives the same ids for
a text as for its pieces one after another. Most pieces of a corpus repeat, so a
bounded memory in front of the library does most of the work. Words and the signs
behind them are remembered apart, so ``word,`` and ``word.`` are not two pieces to learn.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .common import groups

# Bytes of pieces and values that one task remembers; the memory starts afresh when it is full.
REMEMBERED_BYTES = 64_000_000
ENTRY_BYTES = 160


# White space outside ASCII, in UTF-8, and control characters: texts that hold any are encoded whole.
OTHER_SPACE = re.compile(rb"[\x00-\x08\x0e-\x1f]|\xc2[\x85\xa0]|\xe1(?:\x9a\x80|\xa0\x8e)"
                         rb"|\xe2(?:\x80[\x80-\x8a\xa8\xa9\xaf]|\x81\x9f)|\xe3\x80\x80")
MAYBE_OTHER_SPACE = re.compile(rb"[\x00-\x08\x0e-\x1f\xc2\xe1-\xe3]")

# Several white-space characters in a row, with the word behind them.
SPACE_RUN = re.compile(rb"[\t-\r ]{2,}+[^\t-\r ]*+")
# Without any of these a text has no such run; looking for them is much faster.
SIGNS_OF_RUNS = b"  ", b"\n\n", b" \n", b"\n ", b"\t", b"\r", b"\x0b", b"\x0c"

# Control characters stand for white space that belongs to a piece and for a word without a space before it.
HIDE, SHOW = bytes.maketrans(b"\t\n\x0b\x0c\r ", b"\1\2\3\4\5\6"), bytes.maketrans(b"\1\2\3\4\5\6", b"\t\n\x0b\x0c\r ")
UNSPACED = b"\7"
# Where a word and its signs are cut apart.
CUT = b"\x0e"
LINE_FEED = b" \2 " + UNSPACED

# Letters that every version of Unicode calls letters, then ASCII signs but the
# apostrophe: tokenizers split such a piece between letters and signs only.
PLAIN_PIECE = re.compile(rb"((?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([!-&(-/:-@\[-`{-~]*)")


def load_tokenizer(definition: str):
    """A tokenizer from the text of its JSON file, using only the cores that Spark assigned."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[int, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 0x100 + i for i, b in enumerate(others)}


class WordLengths(dict):
    """The number of tokens of words, worked out when a word is first asked for; ``known`` ones are never forgotten.

    For byte-level vocabularies that fold case and split letters from signs: a word and the signs behind it go straight to
    the tokenizer's merges, each on its own.
    """

    def __init__(self, tokenizer, known: dict[bytes, int]):
        super().__init__(known)
        self.tokenizer, self.merge, self.letters = tokenizer, tokenizer.model.tokenize, byte_letters()
        self.known, self.signs, self.held = known, {}, 0

    def merged(self, text: bytes) -> int:
        # Printable ASCII stands for itself, so most words need no translation.
        return len(self.merge(text.decode() if text.isascii() else text.decode("latin-1").translate(self.letters)))

    def __missing__(self, piece: bytes) -> int:
        match = PLAIN_PIECE.fullmatch(piece)
        if match and match[2]:
            letters, signs = match.groups()
            if signs not in self.signs:
                self.signs[signs] = self.known.get(signs) or self.merged(signs)
            # Looking up the letters may empty both memories.
            return self.signs[signs] + self[letters]
        if self.held > REMEMBERED_BYTES:
            self.clear()
            self.signs.clear()
            self.update(self.known)
            self.held = 0
        if match:
            n = self.merged(piece.decode().lower().encode())
        else:
            n = len(self.tokenizer.encode(piece.decode("utf-8", "replace"), add_special_tokens=False))
        self[piece] = n
        self.held += len(piece) + ENTRY_BYTES
        return n


def distinct_pieces(pieces: pa.ListArray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct pieces of several texts, the number of each piece in turn, and where each text's pieces begin and end."""
    encoded = pieces.flatten().dictionary_encode()
    return encoded.dictionary.to_pylist(), encoded.indices.to_numpy(), pieces.offsets.to_numpy() - pieces.offsets[0].as_py()


class SpacedIds:
    """Ids of texts for byte-level tokenizers, which keep a space with the word behind it.

    Texts are cut at single spaces and line feeds. Words not met before go to the tokenizer's merges
    together, with a token between them that shows where each word's ids end. Texts are encoded whole
    if the tokenizer is of another kind (``spaced`` false).
    """

    def __init__(self, tokenizer, spaced: bool = True):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.spaced, self.known, self.held = tokenizer, spaced, {}, 0
        # Gets words already written in the vocabulary's letters, so it only has to cut between them.
        self.letters = byte_letters() | {CUT[0]: ord("\n")}
        end = chr(self.letters[10])
        self.merger = Tokenizer(tokenizer.model)
        self.merger.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split("\n", "removed"), pre_tokenizers.Split(end, "isolated")])
        self.end_id = self.merger.token_to_id(end)

    def ids(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def learn(self, pieces: set[bytes]) -> None:
        words, lines, others, texts = [], [], [], []
        for piece in pieces:
            text = piece[1:] if piece[:1] == UNSPACED else b" " + piece
            word = text.lstrip(b" ")
            if word.isalpha():
                lines.append(text)
                words.append(piece)
            elif match := PLAIN_PIECE.fullmatch(word):
                lines.append(text[:len(text) - len(match[2])] + CUT + match[2])
                words.append(piece)
            else:
                texts.append(piece.translate(SHOW) if b"\1" <= piece[:1] <= b"\6" else text)
                others.append(piece)
        self.known.update(zip(others, self.ids(texts)))
        if words:
            lines = b"\n".join([*lines, b""]).decode("latin-1").translate(self.letters)
            ids = np.array(self.merger.encode_batch_fast([lines], add_special_tokens=False)[0].ids, "<u4")
            data, start = ids.tobytes(), 0
            for word, end in zip(words, (4 * np.flatnonzero(ids == self.end_id)).tolist()):
                self.known[word] = data[start:end]
                start = end + 4
        self.held += sum(map(len, pieces)) + ENTRY_BYTES * len(pieces)

    def cut(self, text: bytes) -> list[bytes] | None:
        """The pieces of a text; None if it has to be encoded whole."""
        if not self.spaced or MAYBE_OTHER_SPACE.search(text) and OTHER_SPACE.search(text):
            return None
        if any(s in text for s in SIGNS_OF_RUNS):
            text = SPACE_RUN.sub(lambda run: b" " + run[0].translate(HIDE), text)
        return (UNSPACED + text.replace(b"\n", LINE_FEED)).split(b" ")

    def encode(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for group in groups(texts):
            pieces = [self.cut(t) for t in group]
            if self.held > REMEMBERED_BYTES:
                self.known, self.held = {}, 0
            self.learn(set().union(*filter(None, pieces)).difference(self.known))
            known = self.known.__getitem__
            for text, parts in zip(group, pieces):
                yield np.frombuffer(self.ids([text])[0] if parts is None else b"".join(map(known, parts)), "<u4")
