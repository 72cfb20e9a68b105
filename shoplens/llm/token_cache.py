"""Token ids of texts by a tokenizer file, packed as little-endian unsigned 16-bit numbers.

Byte pair merges can be told by ranks alone when a file numbers its tokens in the order of its merges. tiktoken then
gives the same ids as the tokenizers library in a fraction of the time; files of other kinds go to that library itself.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import SparkSession

# Characters with the Unicode property White_Space, which \s means in the tokenizers' own patterns.
WHITE = "\t-\r \x85\xa0  -     　"
_ODD_SPACE = re.compile(f"[{WHITE}] |[{WHITE}]\n|\n[{WHITE}]|^[{WHITE}]|[{WHITE}]$")
_RARE_SPACE = [c for c in map(chr, range(1 << 14)) if re.match(f"[{WHITE}]", c) and c not in " \n"]
_SPACED = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
# A long run of white space, but for its last character if a word follows, as the split pattern below takes it. The
# pattern's matcher runs out of stack on such runs unless they end the text.
_LONG_SPACE = re.compile(f"([{WHITE}]{{1000,}}(?![^{WHITE}]))")
# How byte-level tokenizers cut text; possessive, so that long runs are not tried again.
BYTE_LEVEL_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
# Text of characters that every Unicode version composes and lower-cases alike, and words that hold others.
_LATIN = re.compile("[\t-\r -~\xa1-\u024f]*")
_OTHER_WORD = re.compile("(?<![^\t-\r ])([^\t-\r ]*[^\t-\r -~\xa1-\u024f][^\t-\r ]*)")
# The letters and numbers among them.
LATIN_LETTERS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f"
LATIN_NUMBERS = "0-9\xb2\xb3\xb9\xbc-\xbe"
# How tokenizers that mark the ends of words usually cut text, and that pattern's first alternatives.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SHORT_FORM = re.compile("'(?:[stmd]|re|ve|ll)")
SHORT = 300  # characters up to which a text's words are found one by one
WORD_END = "\n"  # stands for a tokenizer's end-of-word mark; no word holds it


class PieceCache(dict):
    """Packed ids of pieces met before.

    Holds about `size` bytes, and as much again of older pieces: when it is full, those not asked for since it was last
    full are forgotten. encode: the packed ids of each of a list of pieces.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], size: int = 48 << 20):
        super().__init__()
        self.encode, self.size, self.held, self.older = encode, size, 0, {}

    def learn(self, pieces: set[str]) -> None:
        """Make all these pieces known until the next call; new ones are encoded together."""
        if self.held > self.size:
            self.older = dict(self)
            self.clear()
            self.held = 0
        missing = pieces.difference(self)
        found = {p: self.older.pop(p) for p in missing if p in self.older}
        new = [p for p in missing if p not in found]
        found.update(zip(new, self.encode(new)))
        self.update(found)
        self.held += sum(len(p) + len(ids) + 200 for p, ids in found.items())  # two objects and their place in the table

    def pack(self, pieces: list[str]) -> bytes:
        """The ids of a text cut into known pieces."""
        return b"".join(map(self.__getitem__, pieces))


def is_latin(text: str) -> bool:
    """Whether every Unicode version composes, lower-cases and classes all characters of the text alike."""
    return _LATIN.fullmatch(text) is not None


def _odd_spaces(text: str) -> bool:
    """Whether white space stands at an end of the text, or beside a space or line end."""
    if any(c in text for c in _RARE_SPACE):
        return _ODD_SPACE.search(text) is not None
    return text[:1] in (" ", "\n") or text[-1:] in (" ", "\n") or any(two in text for two in ("  ", " \n", "\n ", "\n\n"))


def words_with_space(text: str) -> list[str]:
    """Cut a text where byte-level tokenizers with the usual split pattern always cut.

    Each word keeps the one space before it; other white space forms pieces of its own. Joined, they give the text.
    """
    if _odd_spaces(text):
        return _SPACED.findall(text)
    out: list[str] = []
    for line in text.split("\n"):
        words = line.replace(" ", "\0 ").split("\0") if "\0" not in line else _SPACED.findall(line)
        out += words
        out.append("\n")
    out.pop()
    return out if text else []


def blocks(texts: list[str], chars: int = 2_000_000) -> Iterable[list[str]]:
    """Consecutive texts in lists of about `chars` characters, or one longer text, to bound memory."""
    part: list[str] = []
    held = 0
    for text in texts:
        if part and held + len(text) > chars:
            yield part
            part, held = [], 0
        part.append(text)
        held += len(text)
    if part:
        yield part


def merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Token bytes and ids of a byte-level BPE file, or None if its ids don't follow the order of its merges.

    A token that ends a word has WORD_END in place of the file's mark.
    """
    model = spec["model"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", [])]
    made = [model["vocab"].get("".join(m), -1) for m in merges]
    if not made or made != list(range(made[0], made[0] + len(made))):
        return None
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as the character of that number
    others = [b for b in range(256) if b not in plain]  # written as the characters from 256 on
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    mark = model.get("end_of_word_suffix") or "\0"
    special = {t["content"] for t in spec["added_tokens"]}
    return {bytes(byte[c] for c in token.removesuffix(mark)) + (WORD_END.encode() if token.endswith(mark) else b""): k
            for token, k in model["vocab"].items() if token not in special}


def _library(path: str) -> Callable[[str], bytes]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    if tokenizer.get_vocab_size() > 1 << 16:
        raise ValueError("ids must fit in 16 bits")
    return lambda text: array("H", tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()


def _by_ranks(ranks: dict[bytes, int], split: str) -> Callable[[str], bytes]:
    from tiktoken import Encoding

    encode = Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda text: array("H", encode(text)).tobytes()


def text_encoder(path: str) -> Callable[[str], bytes]:
    """Packed ids of a whole text by a tokenizer file; special tokens are neither added nor recognised."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ranks = merge_ranks(spec)
    cut = spec["pre_tokenizer"] or {}
    if ranks and not spec["normalizer"] and not spec["model"].get("end_of_word_suffix") and (
            cut.get("type"), cut.get("use_regex", True), cut.get("add_prefix_space")) == ("ByteLevel", True, False):
        by_ranks = _by_ranks(ranks, BYTE_LEVEL_SPLIT)
        return lambda text: b"".join(map(by_ranks, _LONG_SPACE.split(text)))
    steps = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
    cuts = cut.get("pretokenizers", [])
    if ranks and steps == ["NFC", "Replace", "Lowercase"] and [x["type"] for x in cuts] == ["Split", "ByteLevel"]:
        return _word_end_encoder(ranks, cuts[0]["pattern"]["Regex"], _library(path))
    return _library(path)


def _word_end_encoder(ranks: dict[bytes, int], split: str, library: Callable[[str], bytes]) -> Callable[[str], bytes]:
    """For files that drop white space, lower-case, and mark where words end. Words with other than Latin letters, digits
    and signs go to the library, whose Unicode tables may differ from Python's."""
    import regex

    by_ranks, words = _by_ranks(ranks, f"[^{WORD_END}]++{WORD_END}"), regex.compile(split)
    marked = _end_marker() if split == WORD_SPLIT else None

    def latin(text: str) -> bytes:
        text = text.lower()
        return by_ranks(marked(text) if marked and len(text) > SHORT else WORD_END.join([*words.findall(text), ""]))

    def encode(text: str) -> bytes:
        if is_latin(text):
            return latin(text)
        return b"".join([(library if k % 2 else latin)(x) for k, x in enumerate(_OTHER_WORD.split(text))])

    return encode


def _end_marker() -> Callable[[str], str]:
    """Gives the matches of WORD_SPLIT in a lower-cased Latin text, each followed by WORD_END, without a step for each."""
    space, letter, number, sign = range(4)
    kind_of = np.array([space if c.isspace() else letter if c.isalpha() else number if c.isnumeric() else sign
                        for c in map(chr, range(1 << 16))], np.uint8)

    def marked(text: str) -> str:
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kinds = kind_of[codes]
        first = (kinds == number) | (np.diff(kinds, prepend=np.uint8(255)) != 0)
        for short in _SHORT_FORM.finditer(text):
            start, end = short.span()
            if first[start]:
                first[start + 1] = False
                first[end:end + 1] = True
        kept = np.flatnonzero(kinds != space)
        if not len(kept):
            return ""
        ends_before = np.cumsum(first[kept])  # one more than there are: the mark before the first word is cut off
        out = np.full(len(kept) + ends_before[-1] + 1, ord(WORD_END), np.uint32)
        out[np.arange(len(kept)) + ends_before] = codes[kept]
        return out[1:].tobytes().decode("utf-32-le")

    return marked


def worker_encoder(file: str) -> Callable[[str], bytes]:
    """This worker's encoder for a tokenizer file sent with share_file; it lasts from task to task."""
    if file not in _ENCODERS:
        from pyspark import SparkFiles

        _ENCODERS[file] = text_encoder(SparkFiles.get(file))
    return _ENCODERS[file]


_ENCODERS: dict[str, Callable[[str], bytes]] = {}


def share_file(spark: SparkSession, path: str) -> str:
    """Send a small local file to every executor; gives the name by which tasks find it."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def default_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
