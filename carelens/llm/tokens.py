"""Token ids of whole texts, exactly as the ``tokenizers`` library gives them, at the speed of a table lookup.

A tokenizer that drops white space encodes each word by itself. A word's ids are
therefore looked up in a table of frequent words, which every task receives by
broadcast, or in the words its Python worker has met before; only other words
are encoded. No word leaves its task.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import Any, NamedTuple

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^ \t-\r]+")
SPACES = re.compile(r"[ \t-\r]")


def _latin(kind: str) -> str:
    """The characters up to U+024F of a Unicode category, as the inside of a character class."""
    return "".join(f"\\u{c:04x}" for c in range(0x250) if unicodedata.category(chr(c))[0] == kind)


#: Characters outside plain Latin text, the one Latin capital whose lower case is two characters,
#: and the start of a special token: words with these go to the library as they stand.
UNUSUAL = re.compile(r"[^\t-\r -~¡-ɏ]|İ|<\|")
#: What the tokenizer splits lower-case Latin words into before it merges characters.
PIECES = re.compile(f"[{_latin('L')}]+|[{_latin('N')}]|'(?:s|t|re|ve|m|ll|d)|[^ \\t-\\r{_latin('L')}{_latin('N')}]+")


class Form(NamedTuple):
    """What a table keeps of a word's ids, and how that of a text's words is put together."""

    of_ids: Callable[[list[int]], Any]
    joined: Callable[[Iterable[Any]], Any]


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


FORMS = {"count": Form(len, sum), "ids": Form(_packed, b"".join)}


class TokenTable(dict):
    """Word to token count, or to little-endian 32-bit ids; words not in it are encoded when asked for.

    Beyond ``limit`` entries it falls back to the frequent words, so its memory is bounded.
    """

    def __init__(self, tokenizer_json: str, form: str, frequent: dict[str, Any], limit: int = 600_000):
        from tokenizers import Tokenizer

        super().__init__(frequent)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.form, self.frequent, self.limit = FORMS[form], frequent, limit + len(frequent)

    def encoded(self, text: str) -> Any:
        return self.form.of_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> Any:
        pieces = PIECES.findall(word)
        value = self.encoded(word) if len(pieces) == 1 else self.form.joined([self[p] for p in pieces])
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
                self.update(self.frequent)
            self[word] = value
        return value

    def _parts(self, text: str) -> Iterator[Any]:
        for part in slices(text):
            if UNUSUAL.search(part):
                yield self.form.joined([self.encoded(w) if UNUSUAL.search(w) else self[w.lower()] for w in WORDS.findall(part)])
            else:
                yield self.form.joined(map(self.__getitem__, part.lower().split()))

    def of(self, text: str | None) -> Any:
        return self.form.joined(self._parts(text or ""))


def slices(text: str, size: int = 1 << 20) -> Iterator[str]:
    """The text in parts of about ``size`` characters, cut at white space only."""
    start = 0
    while len(text) - start > size and (cut := SPACES.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class TokenizerSpec(NamedTuple):
    """What tasks need to build their table; travels by broadcast."""

    json: str
    digest: str
    form: str
    frequent: dict[str, Any]


_tables: dict[tuple[str, str], TokenTable] = {}


def worker_table(spec: Broadcast) -> TokenTable:
    """This Python worker's table, kept from task to task."""
    value: TokenizerSpec = spec.value
    key = (value.digest, value.form)
    if key not in _tables:
        _tables.clear()
        _tables[key] = TokenTable(value.json, value.form, value.frequent)
    return _tables[key]


def share_tokenizer(docs: DataFrame, tokenizer_file: str, form: str, sample_docs: int = 2000, table_size: int = 50_000) -> Broadcast:
    """Broadcasts the tokenizer with a table of frequent words.

    The words come from up to ``sample_docs`` texts of at most 20,000 characters. They only save
    work: a word that the table lacks is encoded where it is met, so counts never depend on them.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        source = f.read()
    sample = docs.select("text").where(F.length("text") <= 20_000).limit(sample_docs).collect()
    table = TokenTable(source, form, {})
    seen = Counter(chain.from_iterable(r.text.lower().split() for r in sample if not UNUSUAL.search(r.text)))
    frequent = {w: table[w] for w, _ in seen.most_common(table_size) if len(w) <= 64}
    return docs.sparkSession.sparkContext.broadcast(TokenizerSpec(source, hashlib.sha256(source.encode()).hexdigest(), form, frequent))
