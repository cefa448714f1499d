"""Find benchmark items in documents, also with small changes.

An item counts as found if some part of the document turns into it by few
edits (inserted, deleted or changed characters).  If an item is cut into one
piece more than it may have edits, one piece at least is unchanged; so an
Aho-Corasick automaton finds all pieces in one pass over the text, and only
around its hits is the exact distance computed, with Myers' bit vectors.
Letter case and the kind and number of blanks do not matter.  Short items
are found as whole words only, without edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import tidemark._shipping as _shipping


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def edits(item: str, text: str) -> int:
    """Fewest edits that turn any part of ``text`` into ``item`` (Myers 1999)."""
    ones = (1 << len(item)) - 1
    top = 1 << (len(item) - 1)
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    plus, minus, now = ones, 0, len(item)
    best = now
    for c in text:
        eq = masks.get(c, 0)
        vertical = eq | minus
        diagonal = (((eq & plus) + plus) ^ plus) | eq
        up = minus | (~(diagonal | plus) & ones)
        down = plus & diagonal
        now += bool(up & top) - bool(down & top)
        best = min(best, now)
        up, down = up << 1 & ones, down << 1 & ones
        plus = down | (~(vertical | up) & ones)
        minus = up & vertical
    return best


def one_word(a: str, b: str) -> bool:
    """Whether two neighbouring characters belong to one word; most scripts from Thai on put no blanks between words."""
    return a.isalnum() and b.isalnum() and max(a, b) < "\u0e00"


#: An item's id and, for one without an id, its text.
Key = tuple[object, str | None]


class Finder:
    """Finds a block of items; built once per task."""

    def __init__(self, items: list[tuple[Key, str]], rate: float, least: int):
        self.least = least
        self.items = [(key, text, int(rate * len(text)) if len(text) >= least else 0) for key, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for i, (_, text, budget) in enumerate(self.items):
            cuts = [j * len(text) // (budget + 1) for j in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((i, a))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def find(self, text: str | None) -> dict[Key, int]:
        """Edits of every item that ``text`` holds, by the item's key."""
        found: dict[Key, int] = {}
        tried = set()
        text = plain(text)
        for end, (length, places) in self.pieces.iter(text) if self.items else ():
            for i, offset in places:
                key, item, budget = self.items[i]
                start = end + 1 - length - offset
                if found.get(key) == 0 or (i, start) in tried:
                    continue
                if len(item) < self.least:
                    if not one_word(text[start - 1 : start] or " ", item[0]) and not one_word(item[-1], text[end + 1 : end + 2] or " "):
                        found[key] = 0
                    continue
                tried.add((i, start))
                n = edits(item, text[max(0, start - budget) : max(0, start + len(item) + budget)])
                if n <= budget:
                    found[key] = min(n, found.get(key, n))
        return found


def _blocks(items: DataFrame, key: str, text: str, block_chars: int) -> Iterator[list[tuple[Key, str]]]:
    """The items in blocks of about ``block_chars`` characters."""
    chars = items.agg(F.sum(F.length(text))).first()[0] or 0
    blocks = 1 + chars // block_chars
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64(key, text), F.lit(blocks)) == b).select(key, text).collect()
        texts = {(k, plain(t)) for k, t in rows if plain(t)}
        yield sorted((((k, t if k is None else None), t) for k, t in texts), key=lambda x: (x[1], str(x[0])))


def leaked_items(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    rate: float = 0.08,
    least: int = 20,
    block_chars: int = 20_000_000,
) -> DataFrame:
    """``key, item_key, edits``: each document with each item it holds.

    An item may have ``rate`` edits per character; one below ``least``
    characters must stand there unchanged, as whole words.  Items without an id
    are reported with a null one, empty items never.  Benchmarks above ``block_chars`` are searched
    in blocks, one pass over the documents each.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {docs.schema[key].dataType.simpleString()}, item {items.schema[item_key].dataType.simpleString()}, edits int"
    out = None
    for block in _blocks(items, item_key, item_text, block_chars):

        def search(batches: Iterator[pd.DataFrame], block=block) -> Iterator[pd.DataFrame]:
            finder = Finder(block, rate, least)
            for batch in batches:
                found = [(k, item, n) for k, t in zip(batch["key"].astype(object), batch["text"]) for (item, _), n in finder.find(t).items()]
                frame = pd.DataFrame(found, columns=["key", "item", "edits"], dtype=object)
                yield frame.where(frame.notna(), None)

        part = rows.mapInPandas(search, schema)
        out = part if out is None else out.unionAll(part)
    return out.select(F.col("key").alias(key), F.col("item").alias(item_key), "edits")


def holds_items(text: Column, items: DataFrame, item_key: str = "item_id", item_text: str = "text", rate: float = 0.08, least: int = 20, block_chars: int = 20_000_000) -> Column:
    """Whether ``text`` holds any item; the same search as :func:`leaked_items`."""

    def search(block: list[tuple[int, str]]) -> Column:
        @F.pandas_udf("boolean")
        def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            finder = Finder(block, rate, least)
            for batch in texts:
                yield pd.Series([bool(finder.find(t)) for t in batch], dtype=bool)

        return found(text)

    out = F.lit(False)
    for block in _blocks(items, item_key, item_text, block_chars):
        out = out | search(block)
    return out
