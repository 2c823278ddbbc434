"""Find documents that hold test items of a benchmark, also with some errors.

An item of ``m`` characters may differ by ``k`` edits.  Cut into ``k + 1`` pieces, at least
one piece is left whole by any ``k`` edits, so exact hits of pieces show every place to
look at.  An Aho-Corasick automaton finds the pieces of all items in one pass over a text,
and Myers' bit-parallel algorithm then counts the edits around a hit.  Short items, which
chance would find with errors or inside words, must occur as they are, as whole words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCHEMA = "doc_id long, item_id long, edits int, start long"


def normal(text: str | None) -> str:
    """Lower case, with one space for any white space."""
    return " ".join((text or "").lower().split())


def least_edits(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """Fewest edits that turn the item into some part of ``text``, and where that part ends.

    ``masks`` has a bit for every place of a character in the item.  The bits of ``up`` and
    ``down`` say by which steps the column of edit distances goes up and down.
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    up, down, edits, best = full, 0, length, (length, 0)
    for at, letter in enumerate(text, 1):
        same = masks.get(letter, 0)
        diagonal = ((((same & up) + up) ^ up) | same | down) & full
        right_up, right_down = down | (full & ~(diagonal | up)), diagonal & up
        if right_up & top:
            edits += 1
        elif right_down & top:
            edits -= 1
            if edits < best[0]:
                best = (edits, at)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | (full & ~(diagonal | right_up)), diagonal & right_up
    return best


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` neither begins nor ends inside a word."""
    inside = lambda at: 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()
    return not inside(start) and not inside(end)


class Items:
    """An automaton over the pieces of some test items."""

    def __init__(self, items: list[tuple[int, str]], error_share: float, least_chars: int):
        self.least_chars = least_chars
        self.items, self.pieces = [], ahocorasick.Automaton()
        found: dict[str, list[tuple[int, int]]] = {}
        for number, (item_id, text) in enumerate(items):
            budget, masks = int(len(text) * error_share) if len(text) >= least_chars else 0, {}
            for i, letter in enumerate(text):
                masks[letter] = masks.get(letter, 0) | 1 << i
            self.items.append((item_id, text, budget, masks))
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                found.setdefault(text[a:b], []).append((number, b))
        for piece, places in found.items():
            self.pieces.add_word(piece, places)
        if found:
            self.pieces.make_automaton()

    def search(self, text: str) -> list[tuple[int, int, int]]:
        """Items in ``text``: id, fewest edits, and about where the item starts."""
        if not self.items:
            return []
        best: dict[int, tuple[int, int]] = {}
        looked: set[tuple[int, int]] = set()
        for end, places in self.pieces.iter(text):
            for number, offset in places:
                start, (_, item, budget, masks) = end + 1 - offset, self.items[number]
                # Hits within one budget of each other are looked at together.
                cell = start // (budget + 1)
                if best.get(number, (1,))[0] == 0 or (number, cell) in looked:
                    continue
                looked.add((number, cell))
                if text.startswith(item, max(0, start)):
                    if len(item) >= self.least_chars or stands_alone(text, start, start + len(item)):
                        best[number] = (0, start)
                    continue
                low = max(0, cell * (budget + 1) - budget)
                edits, stop = least_edits(masks, len(item), text[low : (cell + 1) * (budget + 1) + len(item) + budget])
                if edits <= budget and edits < best.get(number, (budget + 1,))[0]:
                    best[number] = (edits, max(0, low + stop - len(item)))
        return [(self.items[number][0], *found) for number, found in sorted(best.items())]


def find_test_items(
    docs: DataFrame,
    benchmark: DataFrame,
    error_share: float = 0.08,
    least_chars: int = 40,
    block_chars: int = 20_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document and item found in it: ``doc_id``, ``item_id``, ``edits``, ``start``.

    Texts are compared in lower case with single spaces; ``start`` counts the characters of
    that form.  ``edits`` is at most ``error_share`` of the item's length.  Items shorter than
    ``least_chars`` are found only without edits and as whole words.  A null, empty or blank item
    is found nowhere, and a null or empty text holds no item; repeated rows give repeated
    results.  The items go to the tasks in blocks of about ``block_chars`` characters, each with
    a pass over the documents.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    searches = []
    for items in _blocks(benchmark, block_chars):

        def searched(batches: Iterator[pd.DataFrame], items: list[tuple[int, str]] = items) -> Iterator[pd.DataFrame]:
            known = Items(items, error_share, least_chars)
            for batch in batches:
                found = [(i, *hit) for i, text in zip(batch["id"], batch["text"], strict=True) for hit in known.search(normal(text))]
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "edits", "start"])

        searches.append(rows.mapInPandas(searched, SCHEMA))
    return reduce(DataFrame.union, searches)


def without_test_items(
    docs: DataFrame, benchmark: DataFrame, error_share: float = 0.08, least_chars: int = 40, block_chars: int = 20_000_000, text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` in which :func:`find_test_items` finds nothing, with their columns."""
    for items in _blocks(benchmark, block_chars):
        docs = docs.where(_clean(items, error_share, least_chars)(F.col(text_col)))
    return docs


def _clean(items: list[tuple[int, str]], error_share: float, least_chars: int) -> Callable[[Column], Column]:
    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Items(items, error_share, least_chars)
        for texts in batches:
            yield pd.Series([not known.search(normal(text)) for text in texts], dtype=bool)

    return clean


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The items in normal form, about ``block_chars`` characters at a time; one block at least."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text")).where(F.length("text") > 0).distinct()
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas()
        texts = ((i, normal(t)) for i, t in part.itertuples(index=False))
        yield sorted(((i, t) for i, t in texts if t), key=str)
