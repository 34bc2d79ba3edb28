"""Find test items of benchmarks inside texts, with a few edits allowed.

An item with an error budget of e edits is split into e + 1 pieces.  Wherever the
item occurs with at most e edits, one piece at least is untouched, so exact hits
of pieces find every such place.  Each place is then checked with a bit-parallel
edit distance.  Case and runs of white space don't matter.
"""

from __future__ import annotations

from collections import defaultdict

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tagtrends.llm.arrow import with_columns
from tagtrends.llm.storage import store

CHARS_PER_EDIT = 20
BLOCK_BYTES = 8 << 20  # a search for 1 MB of items takes 55 MB of memory in each Python worker


def plain(text: str) -> str:
    return " ".join(text.lower().split())


def nearest_end(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``item`` to a part of ``text``, and where that part ends.

    Bit i of the two vectors says whether the distance grows or falls from the
    item's first i characters to the first i + 1, at the current place in the text.
    """
    where: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        where[c] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) >> 1
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for end, c in enumerate(text, 1):
        same = where.get(c, 0)
        flat = (((same & up) + up) ^ up) | same | down
        grows, falls = down | ~(flat | up) & full, up & flat
        distance += bool(grows & top) - bool(falls & top)
        if distance < best[0]:
            best = (distance, end)
        grows, falls = grows << 1 & full, falls << 1 & full
        up, down = falls | ~(same | down | grows) & full, grows & (same | down)
    return best


class Finder:
    def __init__(self, items: list[tuple[object, str]]):
        self.items = [(i, t) for i, t in ((i, plain(t)) for i, t in items) if t]
        places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, text) in enumerate(self.items):
            pieces = len(text) // CHARS_PER_EDIT + 1
            for k in range(pieces):
                start, end = k * len(text) // pieces, (k + 1) * len(text) // pieces
                places[text[start:end]].append((n, end))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, found)
        if places:
            self.pieces.make_automaton()

    def find(self, text: str) -> list[dict]:
        """The nearest place of each item that occurs within its budget."""
        if not self.items:
            return []
        text, best, tried = plain(text), {}, set()
        for last, places in self.pieces.iter(text):
            for n, end in places:
                item = self.items[n][1]
                start, budget = last + 1 - end, len(item) // CHARS_PER_EDIT
                if (n, start) in tried or n in best and not best[n][0]:
                    continue
                tried.add((n, start))
                if text.startswith(item, max(start, 0)) and start >= 0:
                    best[n] = (0, start + len(item))
                    continue
                begin = max(0, start - budget)
                distance, stop = nearest_end(item, text[begin:start + len(item) + budget])
                if distance <= budget and (n not in best or distance < best[n][0]):
                    best[n] = (distance, begin + stop)
        return [{"item_id": self.items[n][0], "edits": d, "ends_at": e} for n, (d, e) in sorted(best.items())]


def find_items(df: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """``df`` with ``leaks``: the items that occur in each text, with their number
    of edits and the place where they end in the text as compared.

    An item may differ by one edit for every 20 characters.  Items are broadcast
    in blocks of about 8 MB, and every block meets every text.  The rows are stored
    between two blocks, so that only one is in memory at a time.  Null, empty or blank
    texts and items match nothing; items with equal texts are all reported.  A
    column already named ``leaks`` is replaced.
    """
    items = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")).where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    leak = StructType([StructField("item_id", items.schema["item_id"].dataType),
                       StructField("edits", IntegerType()), StructField("ends_at", IntegerType())])
    names = [f"_leaks_{b}" for b in range(blocks)]
    for b, name in enumerate(names):
        df = store(df) if b else df
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).collect()
        df = with_columns(df, text_col, {name: ArrayType(leak)}, _search(df, sorted(map(tuple, block), key=str)))
    return df.withColumn("leaks", F.concat(*names)).drop(*names)


def _search(df: DataFrame, items: list[tuple[object, str]]):
    shared = df.sparkSession.sparkContext.broadcast(items)
    made: list[Finder] = []

    def compute(texts: pa.Array) -> list:
        if not made:
            made.append(Finder(shared.value))
        return [[made[0].find(t) for t in texts.to_pylist()]]

    return compute
