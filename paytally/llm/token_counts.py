"""Keep token counts right while documents are edited, without encoding them anew.

A document's text is cut into leaves of some 50 words, under a segment tree that
sums characters and tokens.  A leaf ends with white space, which no token spans.
An edit finds its leaves by character position in logarithmic time, encodes only
those, and updates the sums above them.

The leaves' lengths and counts are part of the result.  Stored with the edited
texts they are where the next edits start, so a text is encoded whole only once.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.tables import land
from paytally.llm.word_tokens import WordIds, word_ids

# Characters after which a leaf ends at the next white space.
LEAF = 300
SPACE = re.compile(r"[ \t\r\n]")


def cut(text: str, pieces: int | None = None) -> list[str]:
    """``text`` in leaves; the last of at most ``pieces`` takes all that is left."""
    leaves, at = [], 0
    while (pieces is None or len(leaves) < pieces - 1) and (space := SPACE.search(text, at + LEAF)):
        leaves.append(text[at : space.end()])
        at = space.end()
    return [*leaves, text[at:]]


class TokenTree:
    """A text as leaves under sums of their characters and tokens.

    ``stored`` holds the leaves' characters and tokens from an earlier tree of
    the same text; without it the text is encoded.
    """

    def __init__(self, text: str, encoder: WordIds, stored: tuple[Sequence[int], Sequence[int]] | None = None) -> None:
        self.encode = encoder.encode
        if stored is None:
            self.leaves = cut(text)
            tokens = [self.count(leaf) for leaf in self.leaves]
        else:
            self.leaves, at = [], 0
            for size in stored[0]:
                self.leaves.append(text[at : at + size])
                at += size
            if at != len(text):
                raise ValueError("the stored leaves belong to another text")
            tokens = list(stored[1])
        empty = [0] * ((1 << (len(self.leaves) - 1).bit_length()) - len(self.leaves))
        self.chars, self.tokens = ([values + empty] for values in ([len(leaf) for leaf in self.leaves], tokens))
        for levels in (self.chars, self.tokens):
            while len(below := levels[-1]) > 1:
                levels.append([a + b for a, b in zip(below[::2], below[1::2])])
        self.encoded = 0

    def count(self, text: str) -> int:
        return len(self.encode(text)) // 4

    @property
    def total(self) -> int:
        """Tokens of the whole text."""
        return self.tokens[-1][0]

    @property
    def size(self) -> int:
        """Characters of the whole text."""
        return self.chars[-1][0]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character position, or the last one, and where it starts."""
        node, start = 0, 0
        for level in reversed(self.chars[:-1]):
            node *= 2
            if place >= start + level[node] and level[node + 1]:
                start += level[node]
                node += 1
        return node, start

    def edit(self, start: int, end: int, replacement: str) -> None:
        """Replace characters ``start`` to ``end``; positions past the text mean its end."""
        start, end = min(start, self.size), min(max(start, end), self.size)
        (first, begin), (last, _) = self.leaf_at(start), self.leaf_at(end)
        region = "".join(self.leaves[first : last + 1])
        region = region[: start - begin] + replacement + region[end - begin :]
        self.encoded += len(region)
        places = last - first + 1
        pieces = cut(region, places)
        pieces += [""] * (places - len(pieces))
        self.leaves[first : last + 1] = pieces
        self.chars[0][first : last + 1] = map(len, pieces)
        self.tokens[0][first : last + 1] = map(self.count, pieces)
        for levels in (self.chars, self.tokens):
            low, high = first, last
            for below, level in zip(levels, levels[1:]):
                low, high = low // 2, high // 2
                level[low : high + 1] = [below[2 * k] + below[2 * k + 1] for k in range(low, high + 1)]

    def stored(self) -> tuple[list[int], list[int]]:
        """The characters and tokens of the leaves that are not empty; a leaf that edits have swollen is cut anew."""
        chars, tokens = [], []
        for leaf, count in zip(self.leaves, self.tokens[0]):
            pieces = cut(leaf) if len(leaf) > 8 * LEAF else [leaf]
            chars += [len(piece) for piece in pieces if piece]
            tokens += [count] if len(pieces) == 1 and leaf else [self.count(piece) for piece in pieces if piece]
        return chars, tokens


def count_edited(
    docs: DataFrame,
    edits: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    stored: bool = False,
    edited_text: bool = False,
) -> DataFrame:
    """Token counts before and after edits: one row per document.

    ``edits`` holds (id, step, start, end, replacement); a document's edits
    apply in the order of ``step``, each to the text that the one before left.
    Columns: the id, tokens_before, tokens_after, n_chars (after), encoded_chars
    (characters that edits had encoded again), leaf_chars and leaf_tokens (the
    tree's leaves after the edits), and with ``edited_text`` the text.

    With ``stored``, ``docs`` has the leaf columns of an earlier result, and only
    what the edits touch is encoded.  A null text is empty, a null replacement
    deletes, and rows that share an id get the same edits.
    """
    steps = F.sort_array(F.collect_list(F.struct("step", "start", "end", "replacement"))).alias("edits")
    listed = land(edits.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("edited")).agg(steps), "document-edits")
    kinds = {name: pa.int64() for name in ("tokens_before", "tokens_after", "n_chars", "encoded_chars")}
    kinds |= {"leaf_chars": pa.list_(pa.int32()), "leaf_tokens": pa.list_(pa.int32())}
    schema = "tokens_before bigint, tokens_after bigint, n_chars bigint, encoded_chars bigint, leaf_chars array<int>, leaf_tokens array<int>"
    if edited_text:
        kinds, schema = kinds | {"text": pa.string()}, f"{schema}, text string"

    @F.arrow_udf(schema)
    def count(texts: pa.Array, edits: pa.Array, chars: pa.Array, tokens: pa.Array) -> pa.Array:
        encoder, rows = word_ids(tokenizer), []
        for text, steps, *leaves in zip(texts, edits, chars, tokens):
            sizes, counts = (leaf.as_py() for leaf in leaves)
            tree = TokenTree(text.as_py() or "", encoder, (sizes or [0], counts or [0]) if stored else None)
            before = tree.total
            for step in steps.as_py() or []:
                tree.edit(step["start"], step["end"], step["replacement"] or "")
            rows.append((before, tree.total, tree.size, tree.encoded, *tree.stored(), "".join(tree.leaves) if edited_text else None))
        return pa.StructArray.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds.values())], list(kinds))

    leaf = lambda name: (F.col(name) if stored else F.lit(None)).cast("array<int>").alias(f"{name}_before")
    named = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("words"), leaf("leaf_chars"), leaf("leaf_tokens"))
    joined = named.join(listed, F.col("doc") == F.col("edited"), "left")
    return joined.select(F.col("doc").alias(id_col), count("words", "edits", "leaf_chars_before", "leaf_tokens_before").alias("c")).select(id_col, "c.*")
