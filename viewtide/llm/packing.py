"""Packing tokenised documents into as few training sequences as possible.

Documents are dealt to shelves, and each shelf is packed by best fit, longest pieces first.
Dual-feasible functions give a number of sequences that no packing of the shelf can undercut;
a shelf that reaches it is certified and stays as it is, but for its emptiest sequence, which
the bound's rounding may have cost.  The other shelves keep their full sequences and
exchange the rest: their pieces are dealt anew and packed again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from viewtide.operators.sizing import broadcast_if_small
from viewtide.session import saved

#: The id that ends a document.
END = 1
#: Pieces on a shelf, and how often shelves may exchange pieces.
SHELF, TURNS = 4000, 6
#: Words whose ids a task remembers.
KNOWN_WORDS = 600_000
#: How the vocabulary's tokenizer splits a text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Visible characters up to U+00FF: they need no Unicode normalisation.
PLAIN = re.compile("[!-~\xa1-\xff]+")
#: Control characters that Python takes for white space and the tokenizer doesn't.
SEPARATORS = "\x1c\x1d\x1e\x1f"


class WordIds(dict):
    """The ids of words, as 32-bit little-endian integers, looked up once for each word.

    White space always separates tokens, so a text's ids are those of its words.  Plain words
    are split here and handed to the vocabulary's model; all others take the whole tokenizer.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {c: spelled.pre_tokenize_str(chr(c))[0][0] for c in range(0xA1, 0x100)}
        self.model, self.parts = self.tokenizer.model, {}

    def _part(self, part: str) -> bytes:
        if part not in self.parts:
            spelled = part if part.isascii() else part.translate(self.spelling)
            self.parts[part] = array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()
        return self.parts[part]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
            self.parts.clear()
        if PLAIN.fullmatch(word) and "<|" not in word:
            ids = b"".join(map(self._part, WORD.findall(word.lower())))
        else:
            ids = self.whole(word)
        self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def of(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(c in text for c in SEPARATORS):
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.split()))


#: The words of the last vocabulary; later tasks of the same Python process go on with them.
_KEPT: dict[str, WordIds] = {}


def _word_ids(vocabulary: str) -> WordIds:
    if vocabulary not in _KEPT:
        _KEPT.clear()
        _KEPT[vocabulary] = WordIds(vocabulary)
    return _KEPT[vocabulary]


def token_ids(text: str, vocabulary: str) -> Column:
    """The token ids of a text column, as a binary of 32-bit little-endian integers.

    ``vocabulary`` is the content of a tokenizer file.
    """

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _word_ids(vocabulary)
        for texts in batches:
            yield texts.map(known.of)

    return ids(F.col(text))


def pieces(docs: DataFrame, size: int = 4096, vocabulary: str | None = None) -> DataFrame:
    """Tokenise documents and cut those longer than ``size``.

    Returns ``number`` (of the piece), doc_id, piece (from 0), start, length and ids.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        ids = token_ids("text", file.read())
    end = F.lit(bytearray(array("I", [END]).tobytes()))
    whole = docs.select("doc_id", F.concat(ids, end).alias("whole"))
    last = F.floor((F.octet_length("whole") / 4 - 1) / size).cast("int")
    cut = whole.select("doc_id", "whole", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    start = F.col("piece").cast("long") * size
    cut = cut.select("doc_id", "piece", start.alias("start"), F.substring("whole", (4 * start + 1).cast("int"), F.lit(4 * size)).alias("ids"))
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return saved(cut.select(F.monotonically_increasing_id().alias("number"), "doc_id", "piece", "start", length, "ids"), "token-pieces")


def fewest_sequences(lengths: np.ndarray, size: int) -> int:
    """A number of sequences that no packing can undercut.

    The best bound of two families of dual-feasible functions: lengths near ``size`` count as full
    while the shortest count nothing, and lengths are rounded down to parts of ``size``.
    """
    counts, steps = np.bincount(lengths, minlength=size + 1), np.arange(size + 1)
    up_to, tokens = np.cumsum(counts), np.cumsum(counts * steps)
    short = np.arange(1, size // 2 + 1)
    full = up_to[-1] - up_to[size - short]
    best = max(tokens[-1], (full * size + tokens[size - short] - tokens[short - 1]).max(initial=0))
    bound = -(-int(best) // size)
    for k in range(1, 33):
        parts, rest = np.divmod((k + 1) * steps, size)
        worth = np.where(rest == 0, k * steps, parts * size)
        bound = max(bound, -(-int(counts @ worth) // (k * size)))
    return bound


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece: the fullest sequence with room, longest pieces first."""
    sequence, offset = np.zeros((2, len(lengths)), np.int64)
    # Sequences by the room they have left, and a bit for each amount of room that there is.
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = count = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        enough = rooms >> length
        if enough:
            room = length + (enough & -enough).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, count = size, count, count + 1
        sequence[i], offset[i] = chosen, size - room
        if room > length:
            with_room[room - length].append(chosen)
            rooms |= 1 << room - length
    return sequence, offset


def _packer(size: int, turn: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that packs one shelf and tells which of its pieces stay where they are."""

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        sequence, offset = best_fit(lengths, size)
        filled = np.bincount(sequence, lengths)
        if len(filled) == fewest_sequences(lengths, size):
            stays = np.arange(len(filled)) != filled.argmin()
        else:
            stays = filled == size
        name = (turn << 56) + (int(rows["shelf"].iloc[0]) << 16)
        return pd.DataFrame({"number": rows["number"], "length": lengths, "sequence_id": name + sequence, "offset": offset, "stays": stays[sequence]})

    return packed


def place(pieces: DataFrame, size: int = 4096) -> DataFrame:
    """``(number, sequence_id, offset)`` for pieces ``(number, length)`` of at most ``size``.

    A shelf holds about ``SHELF`` pieces.  Where most pieces are exchanged, there are half as many
    shelves in the next turn, so no task grows with the table.
    """
    waiting, settled, shelves = pieces.select("number", "length"), [], None
    for turn in range(TURNS):
        needed = waiting.count() // SHELF + 1
        shelves = min(needed, -(-shelves // 2)) if shelves else needed
        shelf = F.pmod(F.xxhash64("number", F.lit(turn)), F.lit(shelves)).alias("shelf")
        kind = "number long, length long, sequence_id long, offset long, stays boolean"
        packed = saved(waiting.select("*", shelf).groupBy("shelf").applyInPandas(_packer(size, turn), kind), "packed-shelves")
        last = shelves == 1 or turn == TURNS - 1
        settled.append((packed if last else packed.where("stays")).select("number", "sequence_id", "offset"))
        if last:
            break
        waiting = packed.where("NOT stays").select("number", "length")
    found = settled[0]
    for more in settled[1:]:
        found = found.union(more)
    return found


def pack(docs: DataFrame, size: int = 4096, vocabulary: str | None = None) -> DataFrame:
    """Tokenise documents and place them in sequences of at most ``size`` tokens.

    Takes ``doc_id`` and ``text``; ``vocabulary`` is a tokenizer file, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.  Each document ends with the id 1;
    only documents longer than ``size`` are cut.  Returns per piece: doc_id, piece, start (in the
    document), length, ids, ids_crc32, sequence_id and offset (in the sequence).

    Null and empty texts are the end id alone.  Repeated rows are packed each; an empty table
    gives no rows, and other columns are ignored.
    """
    cut = pieces(docs, size, vocabulary)
    placed = broadcast_if_small(place(cut, size))
    return cut.withColumn("ids_crc32", F.crc32("ids")).join(placed, "number").drop("number")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``(sequence_id, ids, starts)``, with the offset at which each piece begins."""
    held = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    held = packed.groupBy("sequence_id").agg(held.alias("held"))
    joined = F.aggregate("held", F.lit(bytearray()), lambda ids, piece: F.concat(ids, piece["ids"]))
    return held.select("sequence_id", joined.alias("ids"), F.col("held.offset").alias("starts"))
