"""SentencePiece encoding and decoding over a relational lattice.

Works with the vocabulary of a byte-pair model whose pieces never cross a word.
A text is cut into units (a run of letters or of other characters, with the
blanks before it) that no piece crosses. The units of the collection's most
frequent words are encoded once, with Spark: their substrings are joined to the
piece table, the matches are grouped by unit as the edges of its lattice, and a
fold over the edges picks the path. A byte-pair model's path is the one that
merges the best-ranked edge first, so the fold runs in that order. Words outside
this dictionary are encoded by the same rule where they occur, so the size of
the dictionary changes the speed only.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdmbundle.session import work_dir

BLANK = "▁"
#: Numbers that count as word characters without being digits; pieces join them with punctuation.
LETTER = r"[^\W\d_²³¹]"
UNIT = re.compile(rf"{BLANK}*(?:{LETTER}+|(?:(?!{LETTER})[^{BLANK}])+)|{BLANK}+")
#: The same cut in Java's syntax.
JAVA_UNIT = rf"{BLANK}*(?:\p{{L}}+|[^\p{{L}}{BLANK}]+)|{BLANK}+"
CACHED_UNITS = 150_000
LONG_UNIT = 200
ROWS_AT_ONCE = 256


@dataclass
class PieceModel:
    """Pieces by id; ``ranks`` orders the pieces that texts are made of, best first, ``numbers`` has their ids in that
    order, and ``raw`` the id of each single byte."""

    pieces: list[str]
    ranks: dict[str, int]
    numbers: list[int]
    raw: list[int]
    longest: int = field(init=False)
    #: The text of each id, None for a byte that is only part of a character.
    shown: list[str | None] = field(init=False)

    def __post_init__(self) -> None:
        self.shown = list(self.pieces)
        for byte, i in enumerate(self.raw):
            self.shown[i] = chr(byte) if byte < 128 else None
        self.longest = max(map(len, self.ranks), default=1)
        if crossing := [p for p in self.ranks if not UNIT.fullmatch(p)][:5]:
            raise ValueError(f"pieces cross words, so texts can't be cut there: {crossing}")

    def ids(self, parts: list[str]) -> list[int]:
        """Ids of a unit's parts; a character without a piece becomes its bytes."""
        found: list[int] = []
        for part in parts:
            known = self.ranks.get(part)
            found.extend([self.numbers[known]] if known is not None else [self.raw[b] for b in part.encode("utf-8", "surrogatepass")])
        return found

    def segment(self, unit: str) -> list[str]:
        """Cut a unit into pieces: merge the two neighbours that form the best-ranked piece until none do."""
        if len(unit) > LONG_UNIT:
            return self._segment_long(unit)
        rank, none, parts = self.ranks.get, len(self.pieces), list(unit)
        pairs = [rank(a + b, none) for a, b in zip(unit, unit[1:])]
        while pairs and (best := min(pairs)) < none:
            i = pairs.index(best)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], none)
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], none)
        return parts

    def _segment_long(self, unit: str) -> list[str]:
        """The same cut in time proportional to the length: take the lattice's edges by rank, and merge two neighbours that one spans."""
        ranks, size = self.ranks, len(unit)
        edges = [(r, a, b) for a in range(size - 1) for b in range(a + 2, min(size, a + self.longest) + 1) if (r := ranks.get(unit[a:b])) is not None]
        ends = [*range(1, size + 1), 0]
        for _, a, b in sorted(edges):
            if (middle := ends[a]) and middle < b and ends[middle] == b:
                ends[a], ends[middle] = b, 0
        return [unit[a:b] for a, b in enumerate(ends) if b]

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; bytes that form no character become U+FFFD."""
        parts = [self.shown[i] for i in ids]
        if None in parts:
            text = b"".join(bytes([self.raw.index(i)]) if part is None else part.encode("utf-8", "surrogatepass") for i, part in zip(ids, parts, strict=True)).decode("utf-8", "replace")
        else:
            text = "".join(parts)
        return text.replace(BLANK, " ").removeprefix(" ")


def load_model(path: str | None = None) -> PieceModel:
    """Read the vocabulary of a SentencePiece byte-pair model; by default ``piece_bpe_32k.model`` in TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    every = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in every]
    # runs of blanks come first by id, but last by score
    usable = sorted((i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))), key=lambda i: (-model.get_score(i), i))
    return PieceModel(pieces, {pieces[i]: n for n, i in enumerate(usable)}, usable, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


def lattice_paths(units: DataFrame, model: PieceModel) -> DataFrame:
    """Return (unit, cuts): the offsets where the pieces of each distinct ``unit`` begin and end.

    Units without any piece of two or more characters have no edge and no row.
    """
    spark = units.sparkSession
    # the piece table has a row per piece of the vocabulary
    table = spark.createDataFrame([(p, r) for p, r in model.ranks.items() if len(p) > 1], "piece string, rank int")
    spans = f"""explode(flatten(transform(sequence(0, length(unit) - 2), a -> transform(
        sequence(a + 2, least(length(unit), a + {model.longest})), b -> struct(a, b, substring(unit, a + 1, b - a) AS piece)))))"""
    edges = units.where("length(unit) > 1").selectExpr("unit", f"{spans} AS edge").select("unit", "edge.*").join(F.broadcast(table), "piece")
    lattice = edges.groupBy("unit").agg(F.array_sort(F.collect_list(F.struct("rank", "a", "b"))).alias("edges"))
    fold = """aggregate(edges, sequence(0, length(unit)), (cuts, e) ->
        if(array_contains(cuts, e.a) AND array_contains(cuts, e.b) AND size(filter(cuts, c -> c > e.a AND c < e.b)) = 1,
           filter(cuts, c -> c <= e.a OR c >= e.b), cuts))"""
    return lattice.selectExpr("unit", f"{fold} AS cuts")


def word_dictionary(texts: DataFrame, model: PieceModel, size: int = 200_000, longest: int = 40) -> dict[str, list[int]]:
    """Encode the most frequent words, up to ``size`` of them and of up to ``longest`` characters in the one text column of ``texts``."""
    work_dir(texts.sparkSession)
    words = texts.select(F.explode(F.split(F.col(f"`{texts.columns[0]}`"), " ")).alias("word")).groupBy("word").count()
    common = words.where(F.length("word").between(1, longest) & (F.col("count") > 1) & ~F.contains("word", F.lit(BLANK)))
    # steps of a twentieth, so that the words of each step can be counted on the driver
    steps = common.select("word", F.floor(F.log(1.05, "count")).alias("step")).checkpoint()
    left, least = size, 0
    for step in steps.groupBy("step").count().orderBy(F.desc("step")).collect():
        if step["count"] > left:
            least = step["step"] + 1
            break
        left -= step["count"]
    common = steps.where(F.col("step") >= least).select("word")
    units = common.select(F.explode(F.regexp_extract_all(F.concat(F.lit(BLANK), "word"), F.lit(JAVA_UNIT), F.lit(0))).alias("unit")).distinct()
    # at most `size` words, and their units
    paths = lattice_paths(units, model).toPandas()
    parts = {unit: model.ids([unit[a:b] for a, b in zip(cuts, cuts[1:])]) for unit, cuts in zip(paths["unit"], map(list, paths["cuts"]), strict=True)}
    return {word: [i for unit in UNIT.findall(BLANK + word) for i in parts.get(unit) or model.ids(model.segment(unit))] for word in common.toPandas()["word"]}


def _encoder(model: PieceModel, known: dict[str, list[int]]) -> Callable[[str], np.ndarray]:
    """A function that encodes a text, with a bounded memory of units outside the dictionary."""
    seen: dict[str, list[int]] = {}

    def fresh(word: str) -> list[int]:
        found: list[int] = []
        for unit in UNIT.findall(word):
            part = seen.get(unit)
            if part is None:
                if len(seen) >= CACHED_UNITS:
                    seen.clear()
                part = seen[unit] = model.ids(model.segment(unit))
            found += part
        return found

    def ids(text: str) -> np.ndarray:
        found: list[int] = []
        if "  " in text or BLANK in text or text[:1] in ("", " ") or text[-1] == " ":
            found = fresh(BLANK + text.replace(" ", BLANK)) if text else found
        else:
            for word in text.split(" "):
                found += known.get(word) or fresh(BLANK + word)
        return np.array(found, np.int32)

    return ids


def encode(text: Column, model: PieceModel, dictionary: dict[str, list[int]] | None = None) -> Column:
    """Struct of the ``ids`` (array of int) of each whole text and whether decoding them gives it back (``restored``).

    NULL has NULL ids, an empty text none; both count as restored.
    """
    known = dictionary or {}

    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ids = _encoder(model, known)
        for texts in batches:
            for at in range(0, len(texts), ROWS_AT_ONCE):
                some = texts.iloc[at : at + ROWS_AT_ONCE]
                found = [None if text is None else ids(text) for text in some]
                same = [text is None or model.decode(v.tolist()) == text for text, v in zip(some, found, strict=True)]
                yield pd.DataFrame({"ids": found, "restored": same})

    # Spark repeats a deterministic function for every use of its result
    return F.pandas_udf(read, "ids array<int>, restored boolean").asNondeterministic()(text)


def decode(ids: Column, model: PieceModel) -> Column:
    """The text of each array of ids; NULL stays NULL."""
    return F.pandas_udf(lambda rows: rows.map(lambda v: None if v is None else model.decode(v if isinstance(v, list) else v.tolist())), "string")(ids)


def encode_all(docs: DataFrame, model: PieceModel, text: str = "text", dictionary_size: int = 200_000) -> Column:
    """The column of ``encode`` for ``text`` of ``docs``, with the dictionary of their own frequent words."""
    return encode(F.col(text), model, word_dictionary(docs.select(text), model, dictionary_size))
