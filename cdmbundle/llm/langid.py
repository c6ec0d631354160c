"""Language of a text by cross-parsing entropy.

For each language a suffix automaton holds every substring of some labelled
text. A document is parsed greedily into the longest phrases that occur there:
text in the automaton's own language needs few, long phrases. The language with
the fewest phrases per character wins.

An automaton is a table of next states, so a batch of texts is parsed in step:
one table lookup advances every text by a character. Texts are cut into lanes
for this; a lane's end closes a phrase in every language alike.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANE = 512
#: Character classes of one language: 0 pads a lane, 1 is any letter it was not seen with, 2 is anything
#: but a letter, 3 any of its rarer letters; its most frequent letters have a class each.
PAD, STRANGE, OTHER, RARE = 0, 1, 2, 3
#: Stands for a lane's padding among code points, and for all code points above it.
NO_POINT, HIGH = 0x10000, 0xFFFF
CLASSES = 64
CHARS_AT_ONCE = 1 << 22


def _letters(text: str) -> str:
    return "".join(c if c.isalpha() else " " for c in text.lower())


def _points(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), HIGH)


def suffix_automaton(codes: np.ndarray) -> np.ndarray:
    """Next-state table of the automaton of all substrings of ``codes``.

    Entries hold the next state times CLASSES, plus 1 where no phrase goes on
    with that class and a new one starts at the root.
    """
    moves, length, link = [{}], [0], [-1]
    last = 0
    for c in codes.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                twin = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = twin
                    p = link[p]
                link[q] = link[new] = twin
        last = new
    start = np.zeros(CLASSES, np.int32)
    for c, state in moves[0].items():
        start[c] = state * CLASSES
    table = np.tile(start + 1, (len(moves), 1)).astype(np.int32)
    for row, found in zip(table, moves, strict=True):
        row[list(found)] = np.fromiter(found.values(), np.int32, len(found)) * CLASSES
    table[:, PAD] = 0
    return table.ravel()


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, each with the class of every code point below 65,536 and an automaton."""

    languages: list[str]
    classes: list[np.ndarray]
    automata: list[np.ndarray]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases that each text needs in each language."""
        lanes = [-(-len(t) // LANE) for t in texts]
        first = np.cumsum([0, *lanes])
        codes = np.full(first[-1] * LANE, NO_POINT, np.int32)
        for text, at in zip(texts, first, strict=False):
            codes[at * LANE : at * LANE + len(text)] = _points(text)
        lanes_of_points = np.ascontiguousarray(codes.reshape(-1, LANE).T)
        counts = np.zeros((len(texts), len(self.languages)), np.int64)
        owner = np.repeat(np.arange(len(texts)), lanes)
        for k, (classes, table) in enumerate(zip(self.classes, self.automata, strict=True)):
            state, found = np.zeros(len(owner), np.int32), np.zeros(len(owner), np.int32)
            for points in lanes_of_points:
                state = table.take((state & -CLASSES) + classes.take(points))
                found += state & 1
            counts[:, k] = np.bincount(owner, found + 1, len(texts))
        return counts

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Language and score of each text that has a letter; long texts are parsed part by part."""
        out = pd.DataFrame({"lang": "und", "score": 0.0}, index=texts.index)
        total = np.zeros((len(texts), max(len(self.languages), 1)))
        parts, owner, size = [], [], 0

        def parse() -> None:
            if parts and self.languages:
                np.add.at(total, owner, self.phrases(parts))

        for i, text in enumerate(texts):
            for at in range(0, len(text or ""), CHARS_AT_ONCE):
                parts.append(text[at : at + CHARS_AT_ONCE])
                owner.append(i)
                size += len(parts[-1])
                if size >= CHARS_AT_ONCE:
                    parse()
                    parts, owner, size = [], [], 0
        parse()
        if self.languages:
            best = total.argmin(1)
            ranked = np.sort(total, axis=1)
            second = ranked[:, 1] if len(self.languages) > 1 else np.full(len(texts), np.inf)
            lead = 1 - ranked[:, 0] / np.maximum(second, 1)
            has = ranked[:, 0] > 0
            out["lang"] = np.where(has, np.array(self.languages, object)[best], "und")
            out["score"] = np.where(has, lead, 0.0)
        return out


def learn(samples: dict[str, str]) -> LanguageModel:
    """Build a model from labelled text per language."""
    texts = {lang: _letters(text) for lang, text in sorted(samples.items())}
    alphabet = [(point, c.lower()) for point in range(HIGH) if (c := chr(point)).isalpha()]
    tables, automata = [], []
    for text in texts.values():
        letters = Counter(text)
        kept = sorted(letters.keys() - {" "}, key=lambda c: (-letters[c], c))
        number = dict.fromkeys(kept, RARE) | {c: i for i, c in enumerate(kept[: CLASSES - RARE - 1], RARE + 1)}
        classes = np.full(NO_POINT + 1, OTHER, np.int32)
        classes[[point for point, _ in alphabet]] = [number.get(c, STRANGE) for _, c in alphabet]
        classes[NO_POINT] = PAD
        tables.append(classes)
        automata.append(suffix_automaton(classes[_points(text)]))
    return LanguageModel(list(texts), tables, automata)


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", per_language: int = 60, sample_chars: int = 24_000) -> LanguageModel:
    """Learn each language from at most ``per_language`` documents, picked by a hash of their id.

    ``sample_chars`` characters are used per language, an equal share of each
    picked document first. Rows with a NULL id, text or language are passed over, and of
    rows that share an id and a language one counts.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(lang).alias("l"), F.col(text).alias("t")).where("l IS NOT NULL AND t IS NOT NULL")
    order = Window.partitionBy("l").orderBy(F.xxhash64("id"), "id")
    picked = rows.select("id", "l").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    # at most per_language ids for each language
    found = rows.join(F.broadcast(picked), ["id", "l"]).groupBy("l", "n").agg(F.min(F.substring("t", 1, sample_chars)).alias("t")).toPandas()
    samples = {}
    for name, group in found.sort_values(["n", "t"]).groupby("l"):
        share = max(1, 2 * sample_chars // len(group))
        samples[name] = " ".join(t[:share] for t in group["t"])[:sample_chars]
    return learn(samples)


def language(text: Column, model: LanguageModel) -> Column:
    """Struct (lang, score) of a whole text: the likeliest learned language and its lead over the next, 0 to 1.

    NULL texts and texts without a letter are ``und`` with score 0. Of languages
    that need equally many phrases the first by name wins, with score 0.
    """
    read = F.pandas_udf(lambda texts: model.predict(texts), "lang string, score double")(F.when(text.rlike(r"\p{L}"), text))
    return read


def unfamiliar(text: Column, model: LanguageModel) -> Column:
    """The share of a text's letters that no learned language was seen with, 0 to 1; NULL for a NULL text."""
    seen = [chr(p) for p in range(HIGH) if any(classes[p] >= RARE for classes in model.classes)]
    strange = F.regexp_count(text, F.lit(r"[\p{L}&&[^" + "".join(seen) + "]]")) if seen else F.regexp_count(text, F.lit(r"\p{L}"))
    return strange / F.greatest(F.regexp_count(text, F.lit(r"\p{L}")), F.lit(1))
