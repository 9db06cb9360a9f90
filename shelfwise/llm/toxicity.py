"""Toxicity of texts by a weighted lexicon.

A term is a word or the beginning of words.  Texts are folded first, so that
letters of other alphabets that look alike and digits in place of letters match
the plain spelling.  All terms and exceptions are found in one pass with an
Aho-Corasick automaton.  A term within an exception phrase doesn't count.  The
weights of what was found are added up and set in relation to the number of words.

The lexicon can be written by hand or learned from labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.saved import saved

#: Characters that stand for a plain letter: Cyrillic, Greek, digits and signs.  As 1 can be an i or an l, l is read as i.
LOOKALIKES = dict(zip("авгеікмнорстухѕјԁԛԝ" "αβεηικνορτυχω" "0134578@$" "lı", "abreikmhopctyxsjdqw" "abenikvoptuxw" "oieastbas" "ii"))
NUMBERS = re.compile(r"\b\d+\b")
#: Terms are whole words or as many of their first letters.
STEMS = range(4, 11)
#: Words that a text has besides its own when the share of toxic ones is taken, so that one hit in a short text isn't everything.
EXTRA_WORDS = 20


class Folding(dict):
    """What each character is read as: a plain lower-case letter, or a space for anything but letters."""

    def __missing__(self, code: int) -> str:
        if 0xFF01 <= code <= 0xFF5E:  # full-width forms of ASCII
            code -= 0xFEE0
        letter = chr(code).lower()[0]
        self[code] = LOOKALIKES.get(letter, letter if letter.isalpha() else " ")
        return self[code]


FOLDING = Folding()


def folded_words(text: str | None) -> list[str]:
    """The words of a text, folded; numbers are no words."""
    return NUMBERS.sub(" ", text or "").translate(FOLDING).split()


@dataclass(frozen=True)
class Lexicon:
    """Weights of folded terms (`` word `` or `` begin``), phrases that excuse them, and how sums become a score."""

    terms: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    #: Factors of the root of the weight per word and of the logarithm of the weight, and a constant.
    scale: tuple[float, float, float] = (20.0, 1.0, -5.0)

    @classmethod
    def of(cls, words: dict[str, float], exceptions: Iterable[str] = ()) -> "Lexicon":
        """A lexicon from plain words (``idiot``), beginnings (``idiot*``) and phrases that excuse them."""
        fold = lambda phrase: " " + " ".join(folded_words(phrase))
        return cls({fold(word.rstrip("*")) + " " * (not word.endswith("*")): weight for word, weight in words.items()}, frozenset(fold(phrase) + " " for phrase in exceptions))


@dataclass
class Matcher:
    """Finds the terms of a lexicon in folded words."""

    lexicon: Lexicon
    automaton: ahocorasick.Automaton = field(init=False)

    def __post_init__(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for phrase in self.lexicon.exceptions:
            self.automaton.add_word(phrase, (len(phrase), None))
        for term in self.lexicon.terms.keys() - self.lexicon.exceptions:
            self.automaton.add_word(term, (len(term), term))
        if len(self.automaton):
            self.automaton.make_automaton()

    def hits(self, words: list[str]) -> list[tuple[int, str]]:
        """Where each counted term starts in the joined words, and the term."""
        line = " " + " ".join(words) + " "
        if not len(self.automaton):
            return []
        found = [(end + 1 - size, end + 1, term) for end, (size, term) in self.automaton.iter(line)]
        excused = [(start, end) for start, end, term in found if term is None]
        return [(start, term) for start, end, term in found if term is not None and not any(a <= start and end <= b for a, b in excused)]

    def measures(self, text: str | None) -> tuple[float, float]:
        """Root of the weight per word and logarithm of the weight of all hits."""
        words = folded_words(text)
        weight = sum(self.lexicon.terms[term] for _, term in self.hits(words))
        return (weight / (len(words) + EXTRA_WORDS)) ** 0.5, float(np.log1p(weight))


def probability(measures: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(measures @ scale[:-1] + scale[-1], -30, 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> tuple[DataFrame, float, float] | None:
    """Texts with their label (toxic 0 or 1), about ``most`` of each at the most, and how many rows each of them stands for."""
    known = docs.select("doc_id").join(labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id")
    n, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic or toxic == n:
        return None
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("lexicon")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.when(F.col("toxic") == 1, F.lit(most / toxic)).otherwise(F.lit(most / (n - toxic)))
    chosen = known.where(draw < share).distinct()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic")  # about 2 * most ids
    return saved(docs.sparkSession, texts, "labelled_texts"), max(1.0, toxic / most), max(1.0, (n - toxic) / most)


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each possible term occurs in toxic and in other texts, and in how many toxic ones; the empty term has all words."""
    for batch in batches:
        uses, texts = (Counter(), Counter()), Counter()
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            words = folded_words(text.as_py())
            own = Counter(f" {word} " for word in words)
            own.update(" " + word[:size] for word in words for size in STEMS if len(word) >= size)
            own[""] = len(words)
            uses[toxic].update(own)
            if toxic:
                texts.update(own.keys())
        terms = list(uses[0].keys() | uses[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([counts[term] for term in terms], pa.int64()) for counts in (uses[1], uses[0], texts))], ["term", "toxic_uses", "other_uses", "toxic_texts"]
        )


def terms_found(lexicon: Lexicon, sample: DataFrame) -> list[list[str]]:
    """The terms in each toxic text of a bounded sample."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in batches:
            found = [sorted({term for _, term in matcher.hits(folded_words(text.as_py()))}) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], ["terms"])

    return sample.where("toxic = 1").select("text").mapInArrow(find, "terms array<string>").toArrow()["terms"].to_pylist()


def telling_terms(weights: dict[str, float], texts: list[list[str]], fewest: float) -> dict[str, float]:
    """Choose terms one by one, the one that says most about texts not yet explained first.

    Each chosen term leaves the texts that have it with less to explain, so a term that only
    happens to stand beside others isn't chosen.  Beginnings and words that overlap with a chosen term are left out.
    """
    left, places = np.ones(len(texts)), {}
    for k, terms in enumerate(texts):
        for term in terms:
            places.setdefault(term, []).append(k)
    places, chosen = {term: np.array(at) for term, at in places.items()}, {}
    while places:
        best = max(places, key=lambda term: (round(left[places[term]].sum() * weights[term], 6), len(term), term))
        if left[places[best]].sum() < fewest:
            break
        # A longer form that nearly all of these texts have says the same and fits fewer other words.
        best = max((term for term, at in places.items() if term.startswith(best) and len(at) >= 0.95 * len(places[best])), key=len)
        chosen[best] = weights[best]
        left[places[best]] *= 0.5
        places = {term: at for term, at in places.items() if not (term.startswith(best) or best.startswith(term))}
    return chosen


def excusing_phrases(lexicon: Lexicon, sample: DataFrame, fewest: int = 3) -> frozenset[str]:
    """Words and pairs of words with a term that occur ``fewest`` times or more, and not in toxic texts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in batches:
            phrases, toxic = [], []
            for text, label in zip(batch["text"], batch["toxic"].to_pylist()):
                words = folded_words(text.as_py())
                starts = np.cumsum([0, *(len(word) + 1 for word in words)])
                for start, _ in matcher.hits(words):
                    at = int(np.searchsorted(starts, start))
                    around = {(at, at + 1), (max(0, at - 1), at + 1), (at, min(len(words), at + 2))}
                    phrases += [" " + " ".join(words[a:b]) + " " for a, b in around]
                    toxic += [label] * len(around)
            yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.string()), pa.array(toxic, pa.int32())], ["phrase", "toxic"])

    found = sample.select("text", "toxic").mapInArrow(find, "phrase string, toxic int").groupBy("phrase").agg(F.count("*").alias("n"), F.max("toxic").alias("toxic"))
    return frozenset(row["phrase"] for row in found.where((F.col("n") >= fewest) & (F.col("toxic") == 0)).collect())


def measured(lexicon: Lexicon, sample: DataFrame) -> np.ndarray:
    """Both measures and the label of every text of a bounded sample."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in batches:
            both = np.array([matcher.measures(text.as_py()) for text in batch["text"]]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1]), batch["toxic"]], ["share", "weight", "toxic"])

    rows = sample.select("text", "toxic").mapInArrow(measure, "share double, weight double, toxic int").toArrow()
    return np.column_stack([rows[name].to_numpy().astype(float) for name in ("share", "weight", "toxic")])


def fit_scale(rows: np.ndarray, stand_for: np.ndarray) -> tuple[float, ...]:
    """Logistic regression of the label on both measures by Newton steps; a row counts as often as ``stand_for`` says."""
    measures, label = np.column_stack([rows[:, :2], np.ones(len(rows))]), rows[:, 2]
    scale, decay = np.zeros(3), np.array([1e-2, 1e-2, 1e-6])
    for _ in range(60):
        chance = probability(rows[:, :2], scale)
        slope = measures.T @ (stand_for * (label - chance)) - decay * scale
        bend = (measures.T * (stand_for * chance * (1 - chance))) @ measures + np.diag(decay)
        scale = scale + np.linalg.solve(bend, slope)
    return tuple(float(x) for x in scale)


def learn_lexicon(docs: DataFrame, labels: DataFrame, most_examples: int = 4_000, most_terms: int = 5_000) -> Lexicon | None:
    """Learn terms, exceptions and score from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Learns from about ``most_examples`` toxic and as many other labelled texts at
    the most, drawn by a hash of doc_id; of the possible terms the ``most_terms``
    commonest that set toxic texts apart are considered.  Returns None unless both labels occur.
    """
    drawn = labelled_sample(docs, labels, most_examples)
    if drawn is None:
        return None
    sample, toxic_stand_for, others_stand_for = drawn
    sums = [F.sum(name).alias(name) for name in ("toxic_uses", "other_uses", "toxic_texts")]
    counts = saved(docs.sparkSession, sample.mapInArrow(count_terms, "term string, toxic_uses bigint, other_uses bigint, toxic_texts bigint").groupBy("term").agg(*sums), "term_counts")
    words = counts.where("term = ''").first()
    fewest = max(2.0, 0.005 * words["toxic_texts"])
    ratio = (F.col("toxic_uses") / F.lit(max(1, words["toxic_uses"]))) / ((F.col("other_uses") + 1) / F.lit(max(1, words["other_uses"])))
    apart = counts.where("term <> ''").where(F.col("toxic_texts") >= fewest).withColumn("weight", F.log(ratio)).where("weight > 1.6")
    weights = {row["term"]: row["weight"] for row in apart.orderBy(F.desc("toxic_texts"), "term").limit(most_terms).collect()}
    chosen = telling_terms(weights, terms_found(Lexicon(weights), sample), 2 * fewest if fewest > 2 else fewest)
    plain = Lexicon(chosen)
    lexicon = Lexicon(chosen, excusing_phrases(plain, sample))
    rows = measured(lexicon, sample)
    scale = fit_scale(rows, np.where(rows[:, 2] == 1, toxic_stand_for, others_stand_for))
    return Lexicon(lexicon.terms, lexicon.exceptions, scale)


def score_toxicity(docs: DataFrame, lexicon: Lexicon | None) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, to the rows of ``docs``.

    The score depends on the whole ``text`` alone; a null text is empty.  Without
    a lexicon (nothing to learn from) every score is 0.  A column named
    score in ``docs`` is replaced; other columns and repeated rows are kept.
    """
    kept = [name for name in docs.columns if name.lower() != "score"]
    if lexicon is None:
        return docs.select(*kept).withColumn("score", F.lit(0.0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, scale = Matcher(lexicon), np.array(lexicon.scale)
        for batch in batches:
            measures = np.array([matcher.measures(text.as_py()) for text in batch["text"]]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), pa.array(probability(measures, scale))], [*kept, "score"])

    return docs.select(*kept).mapInArrow(score, docs.select(*kept).withColumn("score", F.lit(1.0)).schema)
