"""Toxicity by weak supervision.

Voters are lists of lexicon words and patterns. How good each voter is follows from how voters agree over
all documents: a generative model explains their joint votes by one hidden class, which gives how often
each voter fires per class (its accuracy), and what it cannot explain are correlations between voters. The
model turns votes into posterior labels. A linear classifier over terms is then trained on those
posteriors and scores every document, also where no voter fires.

Labels serve two ends only: they say which words enter the lexicon, and how common the class is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.labelled import fitting_rows, held_out
from churnlake.llm.storage import written
from churnlake.llm.words import split_words, text_slices

#: Labelled documents that the lexicon is mined from, and documents that the classifier is trained on, at most.
FITTING_ROWS = 10_000
#: Terms are words and their beginnings of these lengths, which catches inflected forms.
STEMS = (3, 4, 5, 6, 7, 8)
MIN_DOCS = 4
#: Terms kept as features.
TERMS = 3_000
#: Word lists that vote, and the log ratio of a word's rates in the two classes from which it is in one.
LISTS, VOTES_FROM = 10, 3.5
#: Correlation that the hidden class leaves unexplained from which two voters share their say.
CORRELATED = 0.1
#: Weak votes that need no lexicon, as patterns of lower-cased words.
PATTERNS = (r"^(you|your|du|dein|tu|vous|tú|usted)$", r"[*#$%&@!]{3,}", r"!+$")


def distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def doc_terms(texts: pa.Array, known: pa.Array | None = None) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Distinct (text, term) pairs as text numbers and indices into the third item, the terms.

    With `known`, these are the only terms looked for.
    """
    words = split_words(pc.utf8_lower(pc.fill_null(texts, "")))
    bare = pc.utf8_trim(words.vocabulary, characters=".,;:!?\"'()[]*#$%&|<>-_")
    parts = [pc.binary_join_element_wise(bare, pa.scalar("$"), "")]
    owner = [np.arange(len(bare))]
    sizes = pc.utf8_length(bare).to_numpy(zero_copy_only=False)
    for size in STEMS:
        long = np.flatnonzero(sizes >= size)
        parts.append(pc.utf8_slice_codeunits(bare.take(pa.array(long)), 0, size))
        owner.append(long)
    hits = [pc.match_substring_regex(words.vocabulary, x).to_numpy(zero_copy_only=False) for x in PATTERNS]
    for number, hit in enumerate(hits):
        at = np.flatnonzero(hit)
        parts.append(pa.array([f"\n{number}"] * len(at), pa.string()))
        owner.append(at)
    names, word = pa.concat_arrays([x.cast(pa.string()) for x in parts]), np.concatenate(owner)
    if known is None:
        encoded = names.dictionary_encode()
        known, term = encoded.dictionary, encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    else:
        term = pc.index_in(names, known).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        word, term = word[term >= 0], term[term >= 0]
    order = np.argsort(word, kind="stable")
    per_word = np.bincount(word, minlength=len(bare))
    first = np.cumsum(per_word) - per_word
    row, code = words.row[per_word[words.codes] > 0], words.codes[per_word[words.codes] > 0]
    seen = distinct(row * max(len(bare), 1) + code)
    row, code = seen // max(len(bare), 1), seen % max(len(bare), 1)
    times = per_word[code]
    within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    pairs = distinct(np.repeat(row, times) * max(len(known), 1) + term[order][np.repeat(first[code], times) + within])
    return pairs // max(len(known), 1), pairs % max(len(known), 1), known


@dataclass
class LabelModel:
    """How often each voter fires in the positive class and in the other, and how it shares its say."""

    positive: float
    rates: np.ndarray
    share: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row of 0/1 votes."""
        fires, silent = np.log(self.rates[0] / self.rates[1]), np.log((1 - self.rates[0]) / (1 - self.rates[1]))
        odds = np.log(self.positive / (1 - self.positive)) + votes @ (fires * self.share) + (1 - votes) @ (silent * self.share)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_label_model(together: np.ndarray, documents: int, positive: float) -> LabelModel:
    """Accuracies and correlations of voters from how often each two of them fire `together`.

    `together` has each voter's own count on its diagonal; `positive` is the share of the positive class.
    Where only the class ties voters, the correlation of two is the product of their ties to the class. The
    ties are fitted to all pairs but those found correlated beyond that, until these stay the same. A voter
    that does not agree with the others has no tie and no say.
    """
    mean = np.diag(together) / max(documents, 1)
    spread = np.sqrt(mean * (1 - mean)) + 1e-9
    correlation = (together / max(documents, 1) - np.outer(mean, mean)) / np.outer(spread, spread)
    others = ~np.eye(len(mean), dtype=bool)
    used, tie = others, np.full(len(mean), np.sqrt(np.abs(correlation[others]).mean() if others.any() else 0))
    for _ in range(50):
        for _ in range(50):
            tie = (tie + np.clip((correlation * used) @ tie / np.maximum(used @ tie**2, 1e-9), 0, 0.999)) / 2
        apart = np.abs(correlation - np.outer(tie, tie)) * others
        previous, used = used, others & (apart < CORRELATED)
        if (used == previous).all():
            break
    odds = np.sqrt((1 - positive) / positive)
    rates = np.clip([mean + tie * spread * odds, mean - tie * spread / odds], 1e-4, 1 - 1e-4)
    return LabelModel(positive, rates, 1 / (1 + (apart * ~used).sum(1)))


def deal_words(doc: np.ndarray, term: np.ndarray, words: np.ndarray) -> dict[int, int]:
    """The list that each of `words` votes in, from the positive documents `doc` that terms occur in.

    Each word goes to the list that so far names fewest of its documents. So several lists speak up on one
    document, whatever its language, and their agreement can be measured.
    """
    named, lists = np.zeros((LISTS, doc.max(initial=0) + 1), bool), {}
    rows = {word: doc[term == word] for word in words.tolist()}
    for word in sorted(rows, key=lambda x: (-len(rows[x]), x)):
        place = np.lexsort((named.sum(1), named[:, rows[word]].sum(1)))[0]
        named[place, rows[word]] = True
        lists[word] = int(place)
    return lists


def fit_linear(doc: np.ndarray, term: np.ndarray, n_terms: int, target: np.ndarray, rounds: int = 1_500) -> np.ndarray:
    """Weights of a logistic regression on term presence, the last one the constant."""
    weight = np.zeros(n_terms + 1)
    weight[-1] = np.log((target.mean() + 1e-3) / (1 - target.mean() + 1e-3))
    first, second = np.zeros_like(weight), np.zeros_like(weight)
    for step in range(1, rounds + 1):
        score = np.bincount(doc, weights=weight[term], minlength=len(target)) + weight[-1]
        miss = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - target
        slope = np.append(np.bincount(term, weights=miss[doc], minlength=n_terms), miss.sum()) / len(target)
        slope[:-1] += 1e-5 * weight[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weight -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weight


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        doc, term, _ = doc_terms(texts, pa.array(self.terms, pa.string()))
        total = np.bincount(doc, weights=self.weights[term], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total + self.weights[-1], -30, 30)))


def count_together(docs: DataFrame, names: list[str], seats: np.ndarray, voters: int) -> tuple[np.ndarray, int]:
    """How often each two voters fire on one document of `docs` (`text`), and the number of documents.

    `seats` has the voter of each term of `names`. Each task adds up its own counts.
    """
    known = pa.array(names, pa.string())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((voters + 1, voters + 1), np.int64)
        for part in text_slices(batches, "text"):
            doc, term, _ = doc_terms(part.column("text"), known)
            votes = np.ones((part.num_rows, voters + 1))
            votes[:, :-1] = votes_of(doc, seats[term], part.num_rows, voters)
            total += (votes.T @ votes).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "times"])

    rows = docs.select("text").mapInArrow(count, "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times")).toPandas()
    together = np.zeros((voters + 1) ** 2)
    together[rows["cell"].to_numpy(np.int64)] = rows["times"]
    together = together.reshape(voters + 1, -1)
    return together[:-1, :-1], int(together[-1, -1])


def votes_of(doc: np.ndarray, seat: np.ndarray, rows: int, voters: int) -> np.ndarray:
    votes = np.zeros((rows, voters))
    votes[doc[seat >= 0], seat[seat >= 0]] = 1
    return votes


def find_terms(rows: DataFrame, names: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of `rows` (`id`, `text`) in order, and which of them (by place) hold which of the terms."""
    known = pa.array(["", *names], pa.string())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            doc, term, _ = doc_terms(part.column("text"), known)
            # Term 0 stands for the row itself, so that rows without terms are found as well.
            doc, term = np.append(doc, np.arange(part.num_rows)), np.append(term, np.zeros(part.num_rows, np.int64))
            yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(doc)), pa.array(term)], names=["id", "term"])

    found = rows.mapInArrow(find, f"id {rows.schema['id'].dataType.simpleString()}, term long").distinct().toPandas()
    ids, doc = np.unique(found["id"].to_numpy(), return_inverse=True)
    term = found["term"].to_numpy(np.int64)
    return ids, doc[term > 0], term[term > 0] - 1


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_column: str = "doc_id", text: str = "text") -> ToxicityModel | None:
    """Mine the lexicon from labelled documents, let it vote on all documents, fit the classifier on the result.

    Held-out documents give no labels and do not train the classifier. Rows that repeat an id count as one
    document there. Returns None unless both classes are there.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    rows = written(fitting_rows(texts, labels.select(F.col(id_column).alias("id"), label), label, FITTING_ROWS, "id"), "labelled-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            doc, term, names = doc_terms(part.column("text"))
            positive = part.column("label").to_numpy() == 1
            yes = np.bincount(term[positive[doc]], minlength=len(names))
            no = np.bincount(term[~positive[doc]], minlength=len(names))
            yield pa.RecordBatch.from_arrays([names, pa.array(yes), pa.array(no)], names=["term", "yes", "no"])

    classes = dict(rows.select("id", "label").dropDuplicates(["id"]).groupBy(F.col("label") == 1).count().collect())
    positive, negative = classes.get(True, 0), classes.get(False, 0)
    if not positive or not negative:
        return None
    ratio = F.log((F.col("yes") + 0.5) / float(positive + 1)) - F.log((F.col("no") + 0.5) / float(negative + 1))
    lexicon = (
        rows.mapInArrow(count, "term string, yes long, no long")
        .groupBy("term")
        .agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
        .withColumn("ratio", ratio)
        .where(((F.col("yes") >= MIN_DOCS) & (F.col("ratio") > 1.5)) | F.col("term").startswith("\n"))
        .orderBy(F.desc(F.col("ratio") * F.sqrt("yes")), "term")
        .limit(TERMS)
        .toPandas()
    )
    names = lexicon["term"].tolist()
    words = np.flatnonzero(lexicon["term"].str.endswith("$") & (lexicon["ratio"] > VOTES_FROM))
    _, doc, term = find_terms(rows.where("label = 1").select("id", "text"), names)
    seats, voters = np.full(len(names), -1), LISTS + len(PATTERNS)
    for word, place in deal_words(doc, term, words).items():
        seats[word] = place
    for place, name in enumerate(names):
        if name.startswith("\n"):
            seats[place] = LISTS + int(name[1:])
    model = fit_label_model(*count_together(texts, names, seats, voters), positive / (positive + negative))

    chosen = texts.select("id").where(~held_out("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(FITTING_ROWS)
    ids, doc, term = find_terms(texts.join(F.broadcast(chosen), "id"), names)
    chance = model.posterior(votes_of(doc, seats[term], len(ids), voters))
    return ToxicityModel(names, fit_linear(doc, term, len(names), chance))


def score(docs: DataFrame, model: ToxicityModel | None, text: str = "text", keep_text: bool = False) -> DataFrame:
    """`docs` with `score` from 0 to 1, by default in place of the text.

    A text without known terms, null or empty ones included, gets the model's constant. Without a
    model every score is 0.
    """
    kept = [x for x in docs.columns if x.lower() != "score" and (keep_text or x != text)]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            scores = model.scores(part.column(text)) if model else np.zeros(part.num_rows)
            yield pa.RecordBatch.from_arrays([*(part.column(x) for x in kept), pa.array(scores)], names=[*kept, "score"])

    fields = ", ".join(f"`{x}` {docs.schema[x].dataType.simpleString()}" for x in kept)
    return docs.mapInArrow(rate, f"{fields}, score double")
